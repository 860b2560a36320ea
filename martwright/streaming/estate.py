"""Streaming jobs for deals and price changes. Both tolerate late data; prices may be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.estate.charts import (
    MEAN_UNIT_PRICE_SQL,
    TREND_KEY,
    get_deals_with_area,
    aggregate_trend_totals,
)
from martwright.estate.listings import get_current_prices
from martwright.estate.tables import PRICES, PROPERTIES, TRANSACTIONS
from martwright.functions.sql_text import alias_expressions
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import checkpoint
from martwright.sources.warehouse import Namespace, Release
from martwright.streaming.keyed_table import KeyedTable
from martwright.streaming.runner import StreamConfig

CURRENT_PRICES = KeyedTable("current_prices", ("property_id",))
PRICE_TREND = "price_trend"


def maintain_current_prices(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Upsert each property's latest price into ``CURRENT_PRICES``, regardless of arrival order."""
    return feed.start(
        get_current_prices(feed.read(spark, PRICES)), CURRENT_PRICES.upsert
    )


def maintain_price_trend(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Incrementally update the quarterly price trend; read it with ``read_price_trend``.

    The only state is a small table of running totals. Joining per micro-batch, rather than in the
    stream, lets a skewed property key be spread over many tasks, and lets the properties be
    filtered to those in the batch before the shuffle.
    """
    properties_df = feed.static_table(spark, PROPERTIES)

    def merge_batch(release: Release, deals_df: DataFrame) -> None:
        property_ids = checkpoint(deals_df.select("property_id").distinct())
        sold_df = lookup_join(
            properties_df,
            property_ids.frame,
            "property_id",
            "semi",
            dimension_rows=property_ids.rows,
        )
        totals_df = aggregate_trend_totals(get_deals_with_area(deals_df, sold_df))
        if PRICE_TREND in release:
            sum_exprs = {
                name: f"sum({name})"
                for name in totals_df.columns
                if name not in TREND_KEY
            }
            existing_df = release.read(PRICE_TREND).selectExpr(*totals_df.columns)
            totals_df = (
                totals_df.union(existing_df)
                .groupBy(*TREND_KEY)
                .agg(*alias_expressions(**sum_exprs))
            )
        release.replace(PRICE_TREND, totals_df.selectExpr("*", MEAN_UNIT_PRICE_SQL))

    return feed.start(feed.read(spark, TRANSACTIONS), merge_batch)


def read_price_trend(namespace: Namespace) -> DataFrame:
    """Read the current deal count and mean price per square metre by quarter and property type."""
    return namespace.read(PRICE_TREND).selectExpr(
        *TREND_KEY, "deal_count", "avg_price_per_sqm"
    )
