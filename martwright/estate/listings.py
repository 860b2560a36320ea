"""Listed prices over time, derived from the price history table.

When a property has several price changes on one day, the record with the highest ID is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import percent_change
from martwright.operators.joins import asof_join


def get_daily_prices(history: DataFrame) -> DataFrame:
    """Deduplicate the price history to at most one row per property and day."""
    grouped = _drop_incomplete_records(history).groupBy("property_id", "change_date")
    return grouped.agg(F.expr("max_by(new_price, price_history_id) AS new_price"))


def get_current_prices(history: DataFrame) -> DataFrame:
    """Return the latest price record for each property. Supports batch and streaming input."""
    return (
        _drop_incomplete_records(history)
        .groupBy("property_id")
        .agg(F.expr("max(struct(change_date, price_history_id, new_price)) AS latest"))
        .select(
            "property_id",
            "latest.price_history_id",
            "latest.change_date",
            "latest.new_price",
        )
    )


def build_price_periods(history: DataFrame) -> DataFrame:
    """Build price validity periods. ``valid_to`` is exclusive, and null for the current price."""
    window_sql = "OVER (PARTITION BY property_id ORDER BY change_date)"
    return (
        get_daily_prices(history)
        .selectExpr(
            "property_id",
            "change_date AS valid_from",
            f"lead(change_date) {window_sql} AS valid_to",
            "new_price",
            f"lag(new_price) {window_sql} AS previous_price",
        )
        .withColumn(
            "change_pct", percent_change(F.col("new_price"), F.col("previous_price"))
        )
    )


def compare_deals_to_listings(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each deal to the listed price as of its date and compute the percentage premium."""
    deals = transactions.selectExpr(
        "transaction_id", "property_id", "deal_date", "price"
    )
    listings = get_daily_prices(history).toDF(
        "property_id", "listed_on", "listed_price"
    )
    joined = asof_join(deals, listings, "property_id", "deal_date", "listed_on")
    return joined.withColumn(
        "premium_pct", percent_change(F.col("price"), F.col("listed_price"))
    )


def _drop_incomplete_records(history: DataFrame) -> DataFrame:
    return history.filter(
        "property_id IS NOT NULL AND change_date IS NOT NULL AND new_price IS NOT NULL"
    )
