"""Simplified synthetic property registry with owner id lists and deals between any two owners."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.estate.graph import EstateGraph
from martwright.functions.dates import years_before
from martwright.functions.draws import RandomSampler
from martwright.functions.owner_lists import join_id_list, split_id_list
from martwright.synthetic import text
from martwright.synthetic.market import YEARS_OF_DEALS, MarketSize
from martwright.synthetic.tables import (
    explode_child_records,
    id_range,
    with_generated_columns,
)

SHARES = ("1/1", "1/2", "1/3", "1/4")
OBJECT_TYPES = ("квартира", "дом", "коммерческое")
CADASTRAL_RANGES = ((10, 99), (10, 99), (1_000_000, 9_999_999), (10, 99))
OWNER_COUNT_WEIGHTS = {1: 0.8, 2: 0.2}
FEWEST_RECORDS, MOST_RECORDS = 2, 3
YEARS_OF_PRICES = 10


def generate(
    spark: SparkSession, size: MarketSize, seed: int, today: date
) -> dict[str, DataFrame]:
    """Generate the four related registry tables, keyed by table name."""
    objects_df = objects(spark, size, seed)
    ids_df = objects_df.selectExpr("object_id AS property_id")
    archive_df = price_archive(ids_df, seed, today, numbered=True)
    return {
        "owners": owners(spark, size.owners, seed),
        "objects": objects_df,
        "deals": deals(spark, size, seed, today),
        "price_archive": archive_df.selectExpr(
            "archive_id", "property_id AS object_id", "change_date", "new_price"
        ),
    }


def to_estate_graph(tables: Mapping[str, DataFrame]) -> EstateGraph:
    """Build a knowledge graph from the registry tables returned by ``generate``."""
    column_mapping = {"object_id": "property_id", "object_type": "property_type"}
    renamed = {
        name: table.withColumnsRenamed(column_mapping) for name, table in tables.items()
    }
    return EstateGraph(
        owners=renamed["owners"],
        properties=renamed["objects"].withColumn(
            "owner_ids", split_id_list("owner_ids")
        ),
        prices=renamed["price_archive"],
        deals=renamed["deals"],
    )


def owners(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate owners with a passport and an ownership share formatted as a fraction."""
    sampler = RandomSampler(seed, "registry owner", "owner_id")
    series = sampler.integer("series", 1_000, 9_999)
    number = sampler.integer("number", 100_000, 999_999)
    return with_generated_columns(
        id_range(spark, "owner_id", count),
        full_name=text.full_name(sampler),
        passport=f"concat({series}, ' ', {number})",
        share=sampler.choice("share", SHARES),
    )


def objects(spark: SparkSession, size: MarketSize, seed: int) -> DataFrame:
    """Generate registry objects (properties) with one or two distinct owners."""
    sampler = RandomSampler(seed, "registry object", "object_id")
    first_owner = sampler.integer("first owner", 1, size.owners)
    candidates = f"array({first_owner}, {sampler.other_than('second owner', first_owner, size.owners)})"
    sample_size = sampler.weighted("owners", OWNER_COUNT_WEIGHTS)
    owner_ids = f"array_distinct(slice({candidates}, 1, {sample_size}))"
    return with_generated_columns(
        id_range(spark, "object_id", size.properties),
        address=text.address(sampler),
        object_type=sampler.choice("type", OBJECT_TYPES),
        area=f"{sampler.integer('area', 200, 5_000)} / 10",
        rooms=sampler.integer("rooms", 1, 10),
        floor_no=sampler.integer("floor", 1, 30),
        build_year=sampler.integer("year", 1950, 2024),
        cadastral_number=text.cadastral_number(sampler, CADASTRAL_RANGES),
    ).withColumn("owner_ids", join_id_list(F.expr(owner_ids)))


def deals(spark: SparkSession, size: MarketSize, seed: int, today: date) -> DataFrame:
    """Generate deals, each for a random object between two distinct random owners."""
    sampler = RandomSampler(seed, "registry deal", "transaction_id")
    return with_generated_columns(
        id_range(spark, "transaction_id", size.deals),
        deal_date=sampler.day("day", years_before(today, YEARS_OF_DEALS), today),
        object_id=sampler.integer("object", 1, size.properties),
        seller_id=sampler.integer("seller", 1, size.owners),
        buyer_id=sampler.other_than("buyer", "seller_id", size.owners),
        price=sampler.integer("price", 1_500_000, 50_000_000),
        notary=text.full_name(sampler),
    )


def price_archive(
    listed: DataFrame, seed: int, today: date, numbered: bool = False
) -> DataFrame:
    """Generate 2-3 prices per ``property_id`` around a rising base price; dates are unsorted."""
    sampler = RandomSampler(seed, "price archive", "property_id")
    increment = sampler.each("n").integer("growth", 100_000, 1_000_000)
    base_prices = f"""aggregate(
        sequence(2, {sampler.integer("records", FEWEST_RECORDS, MOST_RECORDS)}),
        array({sampler.integer("base", 1_500_000, 45_000_000)}),
        (past, n) -> array_append(past, element_at(past, -1) + {increment}))"""
    records = f"""transform({base_prices}, (base, n) -> struct(
        {sampler.each("n").day("day", years_before(today, YEARS_OF_PRICES), today)} AS change_date,
        base AS base_price,
        base + {sampler.each("n").integer("deviation", -500_000, 5_000_000)} AS new_price))"""
    ids_df = listed.select("property_id")
    return explode_child_records(
        ids_df, "property_id", records, MOST_RECORDS, "archive_id", numbered
    )
