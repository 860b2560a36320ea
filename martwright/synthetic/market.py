"""Synthetic property market data matching the input schemas of the daily real-estate job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.estate.tables import OWNERS, PRICES, PROPERTIES, TRANSACTIONS
from martwright.functions.dates import years_before
from martwright.functions.draws import RandomSampler
from martwright.functions.owner_lists import owner_ids_from_json, owners_to_json
from martwright.functions.sql_text import literal
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import with_row_number
from martwright.sources.tables import conform_to_schema, read_tables
from martwright.synthetic import text
from martwright.synthetic.tables import (
    explode_child_records,
    id_range,
    with_generated_columns,
)

PROPERTY_TYPES = ("Квартира", "Дом", "Коммерческое")
CADASTRAL_RANGES = ((10, 99), (10, 99), (100_000, 999_999), (1, 999))
OWNER_COUNT_WEIGHTS = {1: 0.7, 2: 0.2, 3: 0.1}
MIN_SHARE_PERCENT = 10

FIRST_LISTING_DATE = date(2015, 1, 1)
CHANGE_COUNT_WEIGHTS = {0: 0.3, 1: 0.4, 2: 0.2, 3: 0.1}
LOWEST_FACTOR, HIGHEST_FACTOR = 0.85, 1.25
YEARS_OF_DEALS = 5


@dataclass(frozen=True)
class MarketSize:
    """Number of rows to generate per table."""

    owners: int
    properties: int
    deals: int

    def __post_init__(self) -> None:
        if self.properties and not self.owners:
            raise ValueError("properties need at least one owner")
        if self.deals and (self.owners < 2 or not self.properties):
            raise ValueError("deals need at least one property and two owners")

    @classmethod
    def of_tables(cls, spark: SparkSession, location: str) -> MarketSize:
        """Build a ``MarketSize`` from the row counts of the raw tables at ``location``."""
        tables = read_tables(spark, location, OWNERS, PROPERTIES, TRANSACTIONS)
        return cls(*(table.count() for table in tables))


def generate(
    spark: SparkSession, size: MarketSize, seed: int, today: date
) -> dict[str, DataFrame]:
    """Generate the four related market tables, keyed by table name, without joins or shuffles."""
    properties_df = properties(spark, size, seed)
    # Owner ids are deterministic for a given property id, so recompute them to avoid a join.
    offers_df = _generate_offers(spark, size.deals, size.properties, seed, today)
    deals_df = with_generated_columns(
        offers_df.withColumnRenamed("property_no", "property_id"),
        owners=_owner_ids_sql(seed, size.owners),
        seller_id=_deal_draws(seed).element("seller", "owners"),
        buyer_id=_deal_draws(seed).other_than("buyer", "seller_id", size.owners),
    )
    return {
        OWNERS: owners(spark, size.owners, seed),
        PROPERTIES: properties_df,
        PRICES: price_history(properties_df, seed, today, numbered=True).drop(
            "record_no"
        ),
        TRANSACTIONS: conform_to_schema(deals_df, TRANSACTIONS),
    }


def owners(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate owners with passport and contact details."""
    sampler = RandomSampler(seed, "owner", "owner_id")
    return with_generated_columns(
        id_range(spark, "owner_id", count),
        full_name=text.full_name(sampler),
        passport_series=sampler.integer("series", 1_000, 9_999),
        passport_number=sampler.integer("number", 100_000, 999_999),
        passport_issued_by=f"'Паспортный стол, ' || {text.settlement(sampler.about('issuer'))}",
        address=text.address(sampler),
        phone=text.phone(sampler),
        email=text.email(sampler),
    )


def properties(spark: SparkSession, size: MarketSize, seed: int) -> DataFrame:
    """Generate properties with one to three distinct owners whose shares sum to exactly 1."""
    sampler = RandomSampler(seed, "property", "property_id")
    # Give each owner the minimum share, then split the remainder at random cut points.
    remainder = f"(100 - {MIN_SHARE_PERCENT} * size(ids))"
    cut_point = (
        f"if(n = 0, {remainder}, {sampler.each('n').integer('cut', 0, remainder)})"
    )
    share = f"int({MIN_SHARE_PERCENT} + cuts[n] - coalesce(get(cuts, n - 1), 0)) * 0.01"
    base_df = with_generated_columns(
        id_range(spark, "property_id", size.properties),
        address=text.address(sampler),
        property_type=sampler.choice("type", PROPERTY_TYPES),
        area=f"{sampler.integer('area', 200, 2_000)} / 10",
        rooms=sampler.integer("rooms", 1, 5),
        floor_no=sampler.integer("floor", 1, 25),
        build_year=sampler.integer("year", 1950, 2024),
        cadastral_number=text.cadastral_number(sampler, CADASTRAL_RANGES),
        ids=_owner_ids_sql(seed, size.owners),
    )
    cut_points_df = with_generated_columns(
        base_df, cuts=f"sort_array(transform(ids, (id, n) -> {cut_point}))"
    )
    owner_struct = f"struct(id AS owner_id, {share} AS share)"
    shares_df = with_generated_columns(
        cut_points_df, shares=f"transform(ids, (id, n) -> {owner_struct})"
    )
    return conform_to_schema(
        shares_df.withColumn("owner_info", owners_to_json("shares")), PROPERTIES
    )


def price_history(
    listed: DataFrame, seed: int, today: date, numbered: bool = False
) -> DataFrame:
    """Generate an initial price and up to three compounding price changes per ``property_id``."""
    sampler = RandomSampler(seed, "price history", "property_id")
    max_changes = max(CHANGE_COUNT_WEIGHTS)
    changes = f"slice(sequence(1, {max_changes}), 1, {sampler.weighted('changes', CHANGE_COUNT_WEIGHTS)})"
    change_date = sampler.each("n").day("day", FIRST_LISTING_DATE, today)
    factor_range = f"({HIGHEST_FACTOR} - {LOWEST_FACTOR})"
    factor = (
        f"({LOWEST_FACTOR} + {factor_range} * {sampler.each('n').fraction('factor')})"
    )
    prices = f"""aggregate(
        {changes},
        array({sampler.integer("first price", 1_000_000, 20_000_000)}),
        (past, n) -> array_append(past, floor(element_at(past, -1) * {factor})))"""
    records = f"""zip_with(
        array_prepend(sort_array(transform({changes}, n -> {change_date})), {literal(FIRST_LISTING_DATE)}),
        {prices},
        (day, price) -> struct(day AS change_date, price AS new_price))"""
    ids_df = listed.select("property_id")
    return explode_child_records(
        ids_df, "property_id", records, max_changes + 1, "price_history_id", numbered
    )


def generate_deals_from_tables(
    properties_df: DataFrame, owners_df: DataFrame, count: int, seed: int, today: date
) -> DataFrame:
    """Generate deals in which a known owner of an existing property sells it to any other owner.

    Ids may have gaps, so both tables are sampled by 1-based row number. The result is empty if
    no property has an owner in ``owners_df``, or if there are fewer than two owners.
    """
    numbered_owners = with_row_number(
        owners_df.select("owner_id"), ["owner_id"], "owner_no"
    )
    owner_id_col = F.explode(owner_ids_from_json("owner_info")).alias("owner_id")
    ownership_df = properties_df.select("property_id", owner_id_col)
    owned_properties = with_row_number(
        lookup_join(
            ownership_df,
            numbered_owners.frame,
            "owner_id",
            dimension_rows=numbered_owners.rows,
        )
        .groupBy("property_id")
        .agg(F.expr("sort_array(collect_list(struct(owner_no, owner_id))) AS owners")),
        ["property_id"],
        "property_no",
    )
    deal_count = count if owned_properties.rows and numbered_owners.rows > 1 else 0
    offers_df = _generate_offers(
        owners_df.sparkSession, deal_count, owned_properties.rows, seed, today
    )
    # The join keys are sampled uniformly, so these joins are not skewed.
    deals_df = with_generated_columns(
        offers_df.join(owned_properties.frame, "property_no"),
        seller=_deal_draws(seed).element("seller", "owners"),
        seller_id="seller.owner_id",
        buyer_no=_deal_draws(seed).other_than(
            "buyer", "seller.owner_no", numbered_owners.rows
        ),
    )
    return conform_to_schema(
        deals_df.join(numbered_owners.frame.toDF("buyer_id", "buyer_no"), "buyer_no"),
        TRANSACTIONS,
    )


def _owner_ids_sql(seed: int, owner_count: int) -> str:
    """Return SQL for a property's owner ids: one random id and others at distinct offsets."""
    sampler = RandomSampler(seed, "ownership", "property_id")
    max_offset = max(owner_count - 1, 1)
    first_index = sampler.integer("first", 0, owner_count - 1)
    second_offset = sampler.integer("second", 1, max_offset)
    offsets = (0, second_offset, sampler.other_than("third", second_offset, max_offset))
    candidates = ", ".join(
        f"({first_index} + {offset}) % {owner_count} + 1" for offset in offsets
    )
    sample_size = sampler.weighted("count", OWNER_COUNT_WEIGHTS)
    return f"slice(array({candidates}), 1, int(least({sample_size}, {owner_count})))"


def _generate_offers(
    spark: SparkSession, count: int, property_count: int, seed: int, today: date
) -> DataFrame:
    """Generate deals without a buyer or seller; ``property_no`` is a 1-based property index."""
    sampler = _deal_draws(seed)
    return with_generated_columns(
        id_range(spark, "transaction_id", count),
        deal_date=sampler.day("day", years_before(today, YEARS_OF_DEALS), today),
        property_no=sampler.integer("property", 1, property_count),
        price=sampler.integer("price", 500_000, 30_000_000),
        notary=text.full_name(sampler),
    )


def _deal_draws(seed: int) -> RandomSampler:
    return RandomSampler(seed, "deal", "transaction_id")
