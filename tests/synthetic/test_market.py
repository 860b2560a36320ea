"""Tests for the synthetic property market and for deals and prices based on existing tables."""

import json
from datetime import date

import pandas as pd
import pytest

from martwright.estate import sql
from martwright.estate.tables import OWNERS, PRICES, PROPERTIES, TRANSACTIONS
from martwright.sources.tables import column_types
from martwright.synthetic import market, queries
from tests.support import rows, run_sql, table
from tests.synthetic.expectations import (
    assert_history,
    assert_uniform,
    assert_weights,
    to_day_numbers,
)

TODAY = date(2026, 7, 1)
MARKET_SIZE = market.MarketSize(owners=500, properties=5000, deals=4000)


@pytest.fixture(scope="module")
def tables(spark):
    generated = market.generate(spark, MARKET_SIZE, 42, TODAY)
    return {name: df.toPandas() for name, df in generated.items()}


def explode_property_entries(properties):
    owner_lists = zip(properties.property_id, properties.owner_info.map(json.loads))
    return pd.DataFrame(
        {"property_id": key, **entry}
        for key, entries in owner_lists
        for entry in entries
    )


def test_table_columns_match_daily_run_schemas(tables):
    for name, generated in tables.items():
        assert list(generated.columns) == list(column_types(name))
        assert generated.notna().all(axis=None)
    assert set(tables[PRICES].property_id) == set(range(1, MARKET_SIZE.properties + 1))
    assert_uniform(tables[OWNERS].passport_series, 1000, 9999)
    assert_uniform(tables[OWNERS].passport_number, 100_000, 999_999)


def test_properties_match_expected_distributions(tables):
    properties = tables[PROPERTIES]
    assert properties.address.str.fullmatch(
        r"([гкпдс]\.|ст\.|клх) \w+, .+, д\. \d+, \d{6}"
    ).all()
    assert_weights(
        properties.property_type, dict.fromkeys(market.PROPERTY_TYPES, 1 / 3)
    )
    assert_uniform(properties.area, 20, 200, step=0.1)
    assert (properties.area == properties.area.round(1)).all()
    assert_weights(properties.rooms, dict.fromkeys(range(1, 6), 0.2))
    assert_uniform(properties.floor_no, 1, 25)
    assert_uniform(properties.build_year, 1950, 2024)
    parts = properties.cadastral_number.str.split(":", expand=True).astype(int)
    for index, bounds in enumerate([(10, 99), (10, 99), (100_000, 999_999), (1, 999)]):
        assert_uniform(parts[index], *bounds)


def test_properties_have_distinct_owners_with_whole_percent_shares(tables):
    ownership = explode_property_entries(tables[PROPERTIES])
    percent = (ownership.share * 100).round()
    assert (percent / 100 == ownership.share).all() and percent.min() == 10
    assert (percent.groupby(ownership.property_id).sum() == 100).all()
    assert not ownership.duplicated(["property_id", "owner_id"]).any()
    assert_weights(ownership.groupby("property_id").size(), {1: 0.7, 2: 0.2, 3: 0.1})
    assert_uniform(ownership.owner_id, 1, MARKET_SIZE.owners)


def test_seller_owns_property_and_differs_from_buyer(tables):
    deals = tables[TRANSACTIONS]
    sellers = explode_property_entries(tables[PROPERTIES]).rename(
        columns={"owner_id": "seller_id"}
    )
    assert len(deals.merge(sellers)) == MARKET_SIZE.deals
    assert_uniform(
        (deals.buyer_id - deals.seller_id) % MARKET_SIZE.owners,
        1,
        MARKET_SIZE.owners - 1,
    )
    assert_uniform(deals.property_id, 1, MARKET_SIZE.properties)
    assert_uniform(deals.price, 500_000, 30_000_000)
    assert_uniform(
        to_day_numbers(deals.deal_date), date(2021, 7, 1).toordinal(), TODAY.toordinal()
    )


@pytest.mark.parametrize("owners", [1, 2, 3])
def test_small_owner_pool_produces_no_duplicate_owners(spark, owners):
    ownership = explode_property_entries(
        market.properties(spark, market.MarketSize(owners, 200, 0), 1).toPandas()
    )
    assert not ownership.duplicated(["property_id", "owner_id"]).any()
    assert (
        ownership.groupby("property_id").size().max()
        == ownership.owner_id.max()
        == owners
    )


def test_deals_require_at_least_two_owners():
    with pytest.raises(ValueError, match="two owners"):
        market.MarketSize(owners=1, properties=5, deals=5)


def test_price_history_follows_random_walk(spark):
    property_ids_df = spark.range(6000).toDF("property_id")
    history = market.price_history(property_ids_df, 42, TODAY).toPandas()
    groups = assert_history(history, "property_id", "price_history_id")
    assert_weights(groups.size(), {1: 0.3, 2: 0.4, 3: 0.2, 4: 0.1})
    assert set(groups.change_date.first()) == {date(2015, 1, 1)}
    assert groups.change_date.is_monotonic_increasing.all()
    assert_uniform(groups.new_price.first(), 1_000_000, 20_000_000)
    assert_uniform(groups.new_price.pct_change().dropna(), -0.15001, 0.25, step=0)
    change_ordinals = to_day_numbers(groups.tail(-1).change_date)
    assert_uniform(change_ordinals, date(2015, 1, 1).toordinal(), TODAY.toordinal())


@pytest.mark.parametrize(
    "query", [queries.synth_price_history, queries.synth_price_archive]
)
def test_record_ids_are_unique_for_arbitrary_property_ids(spark, data_dir, query):
    history = query(spark, data_dir).toPandas()
    assert_history(history, "property_id", history.columns[0])
    source_properties = run_sql("FROM estate_properties", data_dir).df()
    assert set(history.property_id) == set(source_properties.property_id)


def test_deals_from_source_tables_handle_id_gaps_and_malformed_owner_lists(
    spark, data_dir
):
    deals = queries.synth_estate_deals(spark, data_dir).toPandas()
    expected_count = len(run_sql("FROM estate_transactions", data_dir).fetchall())
    owner_ids = set(run_sql("FROM estate_owners", data_dir).df().owner_id)
    ownership_pairs = set(run_sql(sql.REFERENCED_OWNERS, data_dir).fetchall())
    assert sorted(deals.transaction_id) == list(range(1, expected_count + 1))
    assert set(zip(deals.property_id, deals.seller_id)) <= ownership_pairs
    assert (
        set(deals.buyer_id) <= owner_ids and (deals.buyer_id != deals.seller_id).all()
    )


def test_sellable_properties_and_their_distinct_owners_are_sampled_uniformly(spark):
    owners_by_property = {10: [5], 2000: [5, 5, 5, 70, 404], 3000: [404]}
    properties = [
        {
            "property_id": key,
            "owner_info": json.dumps([{"owner_id": owner} for owner in owner_ids]),
        }
        for key, owner_ids in owners_by_property.items()
    ]
    properties_df = table(spark, PROPERTIES, properties)
    owners_df = table(spark, OWNERS, [{"owner_id": owner} for owner in (5, 70, 900)])
    deals = market.generate_deals_from_tables(
        properties_df, owners_df, 4000, 42, TODAY
    ).toPandas()
    sales = pd.Series(zip(deals.property_id, deals.seller_id, deals.buyer_id)).astype(
        str
    )
    weights = {(10, 5, 70): 2, (10, 5, 900): 2, (2000, 5, 70): 1, (2000, 5, 900): 1}
    weights |= {(2000, 70, 5): 1, (2000, 70, 900): 1}
    assert_weights(sales, {str(sale): weight / 8 for sale, weight in weights.items()})
    assert (
        rows(
            market.generate_deals_from_tables(
                properties_df, owners_df.where("owner_id = 5"), 10, 42, TODAY
            )
        )
        == []
    )
