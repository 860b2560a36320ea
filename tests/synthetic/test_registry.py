"""Tests for the synthetic property registry and its knowledge graph."""

from datetime import date

import pytest

from martwright.estate.graph import VOCABULARY
from martwright.synthetic import registry
from martwright.synthetic.market import MarketSize
from tests.synthetic.expectations import (
    assert_history,
    assert_uniform,
    assert_weights,
    to_day_numbers,
)

TODAY = date(2026, 7, 1)
MARKET_SIZE = MarketSize(owners=600, properties=3000, deals=2000)


@pytest.fixture(scope="module")
def generated(spark):
    return registry.generate(spark, MARKET_SIZE, 42, TODAY)


@pytest.fixture(scope="module")
def tables(generated):
    return {name: df.toPandas() for name, df in generated.items()}


def test_owners_and_objects_match_expected_distributions(tables):
    owners = tables["owners"]
    objects = tables["objects"]
    assert owners.passport.str.fullmatch(r"\d{4} \d{6}").all()
    assert_weights(owners.share, dict.fromkeys(["1/1", "1/2", "1/3", "1/4"], 0.25))
    assert_weights(
        objects.object_type, dict.fromkeys(["квартира", "дом", "коммерческое"], 1 / 3)
    )
    assert_uniform(objects.area, 20, 500, step=0.1)
    assert_uniform(objects.rooms, 1, 10)
    assert_uniform(objects.floor_no, 1, 30)
    assert_uniform(objects.build_year, 1950, 2024)
    owner_lists = objects.owner_ids.str.split(",")
    assert_weights(owner_lists.map(len), {1: 0.8, 2: 0.2})
    assert all(len(set(ids)) == len(ids) for ids in owner_lists)
    assert_uniform(
        owner_lists.explode(ignore_index=True).astype(int), 1, MARKET_SIZE.owners
    )


def test_deals_are_between_two_distinct_random_owners(tables):
    deals = tables["deals"]
    assert (deals.seller_id != deals.buyer_id).all()
    assert_uniform(deals.seller_id, 1, MARKET_SIZE.owners)
    assert_uniform(deals.buyer_id, 1, MARKET_SIZE.owners)
    assert_uniform(deals.object_id, 1, MARKET_SIZE.properties)
    assert_uniform(deals.price, 1_500_000, 50_000_000)


def test_archive_prices_add_noise_to_increasing_base_price(spark):
    archive = registry.price_archive(
        spark.range(5000).toDF("property_id"), 42, TODAY
    ).toPandas()
    groups = assert_history(archive, "property_id", "archive_id")
    assert_weights(groups.size(), {2: 0.5, 3: 0.5})
    assert_uniform(groups.base_price.first(), 1_500_000, 45_000_000)
    assert_uniform(groups.base_price.diff().dropna(), 100_000, 1_000_000)
    assert_uniform(archive.new_price - archive.base_price, -500_000, 5_000_000)
    assert_uniform(
        to_day_numbers(archive.change_date),
        date(2016, 7, 1).toordinal(),
        TODAY.toordinal(),
    )


def test_graph_uses_full_vocabulary_and_preserves_all_links(generated, tables):
    triples = registry.to_estate_graph(generated).triples().toPandas()
    assert not triples.duplicated().any()
    counts = triples.predicate.value_counts()
    declared_predicates = {
        predicate.name for predicate in VOCABULARY.links + VOCABULARY.attributes
    }
    assert set(counts.index) == declared_predicates | {"rdf:type"}
    assert counts["rdf:type"] == sum(map(len, tables.values()))
    assert (
        counts["владеет_объектом"]
        == tables["objects"].owner_ids.str.split(",").map(len).sum()
    )
    assert (
        counts["продавец"]
        == counts["покупатель"]
        == counts["относится_к_объекту"]
        == MARKET_SIZE.deals
    )
    assert counts["архив_привязан_к_объекту"] == len(tables["price_archive"])
