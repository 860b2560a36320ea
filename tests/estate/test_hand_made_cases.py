"""Small test cases with hand-computed expected results. Malformed inputs are synthetic."""

from datetime import date

from martwright.estate import audits, boxplots, charts, ownership
from martwright.estate.tables import OWNERS, PRICES, PROPERTIES, TRANSACTIONS
from martwright.sources.frames import create_small_df
from tests.support import rows, table


def make_keyed_table(spark, name, key_column, columns, records):
    """Build a raw table with sequential keys starting at 1."""
    keyed_records = [
        dict(zip(columns, record), **{key_column: n})
        for n, record in enumerate(records, start=1)
    ]
    return table(spark, name, keyed_records)


def make_owners(spark, count):
    return make_keyed_table(spark, OWNERS, "owner_id", ["full_name"], "АБВГ"[:count])


def make_properties(spark, *owner_lists):
    records = [(owners, 40.0) for owners in owner_lists]
    return make_keyed_table(
        spark, PROPERTIES, "property_id", ["owner_info", "area"], records
    )


def test_ownership_audit_reports_every_violation(spark):
    properties = make_properties(
        spark,
        '[{"owner_id":1,"share":0.5},{"owner_id":2,"share":0.5}]',
        '[{"owner_id":1,"share":0.5},{"owner_id":1,"share":0.4}]',
        '[{"owner_id":9,"share":1},{"owner_id":2,"share":0}]',
        "[]",
        '[{"owner_id":1,"share":1.0}],"entries":[{"owner_id":2,"share":1.0}]',
    )
    assert rows(audits.audit_ownership(properties, make_owners(spark, 2))) == [
        (2, "repeated_owner", 2),
        (2, "share_sum", 2),
        (3, "bad_share", 2),
        (3, "unknown_owner", 2),
        (4, "no_owner", 0),
        (5, "unreadable", None),
    ]
    assert (5,) not in rows(
        ownership.get_owner_shares(properties, make_owners(spark, 2)), "property_id"
    )


def test_encode_owner_lists_handles_extreme_shares(spark):
    properties = make_properties(
        spark,
        '[{"owner_id":12,"share":0.125},{"owner_id":7,"share":1e30}]',
        '[{"owner_id":1,"share":1e308},{"owner_id":1,"share":1e308}]',
    )
    assert rows(ownership.encode_owner_lists(properties)) == [
        (
            1,
            2,
            "7,12",
            f'[{{"owner_id":7,"share":{10**30}.0}},{{"owner_id":12,"share":0.13}}]',
        ),
        (2, 1, "1", '[{"owner_id":1,"share":null}]'),
    ]


def test_id_lists_link_each_known_owner_once_at_first_position(spark):
    id_lists = [(1, "2,9,2,x,1"), (2, ""), (3, None)]
    properties = create_small_df(
        spark, id_lists, "property_id bigint, owner_ids string"
    )
    links = ownership.build_links_from_id_lists(properties, make_owners(spark, 2))
    assert rows(links) == [(1, 1, 5, "А"), (1, 2, 1, "Б")]


def test_portfolio_value_uses_latest_listed_prices(spark):
    co_owners_json = '[{"owner_id":1,"share":0.25},{"owner_id":2,"share":0.75}]'
    properties = make_properties(spark, co_owners_json, '[{"owner_id":1,"share":1}]')
    price_history = [(1, date(2024, 5, 1), 800), (1, date(2020, 1, 1), 100)]
    columns = ["property_id", "change_date", "new_price"]
    prices = make_keyed_table(spark, PRICES, "price_history_id", columns, price_history)
    portfolios = ownership.summarize_portfolios(
        make_owners(spark, 3), properties, prices
    )
    assert rows(portfolios) == [(1, 2, 50, 200), (2, 1, 30, 600), (3, 0, 0, 0)]


def test_seller_must_be_listed_owner_or_buyer_on_earlier_date(spark):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    sales = [(1, 1, 2, monday), (1, 2, 3, monday), (1, 2, 3, tuesday), (1, 1, 1, None)]
    columns = ["property_id", "seller_id", "buyer_id", "deal_date"]
    deals = make_keyed_table(spark, TRANSACTIONS, "transaction_id", columns, sales)
    violations = audits.deal_party_problems(
        deals, make_properties(spark, '[{"owner_id":1,"share":1}]')
    )
    assert rows(violations) == [
        (2, "seller_without_title", 1, 2),
        (4, "self_sale", 1, 1),
    ]


def test_outliers_are_strictly_outside_iqr_fences(spark):
    prices = [69, 70, 100, 100, 110, 120, 120, 150, 151]
    deals = [
        (transaction_id, "Ан", price) for transaction_id, price in enumerate(prices)
    ]
    df = create_small_df(
        spark, deals, "transaction_id bigint, district string, price bigint"
    )
    assert rows(boxplots.find_outliers(df)) == [
        (0, "Ан", 69, "low", 70),
        (8, "Ан", 151, "high", 150),
    ]


def test_coverage_flags_top_districts_by_deal_count_and_first_by_name(spark):
    addresses = [["г. Яр, 1"], ["ст.Ан, 2"], ["no prefix"], ["с. Бор, 3"]]
    properties = make_keyed_table(
        spark, PROPERTIES, "property_id", ["address"], addresses
    )
    deals = make_keyed_table(
        spark, TRANSACTIONS, "transaction_id", ["property_id"], [[1], [1], [2], [3]]
    )
    coverage = charts.compute_district_coverage(deals, properties, top=1, examples=1)
    assert rows(coverage) == [("Ан", 1, 2, False, True), ("Яр", 2, 2, True, False)]
