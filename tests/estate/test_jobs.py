"""Tests for the price mart, charts and database source on hand-written market data."""

from datetime import date

import pytest

from martwright.estate import queries
from martwright.estate.tables import PROPERTIES, TRANSACTIONS
from martwright.operators.checks import IntegrityError
from martwright.sources.tables import read_table
from tests.support import rows, write_table

WINTER = date(2024, 2, 1)
AUTUMN = date(2024, 11, 1)
HOUSES = [
    (1, "г. Ан, 1", 10.0),
    (2, "г. Ан, 2", 0.0),
    (3, "с. Бор", 20.0),
    (4, "ст. Ан, 1", 5.0),
]
SALES = [
    (1, WINTER, 1000),
    (1, AUTUMN, 1500),
    (2, None, 4000),
    (3, WINTER, 50),
    (4, WINTER, 7),
]


def write_market_tables(directory, sales):
    houses = [
        dict(zip(("property_id", "address", "area"), h), property_type="Дом")
        for h in HOUSES
    ]
    deals = [
        dict(
            zip(("property_id", "deal_date", "price"), sale),
            transaction_id=transaction_id,
        )
        for transaction_id, sale in enumerate(sales)
    ]
    write_table(directory, PROPERTIES, houses)
    write_table(directory, TRANSACTIONS, deals)
    return str(directory)


def test_district_ranking_warns_on_price_overflow(spark, tmp_path, caplog):
    source = write_market_tables(tmp_path, [(1, WINTER, 2**62), (3, WINTER, 50)])
    tiny_properties = [
        dict(property_id=i, address=address, area=0.1, property_type="Дом")
        for i, address, _ in HOUSES
    ]
    write_table(tmp_path, PROPERTIES, tiny_properties)
    assert rows(queries.top_priced_districts(spark, source), "district") == [("Бор",)]
    assert "too large" in caplog.text
