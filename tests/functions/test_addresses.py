"""Tests for the three district extraction rules on synthetic addresses."""

from martwright.functions.addresses import (
    CHART_PREFIXES,
    extract_district_lenient,
    extract_district_strict,
)
from martwright.sources.frames import create_small_df

# Address -> expected district under the strict mart rule, strict chart rule and lenient rule.
DISTRICT_CASES = {
    "г. Тихий Ключ, ул. Мира": ("Тихий Ключ", "Тихий Ключ", "Тихий Ключ"),
    "клх Усть-Бор, 1": ("Усть-Бор", "Другой", "Усть-Бор"),
    "ст. Бор, 1": ("Другой", "Другой", "Бор"),
    "г. Бор (Заречье), ул. Мира": ("Бор (Заречье)", "Бор (Заречье)", "Бор"),
    "п. Новая деревня, 5": ("Новая деревня", "Новая деревня", "Новая"),
    "г.Бор, 1": (None, None, "Бор"),
    "к.Бор, д. 5 к. 3": ("3", "3", "Бор"),
    "г.\xa0Бор\xa0, 1": (None, None, "Бор"),
    "г. Бор\nд. 5": ("Бор\nд. 5", "Бор\nд. 5", "Бор"),
    "г.  , 1": ("", "", None),
    "г.": (None, None, None),
    "Г. Бор, 1": ("Другой", "Другой", "Другой"),
    "": ("Другой", "Другой", "Другой"),
    None: ("Другой", "Другой", "Другой"),
    f"д. {'Бор ' * 5000}Край, 1": (
        f"{'Бор ' * 5000}Край",
        "Другой",
        f"{'Бор ' * 5000}Край",
    ),
}


def test_each_rule_extracts_expected_district(spark):
    result_df = create_small_df(
        spark, [(address,) for address in DISTRICT_CASES], "address string"
    ).select(
        "address",
        extract_district_strict("address"),
        extract_district_strict("address", CHART_PREFIXES),
        extract_district_lenient("address"),
    )
    assert {
        address: tuple(districts) for address, *districts in result_df.collect()
    } == DISTRICT_CASES
