"""Tests for the numeric, date, label and SQL literal helpers."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions import dates, numbers, text
from martwright.functions.sql_text import literal, alias_expressions, quoted
from martwright.session import settings
from martwright.sources.frames import create_small_df


def evaluate(spark, column, schema, *records):
    rows = [record if isinstance(record, tuple) else (record,) for record in records]
    return [
        row[0] for row in create_small_df(spark, rows, schema).select(column).collect()
    ]


def test_is_float_accepts_only_finite_decimal_numbers(spark):
    valid = ["1", "1.5", ".5", "5.", " -7.25 ", "+2.5E-02", "3e38", "1e-60"]
    invalid = [
        "",
        " ",
        ".",
        "1.2.3",
        "1 2",
        "4e38",
        "NaN",
        "Infinity",
        "1f",
        "0x1p3",
        "３",
        "3\n",
        "1e",
    ]
    results = evaluate(
        spark, numbers.is_float(F.col("t")), "t string", *valid, *invalid
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    rounded = numbers.round_half_up(F.col("x"), 2)
    values = evaluate(
        spark, rounded, "x double", 1.005, -1.005, 2.674999999999, 2.67499, 1e17
    )
    assert values == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.68"),
        Decimal("2.67"),
        None,
    ]


def test_integer_ratios_are_exact(spark):
    ratio = numbers.exact_ratio("a", "b", "decimal(10,2)")
    values = evaluate(
        spark, ratio, "a bigint, b int", (1, 8), (-1, 8), (2, 3), (1, 0), (2**62, 1)
    )
    assert values == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None, None]


def test_percent_change_is_null_for_zero_or_null_base_and_does_not_overflow(spark):
    change = numbers.percent_change(F.col("a"), F.col("b"))
    cases = [(150, 100), (5, 0), (5, None), (2**62, -(2**62))]
    assert evaluate(spark, change, "a bigint, b bigint", *cases) == [
        50.0,
        None,
        None,
        -200.0,
    ]


def test_quarters_are_consecutive_across_year_boundary(spark):
    days = date(2024, 12, 31), date(2025, 1, 1)
    assert evaluate(spark, dates.quarter_number("d"), "d date", *days) == [8100, 8101]
    quarter_starts = evaluate(spark, dates.quarter_start("d"), "d date", *days)
    assert quarter_starts == [date(2024, 10, 1), date(2025, 1, 1)]


def test_years_before_handles_leap_day():
    assert dates.years_before(date(2024, 2, 29), 5) == date(2019, 2, 28)


def test_to_timestamp_ntz_ignores_session_time_zone(spark):
    timestamp = datetime(2026, 3, 29, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert (
            spark.range(1).select(dates.to_timestamp_ntz(timestamp)).first()[0]
            == timestamp
        )


def test_unknown_and_null_codes_get_default_label(spark):
    label = text.decode("code", {"1": "one"}, F.lit("other"))
    assert evaluate(spark, label, "code string", "1", " 1", None) == [
        "one",
        "other",
        "other",
    ]


def test_special_characters_are_escaped_in_sql_literals_and_identifiers(spark):
    special_text = "it's a \\ `back.tick` \\n"
    result_df = (
        spark.range(1)
        .select(*alias_expressions(**{special_text: literal(special_text)}))
        .selectExpr(quoted(special_text))
    )
    assert result_df.first().asDict() == {special_text: special_text}
