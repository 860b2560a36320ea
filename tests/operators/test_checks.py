"""Tests for primary key, foreign key and column constraint checks."""

import pytest

from martwright.operators import checks
from martwright.sources.frames import create_small_df
from tests.support import rows

SCHEMA = "a int, b int, text string"
POSITIVE_RULE = checks.Rule("positive", "b > 0", "b")


def test_key_violations_reports_duplicate_and_null_keys(spark):
    df = create_small_df(
        spark, [(1, 1, "x"), (1, 1, "y"), (1, None, "x"), (1, 2, "x")], SCHEMA
    )
    assert rows(checks.key_violations(df, ["a", "b"])) == [(1, None, 1), (1, 1, 2)]


def test_dangling_references_reports_orphans_and_ignores_nulls(spark):
    child = create_small_df(spark, [(1, 1, "x"), (2, None, "x"), (3, 9, "x")], SCHEMA)
    parent = create_small_df(spark, [(1,), (None,)], "id int")
    assert rows(checks.dangling_references(child, {"b": parent})) == [(3, "b", 9)]


def test_rules_report_each_violation_and_ignore_null_conditions(spark):
    df = create_small_df(
        spark, [(1, None, "😀😀"), (2, 0, "абв"), (3, 1, None)], SCHEMA
    )
    rules = [POSITIVE_RULE, checks.max_length("text", 2), checks.not_null("text")]
    assert rows(checks.rule_violations(df, rules, ["a"])) == [
        (2, "positive", "0"),
        (2, "text_length", "абв"),
        (3, "text_not_null", None),
    ]


@pytest.mark.parametrize(
    "bad", [(1, 5, "repeated key"), (None, 5, "null key"), (3, 0, "rule")]
)
def test_require_primary_key_raises_on_any_violation(spark, bad):
    valid_rows = [(1, 1, "x"), (2, None, "x")]
    checks.require_primary_key(
        create_small_df(spark, valid_rows, SCHEMA), "example", ["a"], POSITIVE_RULE
    )
    with pytest.raises(checks.IntegrityError, match="example breaks its key"):
        checks.require_primary_key(
            create_small_df(spark, [*valid_rows, bad], SCHEMA),
            "example",
            ["a"],
            POSITIVE_RULE,
        )
