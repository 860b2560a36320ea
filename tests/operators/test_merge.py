"""Tests for the merge, upsert, insert and update operators."""

import pytest
from pyspark.sql import functions as F

from martwright.operators.merge import (
    insert_if_absent,
    merge,
    update_from,
    update_where,
    upsert,
)
from martwright.sources.frames import create_empty_df, create_small_df
from tests.support import executed_plan, rows

SCHEMA = "id int, value string, note string"


@pytest.fixture
def target(spark):
    return create_small_df(
        spark, [(1, "old", "a"), (2, "old", "b"), (3, "old", "c")], SCHEMA
    )


@pytest.fixture
def source(spark):
    return create_small_df(
        spark, [(2, "new"), (3, None), (4, "new")], "id int, value string"
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (upsert, [(1, "old", "a"), (2, "new", "b"), (3, None, "c"), (4, "new", None)]),
        (
            insert_if_absent,
            [(1, "old", "a"), (2, "old", "b"), (3, "old", "c"), (4, "new", None)],
        ),
        (update_from, [(1, "old", "a"), (2, "new", "b"), (3, None, "c")]),
    ],
)
def test_merge_operators_are_idempotent(target, source, operator, expected):
    merged = operator(target, source, ["id"])
    assert rows(merged) == expected
    assert rows(operator(merged, source, ["id"])) == expected


def test_merge_applies_overwrite_and_insert_conditions(target, source):
    overwrite = {"value": "source.value IS NOT NULL"}
    merged = merge(
        target, source, ["id"], overwrite=overwrite, insert="source.value != 'new'"
    )
    assert rows(merged) == [(1, "old", "a"), (2, "new", "b"), (3, "old", "c")]


def test_upsert_into_empty_target_skips_join(spark, source):
    merged = upsert(create_empty_df(spark, SCHEMA), source, ["id"])
    assert "Join" not in executed_plan(merged)
    assert rows(merged) == [(2, "new", None), (3, None, None), (4, "new", None)]


def test_update_where_skips_rows_with_false_or_null_condition(target):
    updated = update_where(
        target, "nullif(id, 1) > 2", value=F.col("note"), note=F.col("value")
    )
    assert rows(updated) == [(1, "old", "a"), (2, "old", "b"), (3, "c", "old")]
