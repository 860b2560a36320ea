"""Tests for the reproducibility and row counts of exported datasets."""

from datetime import date

import pytest

from martwright.sources.frames import create_small_df
from martwright.synthetic import hr, market, queries, registry, tables
from tests.support import rows, run_sql

TODAY = date(2026, 7, 1)


@pytest.mark.parametrize(
    ("module", "size"),
    [
        (hr, hr.CompanySize(60)),
        (market, market.MarketSize(20, 60, 60)),
        (registry, market.MarketSize(20, 60, 60)),
    ],
)
def test_output_depends_on_seed_but_not_partition_count(
    spark, monkeypatch, module, size
):
    def generate(seed):
        return [rows(df) for df in module.generate(spark, size, seed, TODAY).values()]

    single_task_output = generate(7)
    monkeypatch.setattr(tables, "MOST_TASK_ROWS", 13)
    assert generate(7) == single_task_output
    assert all(
        reseeded != original
        for reseeded, original in zip(generate(8), single_task_output)
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (queries.synth_hr_dataset, "employee_knowledge"),
        (queries.synth_estate_dataset, "estate_properties"),
        (queries.synth_registry_dataset, "estate_transactions"),
    ],
)
def test_dataset_row_count_matches_source_table(spark, request, folder, query, measure):
    data_dir = request.getfixturevalue(folder)
    generated = rows(query(spark, data_dir))
    expected_count = len(run_sql(f"FROM {measure}", data_dir).fetchall())
    assert [row[0] for row in generated] == list(range(1, expected_count + 1))
    assert not any(None in row for row in generated)


def test_record_ids_follow_parent_key_order_even_for_large_keys(spark):
    def generate_ids(keys, numbered=False):
        parents_df = create_small_df(spark, [(key,) for key in keys], "key bigint")
        children_expr = "array(struct(0), struct(0))"
        children_df = tables.explode_child_records(
            parents_df, "key", children_expr, 2, "id", numbered
        )
        return [record_id for _, record_id in rows(children_df, "key", "id")]

    assert (
        generate_ids([1, 2, 3], numbered=True)
        == generate_ids([3, 1, 2])
        == [*range(1, 7)]
    )
    assert generate_ids([1, 2, 2**63 - 1]) == [*range(1, 7)]
