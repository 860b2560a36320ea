"""Test exact deduplication within a single load and across incremental loads."""

import re

import duckdb
import pytest

from martwright.llm import queries, sql
from martwright.llm.corpus import read_corpus
from martwright.llm.digest_index import (
    compact,
    deduplicate,
    compute_digests,
    open_index,
)
from tests.llm.support import make_corpus, make_edge_case_rows
from tests.support import assert_same_rows, executed_plan, rows


def find_duplicates_with_sql(df):
    connection = duckdb.connect()
    connection.register("documents", df.toArrow())
    return connection.sql(sql.EXACT_DUPLICATES).fetchall()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_same_rows(
        result_df.collect(), find_duplicates_with_sql(read_corpus(spark, sample_dir))
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("instalments", [1, 3])
def test_edge_cases_and_duplicates_match_sql_for_any_batch_count(
    spark, target, instalments
):
    case_variants = [
        (1, "Äb"),
        (2, "äb"),
        (3, "ÄB"),
        (-5, "one"),
        (4, "HIGHEST ID"),
        (4, "HIGHEST ID"),
    ]
    documents_df = make_corpus(spark, [*case_variants, *make_edge_case_rows()])
    assert_same_rows(
        deduplicate(documents_df, target, instalments).collect(),
        find_duplicates_with_sql(documents_df),
    )


def test_index_persists_across_loads_and_reruns_are_idempotent(spark, target):
    deduplicate(make_corpus(spark, [(1, "old"), (2, "OLD")]), target)
    incoming_df = make_corpus(spark, [(3, "Old"), (4, "new"), (5, "new")])
    for _ in range(2):
        actual = rows(deduplicate(incoming_df, target), "doc_id", "keep_id", "kept")
        assert actual == [(3, 2, False), (4, 5, False), (5, 5, True)]
    with open_index(spark.newSession(), target, buckets=3) as index:
        assert index.buckets == 8
        assert rows(spark.table(index.table), "keep_id") == [(2,), (5,)]


def test_anti_join_does_not_shuffle_the_bucketed_index(spark, target):
    with open_index(spark, target, buckets=4) as index:
        assert index.add(compute_digests(make_corpus(spark, [(1, "a"), (2, "b")]))) == 2
        plan = executed_plan(
            index.unseen(compute_digests(make_corpus(spark, [(3, "a"), (4, "c")])))
        )
    assert re.search("SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert not re.search("Python|Arrow|Pandas", plan)
    index_side = re.split(r"\n\s+\+- \*\(\d+\) Sort ", plan)[-1]
    assert "FileScan" in index_side and "Exchange" not in index_side


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, target, tmp_path
):
    with open_index(spark, target, buckets=2) as index:
        for ids in (range(30), range(30, 60)):
            index.add(
                compute_digests(make_corpus(spark, [(i, f"text {i}") for i in ids]))
            )
    compacted_path = tmp_path / "compacted"
    assert [
        compact(spark, target, str(compacted_path), buckets=3) for _ in range(2)
    ] == [60, 0]
    assert len(list(compacted_path.glob("entries/*.parquet"))) == 3
    result_df = deduplicate(
        make_corpus(spark, [(100, "TEXT 7"), (101, "text 47")]), str(compacted_path)
    )
    assert rows(result_df, "doc_id", "keep_id") == [(100, 7), (101, 47)]
    with pytest.raises(FileNotFoundError):
        compact(spark, str(tmp_path / "missing"), str(compacted_path))


def test_empty_table_has_no_duplicates(spark, target):
    assert rows(deduplicate(make_corpus(spark, []), target)) == []
