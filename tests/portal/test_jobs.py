"""Tests for loading, cleaning and sampling the portal logs. The malformed records are synthetic."""

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from martwright.operators.checks import IntegrityError
from martwright.portal import jobs, queries, sql
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Namespace
from tests.support import rows, run_sql, write_csv_files, write_table

RECORD = '1,2,6,3,"1,5"' + "," * 17


def test_reload_overwrites_tables(spark, tmp_path, target):
    source = write_csv_files(
        tmp_path, user_logs=[RECORD, RECORD], departments=['1,"a, ""b"""']
    )
    for _ in range(2):
        assert jobs.load_csv(spark, source, target) == {
            "user_logs": 2,
            "departments": 1,
        }
    assert (
        rows(read_table(spark, target, "user_logs"), "userid", "s_all_avg")
        == [(2, "1,5")] * 2
    )
    assert rows(read_table(spark, target, "departments")) == [(1, 'a, "b"')]


@pytest.mark.parametrize(
    ("record", "department", "error"),
    [
        (RECORD + ",", "2,b", Py4JJavaError),
        ("x" + RECORD, "2,b", Py4JJavaError),
        (RECORD, "1,b", IntegrityError),
        (RECORD, ",b", IntegrityError),
    ],
)
def test_load_fails_atomically_on_invalid_record(
    spark, tmp_path, target, record, department, error
):
    source = write_csv_files(
        tmp_path, user_logs=[RECORD, record], departments=["1,a", department]
    )
    with pytest.raises(error):
        jobs.load_csv(spark, source, target)
    assert Namespace(spark, target).manifest.tables == {}


def test_rejected_rows_are_quarantined_unchanged_or_raise_in_strict_mode(
    spark, tmp_path, target
):
    means = ["1,5", "1.5", None, "", "1,2,3"]
    write_table(
        tmp_path,
        "user_logs",
        [{"s_all_avg": m, "s_course_viewed_avg": m} for m in means],
    )
    with pytest.raises(IntegrityError):
        jobs.clean(spark, str(tmp_path), target, strict=True)
    assert Namespace(spark, target).manifest.tables == {}

    jobs.clean(spark, str(tmp_path), target)
    namespace = Namespace(spark, target)
    columns = ("s_all_avg", "s_course_viewed_avg")
    assert rows(namespace.read(jobs.CLEAN_LOGS), *columns) == [
        (None, None),
        (1.5, "1.5"),
        (1.5, "1.5"),
    ]
    assert rows(namespace.read(jobs.REJECTED_LOGS), *columns) == [
        ("", ""),
        ("1,2,3", "1,2,3"),
    ]


@pytest.mark.parametrize(
    ("query", "size", "population"),
    [
        (queries.portal_log_sample, 5, "FROM user_logs"),
        (queries.log_department_preview, 10, sql.LOGS_WITH_DEPARTMENT),
    ],
    ids=["sample", "preview"],
)
def test_samples_and_previews_are_subsets_of_source_rows(
    spark, data_dir, query, size, population
):
    population_counts = Counter(run_sql(population, data_dir).fetchall())
    sample_counts = Counter(rows(query(spark, data_dir)))
    assert sample_counts.total() == min(size, population_counts.total())
    assert sample_counts <= population_counts
