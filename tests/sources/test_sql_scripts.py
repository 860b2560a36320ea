"""Tests for upsert scripts, run on embedded DuckDB, which shares PostgreSQL's upsert syntax."""

from datetime import date
from pathlib import Path

import duckdb
import pytest
from martwright.portal import sql
from martwright.sources import sql_scripts
from martwright.sources.frames import create_small_df
from tests.support import assert_same_rows, rows


def apply(connection, folder):
    script = "".join(
        path.read_text("utf-8") for path in sorted(Path(folder).glob("*.sql"))
    )
    connection.execute(f"BEGIN; {script} COMMIT;")


def test_only_last_batch_per_file_is_partial_and_rerun_overwrites_scripts(
    spark, target, monkeypatch
):
    monkeypatch.setattr(sql_scripts, "ROWS_PER_FILE", 2600)
    for num_rows, num_files in ((7000, 3), (1000, 1), (0, 0)):
        df = spark.range(num_rows).selectExpr("id", "-id AS twin")
        assert (
            sql_scripts.export_upserts(df, target, "s", "t", "id INT", ["id"])
            == num_rows
        )
        ddl_file, *upsert_files = sorted(Path(target, "s").glob("*.sql"))
        assert ddl_file.read_text() == "CREATE TABLE IF NOT EXISTS t (id INT);\n"
        batch_sizes = [
            [line.count("),(") + 1 for line in file.open()] for file in upsert_files
        ]
        assert len(batch_sizes) == num_files and sum(map(sum, batch_sizes)) == num_rows
        assert all(
            set(sizes[:-1]) <= {1000} and sizes[-1] <= 1000 for sizes in batch_sizes
        )
        counts_df = (
            sql_scripts.read_upserts(spark, target, "s").groupBy("statement_id").count()
        )
        assert [count for count, in rows(counts_df, "count")] == sorted(
            sum(batch_sizes, [])
        )


def test_upsert_preserves_text_and_dates_and_overwrites_with_nulls(spark, target):
    # The SQL injection string is synthetic test data.
    texts = ["", None, "it's", "'); DROP TABLE a.t; --", "a\\", "\\'", "(я)\r\n"]
    records = [(2**63 - 1 - i, text, date(2024, 2, 29)) for i, text in enumerate(texts)]
    connection = duckdb.connect()
    columns = "id BIGINT PRIMARY KEY, text TEXT, day DATE"
    for batch in (
        [(key, "old", None) for key, *_ in records] + [(0, "stays", None)],
        records,
    ):
        df = create_small_df(spark, batch, "id bigint, text string, day date")
        sql_scripts.export_upserts(df, target, "s", "a.t", columns, ["id"])
        apply(connection, f"{target}/s")
    assert_same_rows(
        connection.execute("FROM a.t").fetchall(), [*records, (0, "stays", None)]
    )
    assert sql_scripts.read_upserts(spark, target, "s").count() == len(records)
    with pytest.raises(ValueError, match="plain name"):
        sql_scripts.export_upserts(df, target, "s", "t; --", columns, ["id"])
