"""Tests for parallel reads of large CSVs against Python's csv module. Malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from martwright.session import settings
from martwright.sources.csv_files import find_csv, infer_csv, read_csv
from martwright.sources.csv_records import read_records
from tests.support import executed_plan, rows

SCHEMA = "id bigint, first string, last string"
HEADER = "id,first,last\n"


def generate_records(count, letters='ab,"\n\r \\#я\0😀'):
    rng = random.Random(count)

    def generate_text():
        return "".join(rng.choices(letters, k=rng.choice([0, 1, 3, 30]))) or None

    return [(record_id, generate_text(), generate_text()) for record_id in range(count)]


def to_csv_text(records, line_terminator="\n"):
    def format_record(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_record, records))


def load(spark, folder, content):
    folder.mkdir(exist_ok=True)
    (folder / "t.csv").write_bytes(content.encode())
    return read_csv(spark, find_csv(spark, str(folder), "t"), SCHEMA)


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


@pytest.mark.usefixtures("small_splits")
def test_preserves_multiline_fields_across_split_boundaries(spark, tmp_path):
    embedded_csv = '\n7,a,b\n\n8,"c",d' * 700
    records = [
        *generate_records(400),
        (400, embedded_csv, '"\n"'),
        (401, "\uffff", "a\uffffb"),
    ]
    df = load(
        spark,
        tmp_path / "term [1] 5%",
        HEADER + to_csv_text(records).removesuffix("\n"),
    )
    assert rows(df) == records
    assert count_nonempty_partitions(df) > 4


@pytest.mark.usefixtures("small_splits")
def test_file_without_multiline_fields_is_split_without_shuffle(spark, tmp_path):
    records = generate_records(400, letters='ab," я')
    df = load(
        spark, tmp_path, HEADER + to_csv_text(records, "\r\n") + '\n400,5" pipe,\n'
    )
    assert rows(df) == [*records, (400, '5" pipe', None)]
    assert count_nonempty_partitions(df) > 4
    assert "FileScan csv" in executed_plan(df) and "Exchange" not in executed_plan(df)


@pytest.mark.parametrize(
    "content",
    [
        "\ufeff" + to_csv_text([("a", "b", "c"), *generate_records(300)], "\r\n"),
        '\n\n"an\nid",b,c\n' + to_csv_text(generate_records(300), "\n\n"),
        HEADER + '-2,5" pipe,\n' + to_csv_text(generate_records(300)) + '-1,6" pipe,\n',
        HEADER + to_csv_text(generate_records(300)) + '-1,a,"never\nclosed',
    ],
    ids=["windows", "blank lines", "stray quotes", "open end"],
)
def test_split_read_matches_single_task_read(spark, tmp_path, request, content):
    single_task_rows = rows(load(spark, tmp_path, content))
    request.getfixturevalue("small_splits")
    assert (
        rows(load(spark, tmp_path, content)) == single_task_rows
        and len(single_task_rows) >= 300
    )


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("record", ["2,b", "2,b,c,extra", "2.5,b,c"])
def test_split_read_fails_on_malformed_record(spark, tmp_path, record):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load(
            spark, tmp_path, HEADER + to_csv_text(generate_records(100)) + record
        ).collect()


@pytest.mark.usefixtures("small_splits")
def test_reads_mixed_file_types_but_rejects_mismatched_headers(spark, tmp_path):
    parts = {"small": generate_records(9), "flat": generate_records(200, "a")}
    parts["wrapped"] = generate_records(200)
    for name, records in parts.items():
        (tmp_path / f"{name}.csv").write_bytes((HEADER + to_csv_text(records)).encode())
    parts["packed"] = generate_records(900)
    (tmp_path / "p.csv.gz").write_bytes(
        gzip.compress((HEADER + to_csv_text(parts["packed"])).encode())
    )
    df = infer_csv(spark, str(tmp_path)).frame
    assert df.dtypes == [("id", "bigint"), ("first", "string"), ("last", "string")]
    assert sorted(rows(df), key=str) == sorted(sum(parts.values(), []), key=str)

    (tmp_path / "other.csv").write_bytes(
        f"id,last,first\n{to_csv_text(generate_records(120))}".encode()
    )
    with pytest.raises(SparkRuntimeException, match="header differs"):
        infer_csv(spark, str(tmp_path))


def test_records_are_numbered_per_file_when_tasks_read_multiple_splits(spark, tmp_path):
    texts = {
        f"{size}.csv": [to_csv_text([r], "") for r in generate_records(size)]
        for size in (90, 130)
    }
    for name, records in texts.items():
        (tmp_path / name).write_bytes("\n".join(records).encode())
    (tmp_path / "stray.csv").write_text('5" pipe\nb\n')
    split_conf = {
        "maxPartitionBytes": "1700",
        "openCostInBytes": "0",
        "maxPartitionNum": "2",
    }
    overrides = {f"spark.sql.files.{name}": value for name, value in split_conf.items()}
    with settings(
        spark, overrides | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        records_df, unsplittable_files = read_records(spark, [str(tmp_path)])
    assert [name.rpartition("/")[2] for name in unsplittable_files] == ["stray.csv"]
    actual_df = records_df.selectExpr(
        "substring_index(file, '/', -1)", "record_no", "record"
    )
    assert rows(actual_df) == sorted(
        (name, *numbered)
        for name, records in texts.items()
        for numbered in enumerate(records)
    )
