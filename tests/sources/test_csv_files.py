"""Tests for CSV round trips, strict loading and type inference. Malformed files are synthetic."""

import csv
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from martwright.sources.csv_files import find_csv, infer_csv, read_csv, write_csv
from martwright.sources.frames import create_small_df
from tests.support import rows

SCHEMA = "id bigint, text string, area double"
TEXTS = [
    "1,5",
    '[{"a": "b"}]',
    '"',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    " a ",
    " ",
    "#a",
    "null",
]
TEXTS += ["е\u0308😀", "я" * 70_000]


def test_values_round_trip_through_spark_and_python_readers(spark, target):
    records = [(2**63 - 1 - i, text, 0.1 + i / 3) for i, text in enumerate(TEXTS)]
    write_csv(
        create_small_df(spark, records, SCHEMA).coalesce(1), target, rows_per_file=5
    )
    assert rows(read_csv(spark, target, SCHEMA)) == sorted(records)

    parts = []
    for path in Path(target).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append([record["text"] for record in csv.DictReader(file)])
    assert max(map(len, parts)) == 5
    assert sorted(text for part in parts for text in part) == sorted(TEXTS)


def test_special_character_combinations_round_trip(spark, target):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('",\n\r\t\0\\# ', repeat=size)
    ]
    df = create_small_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    write_csv(df, target)
    assert rows(read_csv(spark, target, "first string, last string")) == rows(df)


def test_null_and_empty_string_are_written_as_empty_fields(spark, target):
    write_csv(
        create_small_df(spark, [(1, "", None), (None, None, None)], SCHEMA).coalesce(1),
        target,
    )
    [path] = Path(target).glob("*.csv")
    assert path.read_text() == "id,text,area\n1,,\n,,\n"
    assert rows(read_csv(spark, target, SCHEMA)) == [
        (None, None, None),
        (1, None, None),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_columns_by_position_from_crlf_file(spark, tmp_path, multiline):
    (tmp_path / "t.csv").write_bytes(b'x,y,z\r\n1,"a,b",2.5\r\n2,c,3')
    df = read_csv(spark, find_csv(spark, str(tmp_path), "t"), SCHEMA, multiline)
    assert rows(df) == [(1, "a,b", 2.5), (2, "c", 3.0)]
    assert find_csv(spark, str(tmp_path), "other") is None


@pytest.mark.parametrize("record", ["2,b", "2,b,1.0,extra", "2.5,b,1.0", "two,b,1.0"])
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "t.csv").write_text(f"id,text,area\n1,a,1.0\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "t.csv"), SCHEMA).collect()


def test_infers_schema_from_all_records(spark, tmp_path):
    lines = [
        "whole,late.decimal,huge,day,suffixed,nothing",
        *["1,1,1,2024-01-01,1,"] * 3000,
    ]
    lines += [f"-{2**63},2.5,{2**63},2024-01-02,1d,", ",,,,,"]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    result = infer_csv(spark, str(tmp_path / "t.csv"))
    assert dict(result.frame.dtypes) == {
        "whole": "bigint",
        "late.decimal": "double",
        "huge": "double",
        "day": "string",
        "suffixed": "string",
        "nothing": "string",
    }
    assert result.row_count == result.null_counts["nothing"] == 3002
    assert result.null_counts["whole"] == 1
    assert (-(2**63), 2.5, 2.0**63, "2024-01-02", "1d", None) in rows(result.frame)
