"""Tests for parallel single-file writes and distributed checksums."""

import hashlib
import random
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from martwright.session import settings
from martwright.sources import text_files
from martwright.sources.csv_files import export_csv
from martwright.sources.frames import create_small_df
from martwright.sources.text_files import checksum


@pytest.mark.parametrize("way", ["_copy_in_tasks", "_concatenate", "_stream"])
def test_merges_part_files_into_one_sorted_file(spark, target, monkeypatch, way):
    part_counts = []

    def merge_parts(spark, parts, path):
        part_counts.append(len(parts))
        getattr(text_files, way)(spark, parts, path)

    monkeypatch.setattr(text_files, "_way_to_join", lambda *_: merge_parts)
    monkeypatch.setattr(text_files.filesystem, "locate", mock_concat_filesystem(spark))
    df = spark.range(900).selectExpr("if(id % 3 = 0, 7, 450 - id) AS key", "id")
    export_csv(spark, target, {"t": spark.range(5)})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert export_csv(spark, target, {"t": df}, single_files=True) == {"t": 900}
    expected = "".join(f"{key},{row_id}\n" for key, row_id in sorted(df.collect()))
    assert Path(target, "t.csv").read_text() == f"key,id\n{expected}"
    assert part_counts == [1 + 8] and not list(Path(target).rglob("*.parts-*"))


def mock_concat_filesystem(spark):
    """Return a `locate` stub that wraps the local file system with a simulated HDFS concat."""
    original_locate = text_files.filesystem.locate

    def concat(destination, sources):
        files = [Path(path.toUri().getPath()) for path in (destination, *sources)]
        files[0].write_bytes(b"".join(file.read_bytes() for file in files))

    mock_fs = Mock(wraps=original_locate(spark, "/")[0], concat=concat)
    return lambda _, path: (mock_fs, original_locate(spark, path)[1])


def test_quotes_fields_only_when_required(spark, target):
    texts = [None, "", " a ", "a\\", "#", "a,b", 'a"b', "a\nb", "a\rb", "е\u0308😀"]
    df = create_small_df(spark, enumerate(texts), "id bigint, `a,b` string")
    export_csv(spark, target, {"t": df, "none": df.limit(0)}, single_files=True)
    assert Path(target, "none.csv").read_bytes() == b'id,"a,b"\n'
    assert Path(target, "t.csv").read_bytes().decode() == (
        'id,"a,b"\n0,\n1,\n2, a \n3,a\\\n4,#\n5,"a,b"\n6,"a""b"\n7,"a\nb"\n8,"a\rb"\n9,е\u0308😀\n'
    )


def test_doubles_use_shortest_representation_without_exponent(spark, target):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        -1.0,
        52.0,
        0.25,
        1e7,
        -1e-5,
        2e23,
        0.1 + 0.2,
        5e-324,
        12345678.9,
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 20) for _ in range(300)]
    export_csv(
        spark,
        target,
        {"t": create_small_df(spark, enumerate(values), "n int, x double")},
        True,
    )
    actual = [
        line.split(",")[1]
        for line in Path(target, "t.csv").read_text().splitlines()[1:]
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert actual[:11] == expected[:11] and [*map(len, actual)] == [*map(len, expected)]
    assert [*map(float, actual)] == values


@pytest.mark.parametrize("split", ["128m", "700"])
def test_checksum_is_independent_of_split_size(spark, tmp_path, split):
    content = random.Random(0).randbytes(9000) + b"\n\n\r\n"
    (tmp_path / "t").write_bytes(content)
    expected = repr([(len(content), int.from_bytes(content) % text_files.PRIME)])
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split, **arrow_conf}):
        assert (
            checksum(spark, str(tmp_path))
            == hashlib.sha256(expected.encode()).hexdigest()
        )


def test_checksum_depends_on_content_and_line_order_but_not_file_names(spark, tmp_path):
    def hash_files(**files):
        folder = tmp_path / str(len(list(tmp_path.iterdir())))
        folder.mkdir()
        for name, content in files.items():
            (folder / name).write_text(content)
        return checksum(spark, str(folder))

    assert hash_files(a="1\n2\n", b="3\n") == hash_files(y="3\n", z="1\n2\n")
    variants = [
        hash_files(a=text) for text in ("1\n2\n", "2\n1\n", "1\n2", "\0001\n2\n", "")
    ]
    assert (
        len(
            {
                *variants,
                hash_files(a="1\n", b="2\n"),
                hash_files(a="1\n2\n", b="1\n2\n"),
            }
        )
        == 7
    )
