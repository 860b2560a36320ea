"""Distributed reads, writes and checksums for text files of any size."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from martwright.sources import filesystem
from martwright.sources.frames import create_small_df

CONCAT_CAPABILITY = "fs.capability.paths.concat"
COPY_BUFFER_BYTES = 4 << 20

# An arbitrary 128-bit prime, used as the modulus for file fingerprints.
PRIME = 0xCC976B8B6D46B43067F3999CBBE29581

PartConcatenator = Callable[[SparkSession, dict[str, int], str], None]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file`` and its input split's ``start`` offset.

    The lines of a split are contiguous and in order within a single partition.
    """
    return spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS start",
        "value AS line",
    )


def checksum(spark: SparkSession, path: str) -> str:
    """Compute a content checksum of a file or folder, ignoring file names and timestamps.

    Each file is hashed as one integer modulo a prime (Karp and Rabin, 1987). Hashes of consecutive
    splits can be combined, so large files are hashed in parallel and split boundaries do not affect
    the result. This detects accidental changes but not deliberate tampering.
    """

    # Nested functions are pickled by value, so executors do not need this library installed.
    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = {}
        for batch in filter(len, batches):
            keys = np.column_stack([column.to_numpy() for column in batch.columns[:-1]])
            offsets = [
                0,
                *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1),
                len(batch),
            ]
            lines_by_split = pa.ListArray.from_arrays(
                offsets, batch["line"].cast(pa.binary())
            )
            for key, chunk in zip(
                keys[offsets[:-1]].tolist(), pc.binary_join(lines_by_split, b"\n")
            ):
                data, (length, remainder) = chunk.as_py() + b"\n", splits.get(
                    tuple(key), (0, 0)
                )
                remainder = (
                    remainder * pow(256, len(data), PRIME) + int.from_bytes(data)
                ) % PRIME
                splits[tuple(key)] = length + len(data), remainder
        for key, (length, remainder) in splits.items():
            yield pa.record_batch(
                {"split": [key], "length": [length], "rest": [str(remainder)]}
            )

    lines = read_lines(spark, [path]).selectExpr(
        "xxhash64(file)", "file_size", "start", "line"
    )
    hashes_df = lines.mapInArrow(
        hash_splits, "split array<bigint>, length bigint, rest string"
    )
    fingerprints = []
    for (_, size), splits in groupby(
        sorted(hashes_df.collect()), lambda row: row.split[:2]
    ):
        remainder = 0
        for split in splits:
            remainder = (
                remainder * pow(256, split.length, PRIME) + int(split.rest)
            ) % PRIME
        fingerprints.append((size, remainder))
    return hashlib.sha256(repr(sorted(fingerprints)).encode()).hexdigest()


def write_parts(lines: DataFrame, folder: str) -> dict[str, int]:
    """Write a text column to a new folder and return part file sizes by path, in row order."""
    lines.write.options(maxRecordsPerFile=0, compression="none").text(
        folder, lineSep="\n"
    )
    file_system, path = filesystem.locate(lines.sparkSession, folder)
    files = [
        (entry.getPath().getName(), entry.getLen())
        for entry in file_system.listStatus(path)
    ]
    part_files = [
        (int(match[1]), name, size)
        for name, size in files
        if size and (match := re.match(r"part-(\d+)", name))
    ]
    return {f"{folder}/{name}": size for _, name, size in sorted(part_files)}


def write_single_file(lines: DataFrame, path: str, header: str) -> None:
    """Write a ``header`` line and a text column to a single new file, preserving row order.

    Tasks write part files, which are then concatenated. On a mounted file system, tasks copy the
    parts to their offsets in parallel; HDFS concatenates their blocks without copying. Stores that
    support neither fall back to streaming the bytes through the driver in constant memory.
    """
    spark = lines.sparkSession
    staging_folder = f"{path}.parts-{uuid.uuid4().hex}"
    file_system, staging_path = filesystem.locate(spark, staging_folder)
    try:
        header_path = f"{staging_folder}/heading"
        parts = {
            header_path: len(header.encode()) + 1,
            **write_parts(lines, staging_folder),
        }
        filesystem.create_text(spark, header_path, f"{header}\n")
        concat_parts = _way_to_join(file_system, staging_path)
        concat_parts(spark, parts, path)
        if file_system.getFileStatus(_hadoop_path(spark, path)).getLen() != sum(
            parts.values()
        ):
            raise OSError(f"{path} does not have the size of its parts")
    finally:
        file_system.delete(staging_path, True)


def _way_to_join(file_system: JavaObject, folder: JavaObject) -> PartConcatenator:
    if file_system.getUri().getScheme() == "file":
        return _copy_in_tasks
    return (
        _concatenate
        if file_system.hasPathCapability(folder, CONCAT_CAPABILITY)
        else _stream
    )


def _copy_in_tasks(spark: SparkSession, parts: dict[str, int], path: str) -> None:
    """Copy parts to their offsets in the output file in parallel. Task retries are idempotent."""
    file_system, _ = filesystem.locate(spark, path)
    output_path, *part_paths = (
        file_system.makeQualified(_hadoop_path(spark, name)).toUri().getPath()
        for name in (path, *parts)
    )

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open(row["part"], "rb") as source, open(
                output_path, "r+b"
            ) as destination:
                destination.seek(row["offset"])
                shutil.copyfileobj(source, destination, COPY_BUFFER_BYTES)
                destination.flush()
                os.fsync(destination.fileno())
                yield pa.record_batch({"copied": [source.tell()]})

    open(output_path, "xb").close()
    offsets = accumulate(parts.values(), initial=0)
    parts_df = create_small_df(
        spark, zip(part_paths, offsets), "part string, offset bigint"
    )
    bytes_copied_df = (
        parts_df.repartition(len(parts))
        .mapInArrow(copy_parts, "copied bigint")
        .groupBy()
        .sum()
    )
    if bytes_copied_df.first()[0] != sum(parts.values()):
        raise OSError(f"not all parts reached {path}")


def _concatenate(spark: SparkSession, parts: dict[str, int], path: str) -> None:
    first_part, *remaining_parts = parts
    file_system, target_path = filesystem.locate(spark, first_part)
    if remaining_parts:
        source_paths = spark._jvm.java.lang.reflect.Array.newInstance(
            target_path.getClass(), len(remaining_parts)
        )
        for index, part in enumerate(remaining_parts):
            source_paths[index] = _hadoop_path(spark, part)
        file_system.concat(target_path, source_paths)
    filesystem.move(spark, first_part, path)


def _stream(spark: SparkSession, parts: dict[str, int], path: str) -> None:
    file_system, output_path = filesystem.locate(spark, path)
    with closing(file_system.create(output_path, False)) as destination:
        for part in parts:
            with closing(file_system.open(_hadoop_path(spark, part))) as source:
                source.transferTo(destination)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return filesystem.locate(spark, path)[1]
