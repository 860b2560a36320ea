"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.frames import create_small_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "line",
    "lines",
    "length",
    "digest",
    "fingerprint",
    "block",
    "label",
    "words",
]

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(70_000))

# Two words constructed to collide under the unkeyed hash.
COLLIDING_WORDS = "jntxbqdvaazaazaz\nutmitdejqoxufdqd"

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünïcode ÀB c — “quoted” 日本語 😀 İ é",
    "nul\x00byte\x1cand\x85next",
    "x" * 70 + " " + "x" * 69 + "y " + "z" * 5000,
    "it's <|endoftext|> ... 1234 ́mark",
    "\n\nblank lines\r\n\n",
    LONG_TEXT,
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition corpus with extra columns that conflict with internal names."""
    documents = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return documents.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a null id, and the min and max bigint ids."""
    boundary_rows = [(-(2**63), "lowest id"), (2**63 - 1, "highest id")]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), (None, "no id"), *boundary_rows]


def filter_valid_rows(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 2000
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution, as in natural text."""
    return [f"t{int(vocabulary ** rng.random())}" for _ in range(num_words)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with replacements at random positions."""
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"e{rng.randrange(10**6)}"
    return edited_words


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return regex.findall(r"[\pL\pM\pN]+", text.lower())
