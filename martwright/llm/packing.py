"""Build training sequences that never cross document boundaries and need no padding.

Each document is split into power-of-two pieces following the binary decomposition of its length.
Pieces are bucketed by length, and each batch is drawn from one bucket (Pouransari et al., 2024,
"Dataset Decomposition").
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm import arrays
from martwright.llm.corpus import select_texts
from martwright.llm.storage import store
from martwright.llm.tasks import Columns, map_chunks, split_by_budget
from martwright.llm.words import tokenize_whitespace
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import with_row_number

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# A worker clears its cache once it exceeds this many token ids, which bounds its memory use.
REMEMBERED_IDS = 8_000_000

# Limit the text per tokenizer call, since its output takes on the order of 100 bytes per token.
ENCODE_BATCH_SIZE = 1 << 16


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    longest: int = 4096,
    *,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the ids into power-of-two pieces.

    Emits as many pieces of ``longest`` tokens as fit, then pieces of decreasing length. Each row
    has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the token ids packed as
    little-endian uint32. Empty text yields one piece containing only the EOS token. Duplicate rows
    are split once per occurrence.

    Set ``word_by_word`` for a tokenizer that drops whitespace and never merges across it. Each
    distinct word is then encoded once and cached, which gives the same ids several times faster.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def build_pieces(chunk: pa.RecordBatch) -> Iterator[Columns]:
        encoder = _get_encoder(tokenizer_json.value)
        text = chunk["text"]
        token_ids, sizes = (
            encoder.by_word(text) if word_by_word else encoder.whole(text.to_pylist())
        )
        token_ids = np.insert(token_ids, np.cumsum(sizes), eos_token_id)
        sizes = sizes + 1
        doc_indices, lengths = split_power_of_two(sizes, longest)
        offsets = arrays.sizes_to_offsets(lengths)
        starts = offsets[:-1] - arrays.sizes_to_offsets(sizes)[doc_indices]
        doc_ids = chunk["doc_id"].take(doc_indices)
        yield doc_ids, starts, lengths, sizes[doc_indices], arrays.pack(
            token_ids, offsets
        )

    return map_chunks(select_texts(documents), build_pieces, PIECE_SCHEMA)


def split_power_of_two(
    sizes: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, ordered by document and position."""
    powers = longest >> np.arange(longest.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] &= 1
    return arrays.owners(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(sizes)), counts.ravel()
    )


def bucket_by_length(
    pieces: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Treat each piece as a sequence and group sequences of equal length into batches.

    ``sequence_id`` is a zero-based index across all buckets, longest first, shuffled within each
    bucket by ``seed``. ``offset`` is always 0. ``batch`` is zero-based within each bucket, and every
    batch except a bucket's last holds ``batch_tokens`` tokens. Only the piece keys are sorted, using
    range partitioning, so bucket sizes can be arbitrarily skewed.
    """
    materialized = store(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    keys_df = materialized.frame.select("_piece", "doc_id", "start", "length")
    sort_order = [
        F.desc("length"),
        F.xxhash64(F.lit(seed), "doc_id", "start"),
        "doc_id",
        "start",
    ]
    row_numbers = with_row_number(keys_df, sort_order, "_place").frame.select(
        "_piece", "_place"
    )

    bucket_sizes = keys_df.groupBy("length").count().collect()
    bucket_offset = " + ".join(
        ["0L", *(f"if(length < {n}, {count}L, 0)" for n, count in bucket_sizes)]
    )
    batch_size = f"greatest({batch_tokens} DIV length, 1)"
    numbered_df = lookup_join(
        materialized.frame, row_numbers, "_piece", dimension_rows=materialized.rows
    )
    return numbered_df.withColumns(
        {
            "sequence_id": F.expr("_place - 1"),
            "offset": F.expr("0L"),
            "batch": F.expr(f"(_place - 1 - ({bucket_offset})) DIV {batch_size}"),
        }
    ).drop("_piece", "_place")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new path as Parquet, partitioned by length with each batch in one file."""
    repartitioned_df = sequences.repartition("length", "batch")
    sorted_df = repartitioned_df.sortWithinPartitions("length", "sequence_id")
    sorted_df.write.partitionBy("length").parquet(path)


class _CachingEncoder:
    """A tokenizer with a cache of token ids per word, indexed by sorted word hashes.

    The hashes use a random key, which prevents crafted collisions from returning another word's ids.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.key = secrets.randbits(64)
        self._forget()

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning their concatenated token ids and the token count of each."""
        token_ids, sizes = [np.empty(0, "<u4")], []
        for start, end in split_by_budget(
            np.fromiter(map(len, texts), np.int64) + 64, ENCODE_BATCH_SIZE
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[start:end], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            sizes += map(len, id_lists)
            token_ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
        return np.concatenate(token_ids), np.array(sizes, np.int64)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``whole``, assembled from cached per-word token ids."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        words = tokenize_whitespace(texts)
        unique = arrays.distinct(words.hashes(self.key))
        positions, is_cached = arrays.search_sorted(self.hashes, unique.values)
        cache_misses = unique.first[~is_cached]
        spans = zip(
            words.starts[cache_misses].tolist(), words.ends[cache_misses].tolist()
        )
        token_ids, sizes = self.whole(
            [words.data[start:end].decode() for start, end in spans]
        )
        starts = len(self.ids) + arrays.sizes_to_offsets(sizes)[:-1]
        self.hashes = np.insert(
            self.hashes, positions[~is_cached], unique.values[~is_cached]
        )
        self.starts = np.insert(self.starts, positions[~is_cached], starts)
        self.sizes = np.insert(self.sizes, positions[~is_cached], sizes)
        # Resize the largest array in place to avoid fragmenting the worker's memory.
        self.ids.resize(len(self.ids) + len(token_ids), refcheck=False)
        self.ids[len(self.ids) - len(token_ids) :] = token_ids

        cache_indices = np.searchsorted(self.hashes, unique.values)
        starts = self.starts[cache_indices][unique.codes]
        sizes = self.sizes[cache_indices][unique.codes]
        tokens_per_text = np.diff(arrays.sizes_to_offsets(sizes)[words.bounds])
        return self.ids[arrays.concat_ranges(starts, sizes)], tokens_per_text

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int32)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the worker's encoder, which is reused across tasks so they share its word cache."""
    return _CachingEncoder(definition)
