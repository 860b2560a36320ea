"""Train a distributed n-gram language model of any size and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which also
serves as the context of a text's first word. Tokens and n-grams are identified by 64-bit hashes
with a random per-model key, so hash collisions cannot be crafted in advance.
Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994)::

    P(w | h) = max(count(h w) - discount, 0) / count(h) + backoff(h) * P(w | h[1:])
    P(w)     = (count(w) + pseudo_count) / (tokens + pseudo_count * (distinct tokens + 1))

The model is a sharded table that is never loaded onto a single machine. Each block of texts looks
up its n-grams in the shards (Brants et al., 2007), builds that part of the model's automaton and
traverses it once.

Training and scoring each shuffle about two records per token. The work runs in sequential
``waves``, which reduces peak shuffle disk usage without affecting results. Most n-grams are rare,
so a block's singletons are sent without a count, and lookup misses return no weights.

A block emits one record per n-gram, regardless of its frequency. A shard can still receive records
from every block, so its input is aggregated or served batch by batch instead of loaded in full.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.automaton import MISSING, Automaton, NgramLevel
from martwright.llm.corpus import select_texts
from martwright.llm.parcels import (
    SHARD_BLOCK_SCHEMA,
    aggregate_blocks,
    combine,
    unpack_records,
    scatter_sorted,
    shard_count,
)
from martwright.llm.storage import PARQUET_OPTIONS, store
from martwright.llm.tasks import (
    Columns,
    iter_chunks,
    map_chunks,
    map_groups,
    stream_groups,
)
from martwright.llm.words import tokenize_whitespace
from martwright.sources import filesystem
from martwright.sources.scratch import MaterializedFrame, delete_materialized

END_TOKEN = np.uint64(0x5851F42D4C957F2D)
NO_CONTEXT = np.uint64(0)

# Bytes of text per block, about a million tokens.
BLOCK_BYTES = 6 << 20
# Blocks are hashed in pieces so that intermediate arrays fit in the CPU cache.
PIECE_BYTES = 1 << 18
PIECE_TOKENS = 1 << 14

BLOCK_SCHEMA = "tokens bigint, doc_ids binary, sizes binary, words binary, codes binary"
PARTIAL_COUNTS_SCHEMA = f"{SHARD_BLOCK_SCHEMA}, once boolean"
REQUEST_SCHEMA = f"block bigint, length int, {SHARD_BLOCK_SCHEMA}"
RESPONSE_SCHEMA = "block bigint, length int, shard int, known binary, payload binary"
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

PARTIAL_COUNT_DTYPE = np.dtype([("key", "u8"), ("context", "u8"), ("count", "i8")])
SINGLETON_DTYPE = np.dtype([("key", "u8"), ("context", "u8")])
# ``claimed`` is the sum of the discounted counts of the n-grams that have this one as context.
TOTAL_DTYPE = np.dtype([("key", "u8"), ("count", "i8"), ("claimed", "i8")])
WEIGHTS_DTYPE = np.dtype([("count", "f4"), ("backoff", "f4")])
NGRAM_DTYPE = np.dtype([("key", "u8"), ("weights", WEIGHTS_DTYPE)])


class SmoothingParams(NamedTuple):
    """Model hyperparameters, plus the token count and vocabulary size of the training corpus."""

    order: int
    discount: int
    pseudo_count: float
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` holds one row of packed n-grams per shard.

    Unless saved, the model lasts only as long as the Spark application.
    """

    shards: DataFrame
    shard_count: int
    smoothing: SmoothingParams
    hash_key: int

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.shards.write.options(**PARQUET_OPTIONS).parquet(f"{path}/shards")
        layout = {"shard_count": self.shard_count, "hash_key": self.hash_key}
        metadata = json.dumps(layout | self.smoothing._asdict())
        filesystem.create_text(self.shards.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a saved model. Models saved without a hash key were trained with key 0."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        shards = spark.read.schema(SHARD_BLOCK_SCHEMA).parquet(f"{path}/shards")
        num_shards = metadata.pop("shard_count")
        hash_key = metadata.pop("hash_key", 0)
        return cls(shards, num_shards, SmoothingParams(**metadata), hash_key)


def train(
    documents: DataFrame,
    order: int = 3,
    discount: int = 1,
    pseudo_count: float = 0.1,
    waves: int = 5,
) -> NgramModel:
    """Train a model on all n-grams of up to ``order`` tokens. Rows are not deduplicated.

    The model keeps every unigram, and every higher-order n-gram whose count exceeds ``discount``.
    An empty corpus produces an empty model that assigns probability 1 to every token.
    """
    if order < 1 or discount < 1 or pseudo_count <= 0:
        raise ValueError(
            "order and discount must be at least 1, and pseudo_count positive"
        )
    spark = documents.sparkSession
    hash_key = secrets.randbits(64)
    blocks = _build_token_blocks(documents, hash_key)
    num_tokens = _sum_column(blocks.frame, "tokens")
    counting_shards = shard_count(spark, num_tokens * order // waves)
    # Only repeated n-grams survive pruning: about one for every four tokens.
    model_shards = shard_count(spark, num_tokens // 4)

    def count_wave(wave: int) -> MaterializedFrame:
        count_ngrams = partial(
            _count_block_ngrams,
            order=order,
            wave=wave,
            waves=waves,
            shards=counting_shards,
        )
        token_streams = blocks.frame.select("words", "codes")
        partial_counts = map_chunks(
            token_streams, count_ngrams, PARTIAL_COUNTS_SCHEMA, chunk_bytes=1
        )
        aggregate = partial(_aggregate_counts, discount=discount, shards=model_shards)
        return store(
            stream_groups(
                partial_counts,
                "shard",
                aggregate,
                f"{SHARD_BLOCK_SCHEMA}, of_words boolean",
            )
        )

    wave_counts = [count_wave(wave) for wave in range(waves)]
    delete_materialized(blocks)
    totals = reduce(DataFrame.union, (table.frame for table in wave_counts))
    vocab_size = _sum_column(totals.filter("of_words"), "records")
    model = store(
        stream_groups(
            totals,
            "shard",
            partial(_compute_weights, shards=model_shards),
            SHARD_BLOCK_SCHEMA,
        )
    )
    delete_materialized(*wave_counts)
    smoothing = SmoothingParams(order, discount, pseudo_count, num_tokens, vocab_size)
    return NgramModel(model.frame, model_shards, smoothing, hash_key)


def score(model: NgramModel, documents: DataFrame, waves: int = 5) -> DataFrame:
    """Return the log10 probability ``score`` of each row's text, with token counts and a baseline.

    ``n_tokens`` includes the end token, so it is 1 for an empty text. ``n_known`` counts the tokens
    seen in training. ``base_score`` is the unigram score.
    """
    blocks = _build_token_blocks(documents, model.hash_key)
    build_requests = partial(
        _build_lookup_requests, order=model.smoothing.order, shards=model.shard_count
    )
    score_block = partial(_score_block, smoothing=model.smoothing)

    def score_wave(wave_df: DataFrame) -> DataFrame:
        requests = map_chunks(
            wave_df.select("block", "words", "codes"),
            build_requests,
            REQUEST_SCHEMA,
            chunk_bytes=1,
        )
        shard_inputs = requests.unionByName(model.shards, allowMissingColumns=True)
        responses = stream_groups(
            shard_inputs,
            "shard",
            _serve_lookup_requests,
            RESPONSE_SCHEMA,
            order=["block"],
        )
        block_inputs = responses.unionByName(wave_df, allowMissingColumns=True)
        return store(
            map_groups(block_inputs, ["block"], score_block, SCORES_SCHEMA)
        ).frame

    scores = reduce(
        DataFrame.union,
        [score_wave(wave_df) for wave_df in _split_into_waves(blocks, waves)],
    )
    delete_materialized(blocks)
    return scores


def _build_token_blocks(documents: DataFrame, hash_key: int) -> MaterializedFrame:
    """Materialize blocks of tokens, each dictionary-encoded against its own sorted word hashes."""
    blocks = map_chunks(
        select_texts(documents),
        partial(_encode_block, hash_key=hash_key),
        BLOCK_SCHEMA,
        BLOCK_BYTES,
    )
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


def _split_into_waves(blocks: MaterializedFrame, waves: int) -> list[DataFrame]:
    """Assign whole files to waves round-robin, as a filter would decode all blocks in each wave."""
    files = sorted(blocks.frame.inputFiles())
    spark = blocks.frame.sparkSession
    if len(files) < 2:
        return [blocks.frame]
    paths = [f"{blocks.folder}/{file.rpartition('/')[2]}" for file in files]
    paths_by_wave = (paths[wave::waves] for wave in range(min(waves, len(paths))))
    return [
        spark.read.schema(blocks.frame.schema).parquet(*wave_paths)
        for wave_paths in paths_by_wave
    ]


def _encode_block(chunk: pa.RecordBatch, hash_key: int) -> Iterator[Columns]:
    def tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_whitespace(pc.ascii_lower(batch["text"]))
        return (
            np.insert(words.hashes(hash_key), words.bounds[1:], END_TOKEN),
            words.per_text + 1,
        )

    tokens, sizes = map(
        np.concatenate, zip(*map(tokenize, iter_chunks([chunk], PIECE_BYTES)))
    )
    encoded = arrays.distinct(tokens)
    fields = chunk["doc_id"].to_numpy(), sizes, encoded.values, encoded.codes
    yield [len(tokens)], *map(arrays.pack, fields)


def _stream(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        arrays.unpack(block["words"], np.uint64)[0],
        arrays.unpack(block["codes"], np.int32)[0],
    )


def _hash_higher_order_ngrams(
    words: np.ndarray, codes: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each length from 2 to ``order``, yield the keys of the n-grams ending at each token.

    N-grams that extend into a previous text are never counted, so they appear in no model.
    """
    keys = tokens = words[codes]
    for _ in range(1, order):
        keys = np.roll(keys, 1)
        for start in range(0, len(keys), PIECE_TOKENS):
            piece = slice(start, start + PIECE_TOKENS)
            keys[piece] = arrays.chain(keys[piece], tokens[piece])
        yield keys


def _hash_ngrams_at(
    words: np.ndarray, codes: np.ndarray, starts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and contexts of higher-order n-grams at ``starts`` that stay within one text."""
    keys, contexts = [words[:0]], [words[:0]]
    context = words.take(codes.take(starts))
    ends = starts + 1
    for _ in range(1, order):
        last_tokens = words.take(codes.take(ends))
        keys.append(arrays.chain(context, last_tokens))
        contexts.append(context)
        can_extend = last_tokens != END_TOKEN
        context = keys[-1][can_extend]
        ends = ends[can_extend] + 1
    return np.concatenate(keys), np.concatenate(contexts)


def _count_block_ngrams(
    block: pa.RecordBatch, order: int, wave: int, waves: int, shards: int
) -> Iterator[Columns]:
    """Yield a block's partial counts for the n-grams assigned to ``wave``.

    An n-gram's wave is determined by one hash byte from each of its first two tokens. This way only
    the current wave's n-grams are hashed, and each key is reused as the next order's context.
    """
    words, codes = _stream(block)
    low_bytes = words.astype(np.uint8)[codes]
    min_bucket = 256 * wave // waves
    max_bucket = 256 * (wave + 1) // waves - 1

    def find_wave_indices(buckets: np.ndarray) -> np.ndarray:
        return np.flatnonzero((buckets >= min_bucket) & (buckets <= max_bucket))

    word_counts = np.bincount(codes.take(find_wave_indices(low_bytes)))
    wave_codes = np.flatnonzero(word_counts > 0)
    unigrams = arrays.make_records(
        PARTIAL_COUNT_DTYPE, words[wave_codes], NO_CONTEXT, word_counts[wave_codes]
    )

    starts = find_wave_indices(np.roll(low_bytes, 1) * np.uint8(37) + low_bytes) - 1
    keys, contexts = _hash_ngrams_at(words, codes, starts, order)
    sort_idx, keys = arrays.sort_hashes(keys)
    run_starts = np.flatnonzero(arrays.mark_run_starts(keys))
    counts = np.diff(run_starts, append=len(keys))

    def build_records(
        dtype: np.dtype, indices: np.ndarray, *extra_fields: np.ndarray
    ) -> np.ndarray:
        return arrays.make_records(
            dtype,
            keys.take(indices),
            contexts.take(sort_idx.take(indices)),
            *extra_fields,
        )

    repeated = build_records(
        PARTIAL_COUNT_DTYPE, run_starts[counts > 1], counts[counts > 1]
    )
    yield _scatter_with_flag(
        combine(np.concatenate([unigrams, repeated]), "count"), shards, False
    )
    yield _scatter_with_flag(
        build_records(SINGLETON_DTYPE, run_starts[counts == 1]), shards, True
    )


def _scatter_with_flag(records: np.ndarray, shards: int, flag: bool) -> Columns:
    shard_blocks = scatter_sorted(records, shards)
    return [*shard_blocks, np.full(len(shard_blocks[0]), flag)]


def _restore_singleton_counts(
    sightings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partial counts, restoring the count of 1 omitted from singleton records."""
    for batch in sightings:
        yield batch.filter(pc.invert(batch["once"]))
        singletons = unpack_records(batch.filter(batch["once"]), SINGLETON_DTYPE)
        partial_counts = arrays.make_records(
            PARTIAL_COUNT_DTYPE, singletons["key"], singletons["context"], 1
        )
        yield pa.record_batch({"payload": arrays.pack(partial_counts)})


def _aggregate_counts(
    sightings: Iterator[pa.RecordBatch], discount: int, shards: int
) -> Iterator[Columns]:
    """Sum a shard's partial counts by n-gram, and the discounted totals by context."""
    ngrams = aggregate_blocks(
        _restore_singleton_counts(sightings), PARTIAL_COUNT_DTYPE, "count"
    )
    is_unigram = ngrams["context"] == NO_CONTEXT
    unigrams = ngrams.compress(is_unigram)
    higher_order = ngrams.compress(~is_unigram & (ngrams["count"] > discount))
    discounted = arrays.make_records(
        TOTAL_DTYPE, higher_order["context"], 0, higher_order["count"] - discount
    )
    totals = np.concatenate(
        [
            arrays.make_records(
                TOTAL_DTYPE, higher_order["key"], higher_order["count"], 0
            ),
            discounted,
        ]
    )
    yield _scatter_with_flag(
        arrays.make_records(TOTAL_DTYPE, unigrams["key"], unigrams["count"], 0),
        shards,
        True,
    )
    yield _scatter_with_flag(combine(totals, "count", "claimed"), shards, False)


def _compute_weights(
    totals: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    ngrams = aggregate_blocks(totals, TOTAL_DTYPE, "count", "claimed")
    backoff = (ngrams["count"] - ngrams["claimed"]) / ngrams["count"]
    # A backoff of 1 means a context has no continuations, so others must not round up to 1.
    max_backoff = np.where(
        ngrams["claimed"] > 0, np.nextafter(np.float32(1), np.float32(0)), 1
    )
    weights = arrays.make_records(
        WEIGHTS_DTYPE, ngrams["count"], np.minimum(backoff, max_backoff)
    )
    yield scatter_sorted(
        arrays.make_records(NGRAM_DTYPE, ngrams["key"], weights), shards
    )


def _build_lookup_requests(
    block: pa.RecordBatch, order: int, shards: int
) -> Iterator[Columns]:
    """For each n-gram length, yield a block's sorted distinct keys, partitioned by shard."""
    words, codes = _stream(block)
    higher_order_keys = map(np.sort, _hash_higher_order_ngrams(words, codes, order))
    for length, keys in enumerate(chain([words], higher_order_keys), start=1):
        shard_blocks = scatter_sorted(
            keys[arrays.mark_run_starts(keys)].view([("key", "u8")]), shards
        )
        num_rows = len(shard_blocks[0])
        yield np.full(num_rows, block["block"][0].as_py()), np.full(
            num_rows, length
        ), *shard_blocks


def _serve_lookup_requests(shard: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a hit mask and the matching weights. Keys are omitted, as request order is preserved.

    The shard's single row of model n-grams, if present, has a null ``block`` and so sorts first.
    """
    first_batch = next(shard)
    num_model_rows = first_batch["block"].null_count
    ngrams = unpack_records(first_batch.slice(0, num_model_rows), NGRAM_DTYPE)
    model_keys = np.ascontiguousarray(ngrams["key"])
    weights = np.ascontiguousarray(ngrams["weights"])
    for requests in filter(len, chain([first_batch.slice(num_model_rows)], shard)):
        keys, offsets = arrays.unpack(requests["payload"], np.uint64)
        positions, is_known = arrays.search_sorted(model_keys, keys)
        hits = np.flatnonzero(is_known)
        payload = arrays.pack(
            weights.take(positions.take(hits)), np.searchsorted(hits, offsets)
        )
        routing_columns = (
            requests[name].to_numpy() for name in ("block", "length", "shard")
        )
        yield *routing_columns, arrays.pack(is_known, offsets), payload


def _score_block(rows: pa.Table, smoothing: SmoothingParams) -> Iterator[Columns]:
    """Score a block's texts, given the block's row and its lookup responses."""
    block = rows.filter(rows["codes"].is_valid())
    responses = rows.select(["shard", "known", "payload"])
    words, codes = _stream(block)

    def unpack_responses(length: int) -> tuple[np.ndarray, np.ndarray]:
        level_rows = responses.filter(pc.equal(rows["length"], length)).sort_by("shard")
        return np.flatnonzero(
            arrays.unpack(level_rows["known"], bool)[0]
        ), unpack_records(level_rows, WEIGHTS_DTYPE)

    def iter_higher_order_levels() -> Iterator[NgramLevel]:
        ngram_ids = codes
        for length, keys in enumerate(
            _hash_higher_order_ngrams(words, codes, smoothing.order), start=2
        ):
            hits, weights = unpack_responses(length)
            sort_idx, keys = arrays.sort_hashes(keys)
            offsets = np.flatnonzero(np.append(arrays.mark_run_starts(keys), True))
            run_starts = offsets[hits]
            run_lengths = offsets[hits + 1] - offsets[hits]
            ends = sort_idx[run_starts]
            context = ngram_ids[ends - 1]
            suffix = ngram_ids[ends]
            # A hit whose context or suffix is missing can only be a hash collision.
            valid = (context != MISSING) & (suffix != MISSING)
            ngram_ids = np.full_like(codes, MISSING)
            ngram_ids[
                sort_idx[arrays.concat_ranges(run_starts[valid], run_lengths[valid])]
            ] = arrays.owners(run_lengths[valid])
            fields = context, suffix, weights["count"], weights["backoff"]
            yield NgramLevel(*(field[valid] for field in fields), ngram_ids)

    hits, weights = unpack_responses(1)
    counts = np.zeros(len(words), np.float32)
    backoff = np.ones(len(words), np.float32)
    counts[hits], backoff[hits] = weights["count"], weights["backoff"]
    denominator = smoothing.tokens + smoothing.pseudo_count * (smoothing.vocabulary + 1)
    unigram_probs = (counts.astype(float) + smoothing.pseudo_count) / denominator
    automaton = Automaton(
        unigram_probs, counts, backoff, iter_higher_order_levels(), smoothing.discount
    )

    sizes = arrays.unpack(block["sizes"], np.int64)[0]
    token_metrics = (
        (counts > 0)[codes],
        np.log10(unigram_probs)[codes],
        automaton.read(codes),
    )
    doc_totals = (
        np.add.reduceat(values, arrays.sizes_to_offsets(sizes)[:-1])
        for values in token_metrics
    )
    yield arrays.unpack(block["doc_ids"], np.int64)[0], sizes, *doc_totals


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
