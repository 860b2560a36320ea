"""Corpus-wide removal of exact and near-duplicate lines.

Each line is treated as a set of words, ignoring case and punctuation. Lines are ordered by
``doc_id`` and line number. A line is removed if its Jaccard similarity with any earlier line
reaches the threshold, even if that earlier line is itself removed.

1. Count word frequencies and sort each line's words, rarest first.
2. Deduplicate identical sets, keeping the first line, with partial aggregation before the shuffle.
3. Self-join the remaining lines on their prefix words and filter the pairs with ``set_join``.
4. Verify each line's first few candidates against the full sets. One match marks a duplicate;
   unmatched lines get more candidates in each later pass, until their candidates are exhausted.

Words are identified by 64-bit hashes with a new random key for each run, which prevents crafted
hash collisions.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions, quoted
from martwright.llm import arrays, parcels, set_join
from martwright.llm.corpus import drop_null_ids, sanitize_text, select_texts
from martwright.llm.set_join import POSTING_DTYPE
from martwright.llm.storage import store
from martwright.llm.tasks import (
    Columns,
    map_chunks_to_column,
    iter_chunks,
    map_chunks,
    map_partitions,
)
from martwright.llm.words import tokenize_alphanumeric
from martwright.operators.joins import lookup_join, with_exists_flag
from martwright.sources.scratch import MaterializedFrame, delete_materialized

LINE_KEY = ["doc_id", "line"]
SKETCH_SCHEMA = (
    "doc_id bigint, line int, size int, bits_a bigint, bits_b bigint, prefix binary"
)
SKETCH_COLUMNS = [column.split()[0] for column in SKETCH_SCHEMA.split(",")]

# Each row pairs a line with a candidate match. A null candidate marks a line that a later pass
# may need, as a probe if it is ``pending``.
CANDIDATE_PAIR_SCHEMA = (
    "doc_id bigint, line int, other_doc_id bigint, other_line int, pending boolean"
)

FIRST_QUOTA, QUOTA_GROWTH = 2, 16

# A word with at least this share of all occurrences is too frequent to be a join key on its own.
FREQUENT_WORD_SHARE = 1 / 1024

# Maximum line numbers in a task's join hash table. At one line per document, they take 64 MB.
LINES_PER_TASK = 1_000_000


class KeptLines(NamedTuple):
    """The line numbers to keep (``lines``) per ``doc_id``, and an upper bound on their total count."""

    frame: DataFrame
    listed: int


def deduplicate_lines(
    documents: DataFrame, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and zero-based ``removed_lines``.

    Text is split on line feeds. Lines without words are always kept, so empty text is unchanged.
    A document with every line removed gets empty text. Duplicate rows get the same result.

    Word frequencies are estimated with ``2**counter_bits`` hashed counters. The counters do not
    affect the result, but more of them mean fewer candidates for a large vocabulary. The input is
    scanned four times, so materialize it first if it is expensive to compute.
    """
    corpus = select_texts(documents)
    kept_df, max_lines = _find_kept_lines(corpus, threshold, counter_bits)
    schema = "doc_id bigint, text string, n_lines int, removed_lines array<int>"
    return map_chunks(
        _join_line_lists(corpus, kept_df, max_lines, "left"), _rewrite_texts, schema
    )


def compare_lines(
    documents: DataFrame,
    last: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 22,
) -> KeptLines:
    """Find the lines to keep, ordering documents whose ``doc_id`` is in ``last`` after all others.

    Every line of every document is compared. Only the order differs from ``deduplicate_lines``, so
    a document in ``last`` never causes a line to be removed from a document outside it.
    """
    corpus = select_texts(documents)
    last_ids = last.select("doc_id").distinct()
    flagged_ids = store(
        with_exists_flag(corpus.select("doc_id").distinct(), "doc_id", last_ids, "late")
    )
    sorted_ids = flagged_ids.frame.orderBy("late", "doc_id")
    ranks = store(
        sorted_ids.selectExpr("doc_id", "monotonically_increasing_id() AS turn")
    )
    ranked_df = _join_line_lists(corpus, ranks.frame, ranks.rows, "inner")
    renumbered = store(ranked_df.selectExpr("turn AS doc_id", "text"))
    kept_by_rank, max_lines = _find_kept_lines(
        renumbered.frame, threshold, counter_bits
    )
    kept = store(
        kept_by_rank.withColumnRenamed("doc_id", "turn")
        .join(ranks.frame, "turn")
        .drop("turn")
    )
    delete_materialized(flagged_ids, ranks, renumbered)
    return KeptLines(kept.frame, max_lines)


def remove_duplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 22,
    length_column: str | None = None,
    compared: KeptLines | None = None,
    emptied: MaterializedFrame | None = None,
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all input columns.

    If ``length_column`` is given, it is set to the new character count for rows with lines removed.
    Other rows are unchanged, so null text stays null.

    Pass ``compared`` to reuse a ``compare_lines`` result for a corpus containing these rows.
    ``emptied`` holds the distinct ``doc_id`` values of documents whose text should be cleared.
    """
    kept_df, max_lines = compared or _find_kept_lines(
        select_texts(documents), threshold, counter_bits
    )
    if emptied is None:
        kept_df = kept_df.selectExpr("*", "boolean(NULL) emptied")
    else:
        kept_df = kept_df.join(
            emptied.frame.selectExpr("doc_id", "true AS emptied"), "doc_id", "full"
        )
        max_lines += emptied.rows
    joined_df = _join_line_lists(
        drop_null_ids(documents).alias("old"), kept_df.alias("kept"), max_lines, "left"
    )
    inputs = {"text": sanitize_text(), "lines": F.col("kept.lines")}
    changed_text = map_chunks_to_column(
        documents.sparkSession, _get_changed_texts, "string", **inputs
    )
    text = F.when(F.isnull("kept.emptied"), changed_text).when(
        F.col("kept.emptied"), ""
    )
    updates = {"text": text, length_column: F.char_length(text)}

    def apply_update(name: str) -> Column:
        original = F.col(f"old.{quoted(name)}")
        return (
            F.coalesce(updates[name], original).alias(name)
            if name in updates
            else original
        )

    return joined_df.select(*map(apply_update, documents.columns))


def _find_kept_lines(
    corpus: DataFrame, threshold: float, counter_bits: int
) -> tuple[DataFrame, int]:
    """Return, per ``doc_id``, the numbers of the ``lines`` that have words and match no earlier line.

    Also returns an upper bound on the total number of such lines.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    key = secrets.randbits(64)
    line_join = _LineJoin(
        ratio, key, *_estimate_word_frequencies(corpus, counter_bits, key)
    )
    sketches = map_chunks(
        corpus, line_join.sketch_all, f"{SKETCH_SCHEMA}, checksum bigint"
    )
    first_occurrence = F.min(F.struct("doc_id", "line", "size", "prefix")).alias(
        "first"
    )
    distinct_sets = sketches.groupBy("checksum", "bits_a", "bits_b").agg(
        first_occurrence
    )
    distinct_lines = store(distinct_sets.select("first.*", "bits_a", "bits_b"))

    line_keys = distinct_lines.frame.select(*LINE_KEY).repartition("doc_id")
    near_duplicates = _group_lines_by_document(
        line_join.near_copies(distinct_lines, corpus), "going"
    )
    joined_df = _group_lines_by_document(line_keys, "staying").join(
        near_duplicates, "doc_id", "left"
    )
    kept_df = joined_df.selectExpr(
        "doc_id", "array_except(staying, nvl(going, array())) AS lines"
    )
    return kept_df, distinct_lines.rows


@dataclass(frozen=True)
class _LineJoin:
    """A set similarity self-join on lines, whose stages share one threshold and word ordering."""

    threshold: Fraction
    key: int
    commonness: Broadcast
    crowded_from: int

    def near_copies(
        self, distinct_lines: MaterializedFrame, corpus: DataFrame
    ) -> DataFrame:
        """Return the lines in ``distinct_lines`` that are near-duplicates of an earlier line."""
        quota = FIRST_QUOTA
        generate_pairs = partial(self.propose_within, quota=quota)
        shards = self._shards(distinct_lines.frame)
        inputs = self._postings(distinct_lines.frame, shards), self._loads(
            distinct_lines.frame, shards
        )
        candidates = store(
            parcels.map_shards(
                *inputs, POSTING_DTYPE, generate_pairs, CANDIDATE_PAIR_SCHEMA
            ).distinct()
        )

        candidate_lines = _group_lines_by_document(
            _get_candidate_lines(candidates.frame), "lines"
        )
        candidate_docs = _join_line_lists(
            corpus, candidate_lines, distinct_lines.rows, "inner"
        )
        token_sets = store(
            map_partitions(
                candidate_docs,
                self.sketch_chosen,
                f"{SKETCH_SCHEMA}, tokens array<bigint>",
            )
        )
        matches = []
        while True:
            matches.append(
                store(self._verified(candidates.frame, token_sets.frame)).frame
            )
            unfinished = candidates.frame.filter("pending").select(*LINE_KEY)
            pending = store(unfinished.join(matches[-1], LINE_KEY, "anti"))
            delete_materialized(candidates)
            if not pending.rows:
                delete_materialized(token_sets)
                return reduce(DataFrame.union, matches)
            probes = store(lookup_join(token_sets.frame, pending, LINE_KEY, "semi"))
            token_sets = _filter_by_prefix(token_sets, probes.frame, self.threshold)
            shards, quota = self._shards(token_sets.frame), quota * QUOTA_GROWTH
            sides = (
                self._postings(side.frame.drop("tokens"), shards)
                for side in (probes, token_sets)
            )
            generate_pairs = partial(self.propose, quota=quota)
            candidates = store(
                parcels.probe_shards(
                    *sides, POSTING_DTYPE, generate_pairs, CANDIDATE_PAIR_SCHEMA
                ).distinct()
            )

    def sketch_all(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield a sketch and a token set checksum for every line that has words."""
        lines, line_counts = _split_lines(chunk)
        sketch, tokens, offsets = self._sketch(
            chunk, lines, line_counts, np.arange(len(lines))
        )
        yield *sketch, np.add.reduceat(tokens, offsets[:-1]).view(np.int64)

    def sketch_chosen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield sketches and full token sets for the listed ``lines``, skipping duplicate rows."""
        for chunk in _deduplicate_partition(iter_chunks(batches)):
            lines, line_counts = _split_lines(chunk)
            line_indices = _get_line_indices(chunk, line_counts)
            sketch, tokens, offsets = self._sketch(
                chunk, lines.take(line_indices), line_counts, line_indices
            )
            yield *sketch, arrays.to_list_array(tokens.view(np.int64), offsets)

    def propose_within(
        self, postings: np.ndarray, whole: bool, quota: int
    ) -> Iterator[Columns]:
        """Self-join postings into candidate pairs. In a partial shard, every line stays pending."""
        yield from self.propose(postings, postings, quota)
        if not whole:
            yield _to_unpaired_candidates(postings, pending=True)

    def propose(
        self, probes: np.ndarray, index: np.ndarray, quota: int
    ) -> Iterator[Columns]:
        """Yield up to ``quota`` candidates per probe, plus the lines needed by the next pass."""
        sorted_index = set_join.sort_postings(index)
        probes = sorted_index if probes is index else set_join.sort_postings(probes)
        candidates = set_join.find_candidates(
            probes, sorted_index, self.threshold, quota
        )
        pairs = [probes[name][candidates.probe] for name in LINE_KEY]
        pairs += [sorted_index[name][candidates.partner] for name in LINE_KEY]
        yield *pairs, np.zeros(len(candidates.probe), bool)
        yield _to_unpaired_candidates(probes[candidates.unfinished], pending=True)
        yield _to_unpaired_candidates(sorted_index[candidates.needed], pending=False)

    def _sketch(
        self,
        chunk: pa.RecordBatch,
        lines: pa.Array,
        line_counts: np.ndarray,
        line_indices: np.ndarray,
    ) -> tuple[Columns, np.ndarray, np.ndarray]:
        words = tokenize_alphanumeric(lines)
        hashes = words.hashes(self.key)
        frequency_table = self.commonness.value
        frequencies = frequency_table[_counter_index(hashes, len(frequency_table))]
        has_words = words.per_text > 0
        tokens, offsets = set_join.build_ordered_sets(
            hashes, words.per_text[has_words], frequencies
        )
        is_frequent = (
            frequency_table[_counter_index(tokens, len(frequency_table))]
            >= self.crowded_from
        )
        sketch = (
            chunk["doc_id"].take(arrays.owners(line_counts)[line_indices[has_words]]),
            arrays.concat_ranges(0, line_counts)[line_indices[has_words]],
            np.diff(offsets),
            *(half.view(np.int64) for half in set_join.build_bitmaps(tokens, offsets)),
            arrays.pack(
                *set_join.build_signatures(tokens, offsets, is_frequent, self.threshold)
            ),
        )
        return sketch, tokens, offsets

    @staticmethod
    def _shards(sketches: DataFrame) -> int:
        num_postings = sketches.agg(F.expr("sum(length(prefix)) DIV 8")).first()[0]
        return parcels.shard_count(sketches.sparkSession, num_postings or 0)

    @staticmethod
    def _postings(sketches: DataFrame, shards: int) -> DataFrame:
        def build_postings(chunk: pa.RecordBatch) -> Iterator[Columns]:
            tokens, offsets = arrays.unpack(chunk["prefix"], np.uint64)
            lengths = np.diff(offsets)
            doc_id, line, size, *bits = (
                np.repeat(chunk[name].to_numpy(), lengths)
                for name in SKETCH_COLUMNS[:-1]
            )
            keys = set_join.posting_keys(tokens, size)
            remaining = size - set_join.count_skipped_tokens(tokens)
            postings = arrays.make_records(
                POSTING_DTYPE, keys, doc_id, line, size, remaining, *bits
            )
            yield parcels.scatter(postings, shards)

        return map_chunks(
            sketches, build_postings, parcels.SHARD_BLOCK_SCHEMA, chunk_bytes=4 << 20
        )

    @staticmethod
    def _loads(sketches: DataFrame, shards: int) -> DataFrame:
        def count_postings(chunk: pa.RecordBatch) -> Iterator[Columns]:
            yield parcels.count_shard_records(
                arrays.unpack(chunk["prefix"], np.uint64)[0], shards
            )

        return map_chunks(
            sketches.select("prefix"),
            count_postings,
            parcels.SHARD_LOAD_SCHEMA,
            chunk_bytes=4 << 20,
        )

    def _verified(self, candidates: DataFrame, token_sets: DataFrame) -> DataFrame:
        other_sets = token_sets.select(
            *alias_expressions(
                other_doc_id="doc_id", other_line="line", others="tokens"
            )
        )
        pairs = candidates.filter("other_line IS NOT NULL")
        pairs = lookup_join(pairs, other_sets, ["other_doc_id", "other_line"])
        pairs = lookup_join(pairs, token_sets.select(*LINE_KEY, "tokens"), LINE_KEY)
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = "size(array_intersect(tokens, others))"
        total_size = "(size(tokens) + size(others))"
        return pairs.filter(
            f"{numerator + denominator}L * {overlap} >= {numerator}L * {total_size}"
        ).select(*LINE_KEY)


def _estimate_word_frequencies(
    corpus: DataFrame, counter_bits: int, key: int
) -> tuple[Broadcast, int]:
    """Return a broadcast table of one-byte log frequencies per counter, and the frequent-word cutoff."""

    def count_words(chunk: pa.RecordBatch, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            _counter_index(
                tokenize_alphanumeric(chunk["text"]).hashes(key), len(counters)
            ),
            1,
        )

    def to_log_scale(count: np.ndarray) -> np.ndarray:
        return (5 * np.log2(count + 1)).astype(np.uint8)

    counts = parcels.aggregate_counters(
        corpus.select("text"), count_words, 1 << counter_bits
    )
    frequency_table = corpus.sparkSession.sparkContext.broadcast(to_log_scale(counts))
    return frequency_table, int(to_log_scale(FREQUENT_WORD_SHARE * counts.sum()))


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes & (num_counters - 1)).view(np.int64)


def _deduplicate_partition(
    partition: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per ``doc_id`` in a partition. ``dropDuplicates`` would sort the full texts."""
    seen_ids: set[int] = set()
    for chunk in partition:
        new_rows = {
            doc_id: row
            for row, doc_id in enumerate(chunk["doc_id"].to_numpy().tolist())
            if doc_id not in seen_ids
        }
        seen_ids.update(new_rows)
        if new_rows:
            yield (
                chunk
                if len(new_rows) == len(chunk)
                else chunk.take(list(new_rows.values()))
            )


def _split_lines(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunk's lines and the line count of each text."""
    lines = pc.split_pattern(chunk["text"], "\n")
    return lines.flatten(), lines.value_lengths().to_numpy()


def _get_line_indices(chunk: pa.RecordBatch, line_counts: np.ndarray) -> np.ndarray:
    """Convert the line numbers in the ``lines`` column to indices into the chunk's flattened lines."""
    doc_indices = arrays.owners(chunk["lines"].value_lengths().fill_null(0).to_numpy())
    line_numbers = chunk["lines"].flatten().to_numpy()
    return (arrays.sizes_to_offsets(line_counts)[doc_indices] + line_numbers)[
        line_numbers < line_counts[doc_indices]
    ]


def _to_unpaired_candidates(postings: np.ndarray, pending: bool) -> Columns:
    nulls = pa.nulls(len(postings))
    return (
        postings["doc_id"],
        postings["line"],
        nulls,
        nulls,
        np.full(len(postings), pending),
    )


def _get_candidate_lines(candidates: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, doc_id, line, other_doc_id, other_line) AS (doc_id, line)"
    return candidates.selectExpr(unpivot_expr).dropna()


def _filter_by_prefix(
    token_sets: MaterializedFrame, probes: DataFrame, threshold: Fraction
) -> MaterializedFrame:
    """Materialize the sets that share a prefix word with a probe, then delete ``token_sets``."""
    numerator, denominator = (1 - threshold).as_integer_ratio()
    prefix_expr = (
        f"explode(slice(tokens, 1, 1 + size * {numerator}L DIV {denominator})) AS word"
    )
    probe_words = store(probes.selectExpr(prefix_expr).distinct())
    matched_df = lookup_join(
        token_sets.frame.selectExpr(*LINE_KEY, prefix_expr), probe_words, "word", "semi"
    )
    filtered = store(
        lookup_join(
            token_sets.frame,
            store(matched_df.select(*LINE_KEY).distinct()),
            LINE_KEY,
            "semi",
        )
    )
    delete_materialized(token_sets)
    return filtered


def _group_lines_by_document(lines: DataFrame, output_column: str) -> DataFrame:
    return lines.groupBy("doc_id").agg(F.collect_set("line").alias(output_column))


def _join_line_lists(
    corpus: DataFrame, line_lists: DataFrame, listed: int, how: str
) -> DataFrame:
    """Use a shuffle hash join to avoid sorting the texts or broadcasting lists of unbounded size.

    The hash table cannot spill, so both sides get more partitions than the session default when
    the line count ``listed`` requires it.
    """
    num_partitions = -(-listed // LINES_PER_TASK)
    if num_partitions > parcels.shard_count(corpus.sparkSession):
        corpus, line_lists = (
            side.repartition(num_partitions, "doc_id") for side in (corpus, line_lists)
        )
    return corpus.join(line_lists.hint("shuffle_hash"), "doc_id", how)


def _rewrite_texts(chunk: pa.RecordBatch) -> Iterator[Columns]:
    yield chunk["doc_id"], *_filter_lines(chunk)


def _get_changed_texts(chunk: pa.RecordBatch) -> pa.Array:
    """Return the deduplicated texts, with null where no lines were removed."""
    text, _, removed_lines = _filter_lines(chunk)
    return pc.if_else(pc.greater(removed_lines.value_lengths(), 0), text, None)


def _filter_lines(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Keep the listed ``lines`` and any lines without words.

    Returns the new texts, the original line counts and the removed line numbers.
    """
    lines, line_counts = _split_lines(chunk)
    keep_mask = np.zeros(len(lines), bool)
    keep_mask[_get_line_indices(chunk, line_counts)] = True
    keep_mask[~keep_mask] = (
        tokenize_alphanumeric(lines.filter(~keep_mask)).per_text == 0
    )
    old_offsets = arrays.sizes_to_offsets(line_counts)
    new_offsets = arrays.sizes_to_offsets(keep_mask)[old_offsets]
    text = pc.binary_join(
        arrays.to_list_array(lines.filter(keep_mask), new_offsets), "\n"
    )
    removed_lines = arrays.concat_ranges(0, line_counts)[~keep_mask].astype(np.int32)
    return (
        text,
        line_counts,
        arrays.to_list_array(removed_lines, old_offsets - new_offsets),
    )
