"""Detect test set contamination in training documents.

Each test item is indexed twice, by its full text and by its question, and every passage of every
document is run as a BM25 query against that index. Retrieved candidates share many rare words with
the passage. A candidate is a leak if those words also appear in order, which ``LeakRule`` checks
for the question and for the answer. Matching ignores case and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.llm import arrays
from martwright.llm.corpus import drop_null_ids, sanitize_text, select_texts
from martwright.llm.storage import store
from martwright.llm.tasks import (
    Columns,
    map_chunks_to_column,
    map_chunks,
    split_by_budget,
)
from martwright.llm.wand import Bm25Index, CollectionStats
from martwright.llm.words import WordSpans, tokenize_alphanumeric
from martwright.operators.joins import lookup_join
from martwright.sources.frames import create_empty_df

LEAKS_SCHEMA = """doc_id bigint, item_id bigint, first_word bigint, score double,
    overlap double, question_overlap double, answer_overlap double"""

# Approximate size budget for the item words in one broadcast, at eight bytes per word. A larger
# test set is split into partitions that are matched against the corpus sequentially.
INDEX_BYTES = 8 << 20
CELLS_PER_INDEX = 64

# An item's passage stride, in words, is SHORTEST_STRIDE times a power of STRIDE_GROWTH.
SHORTEST_STRIDE, STRIDE_GROWTH = 64, 4


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a test item has leaked into a passage.

    A passage retrieves an item if it reaches ``min_score``, as a fraction of the maximum possible
    BM25 score, for the full item or for its question. Overlap is the fraction of words covered by
    n-grams that also occur in the passage, where n is ``run_words``, capped at the length of the
    question or answer. The item has leaked if

    * its overlap reaches ``min_overlap``, and question and answer each reach ``min_part``, or
    * its question has at least ``telling_words`` words and its overlap reaches ``min_question``.

    An answer without its question is therefore not a leak, and neither is a short question alone.
    An empty question or answer is exempt from ``min_part``.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    min_part: float = 0.25
    min_question: float = 0.6
    telling_words: int = 8
    run_words: int = 4

    def verify(self, passage: list[int], *parts: list[int]) -> tuple[float, ...] | None:
        """Return the item, question and answer overlaps, or None if the item has not leaked."""
        sizes = [len(part) for part in parts]
        covered = [
            _count_overlapping_words(part, passage, min(self.run_words, len(part)))
            for part in parts
        ]
        overlap = sum(covered) / sum(sizes)
        part_overlaps = np.divide(covered, np.maximum(sizes, 1))
        item_leaked = (
            overlap >= self.min_overlap
            and min(part_overlaps[np.nonzero(sizes)]) >= self.min_part
        )
        question_leaked = (
            sizes[0] >= self.telling_words and part_overlaps[0] >= self.min_question
        )
        return (overlap, *part_overlaps) if item_leaked or question_leaked else None


def find_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leaked (passage, item) pair. Duplicate documents yield duplicate rows.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. An item with a null
    answer is treated as a completion task, with its last third as the answer. Items with no words
    or a null id match nothing, and neither do empty documents. Items are deduplicated.

    Each item is searched for in passages that are at least twice its length and overlap by half,
    so any occurrence is fully contained in one passage. BM25 statistics are computed over all
    items, so the result does not depend on the number of indexes.
    """
    return _find_leaks_in_parts(documents, _partition_items(items, rule))


def filter_uncontaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, preserving duplicates and all columns.

    If the items fit in a single index, rows are filtered map-side without a shuffle.
    """
    spark = documents.sparkSession
    parts = _partition_items(items, rule)
    if len(parts) != 1:
        contaminated_ids = store(
            _find_leaks_in_parts(documents, parts).select("doc_id").distinct()
        )
        return lookup_join(drop_null_ids(documents), contaminated_ids, "doc_id", "anti")
    broadcast_tiers = spark.sparkContext.broadcast(parts[0]())

    def compute_clean_mask(chunk: pa.RecordBatch) -> np.ndarray:
        mask = np.ones(len(chunk), bool)
        mask[[row for row, *_ in _search_chunk(broadcast_tiers, chunk)]] = False
        return mask

    is_clean = map_chunks_to_column(
        spark, compute_clean_mask, "boolean", text=sanitize_text()
    )
    return drop_null_ids(documents).where(is_clean)


def summarize_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked ``item_ids`` and maximum metrics."""
    combined_df = (
        select_texts(documents)
        .select("doc_id")
        .unionByName(leaks, allowMissingColumns=True)
    )
    metric_columns = ("score", "question_overlap", "answer_overlap")
    return combined_df.groupBy("doc_id").agg(
        *alias_expressions(
            contaminated="count(item_id) > 0",
            item_ids="sort_array(collect_set(item_id))",
        ),
        *alias_expressions(
            **{name: f"coalesce(max({name}), 0)" for name in metric_columns}
        ),
    )


def _find_leaks_in_parts(
    documents: DataFrame, parts: list[Callable[[], list[_IndexTier]]]
) -> DataFrame:
    """Union the leaks of all item partitions.

    All results but the last are materialized, so only one index is held at a time.
    """

    def find_chunk_leaks(
        broadcast_tiers: Broadcast, chunk: pa.RecordBatch
    ) -> Iterator[Columns]:
        if leaks := _search_chunk(broadcast_tiers, chunk):
            row_indices, *leak_columns = map(np.array, zip(*leaks))
            yield chunk["doc_id"].take(row_indices), *leak_columns

    spark = documents.sparkSession
    results = [create_empty_df(spark, LEAKS_SCHEMA)]
    for load_part in parts:
        broadcast_tiers = spark.sparkContext.broadcast(load_part())
        results.append(
            map_chunks(
                select_texts(documents),
                partial(find_chunk_leaks, broadcast_tiers),
                LEAKS_SCHEMA,
            )
        )
        if load_part is not parts[-1]:
            results[-1] = store(results[-1]).frame
            broadcast_tiers.destroy()
    return reduce(DataFrame.union, results)


def _search_chunk(broadcast_tiers: Broadcast, chunk: pa.RecordBatch) -> list[tuple]:
    """Return a chunk's leaks with row indices in place of ids, tokenizing once for all tiers."""
    words = tokenize_alphanumeric(chunk["text"])
    hashes = words.hashes()
    return [
        leak for tier in broadcast_tiers.value for leak in tier.leaks(words, hashes)
    ]


def _partition_items(
    items: DataFrame, rule: LeakRule
) -> list[Callable[[], list[_IndexTier]]]:
    """Partition items by measured size and return a loader that collects and indexes each part."""
    normalized_df = items.selectExpr(
        "bigint(item_id) AS item_id",
        "make_valid_utf8(coalesce(string(question), '')) AS question",
        "make_valid_utf8(string(answer)) AS answer",
    )
    schema = "item_id bigint, asked int, words array<bigint>"
    tokenized_df = map_chunks(
        normalized_df.where("item_id IS NOT NULL").distinct(), _tokenize_items, schema
    )
    valid_items = store(tokenized_df.where("size(words) > 0"))
    if not valid_items.rows:
        return []
    total_words = valid_items.frame.selectExpr("sum(size(words))").first()[0]
    num_cells = -(-8 * total_words * CELLS_PER_INDEX // INDEX_BYTES)
    bucketed_df = valid_items.frame.withColumn(
        "cell", F.expr(f"pmod(xxhash64(item_id, words), {num_cells})")
    )
    terms_df = bucketed_df.selectExpr("cell", "explode(array_distinct(words)) AS term")

    def load_part(predicate: str) -> list[_IndexTier]:
        counts_df = terms_df.groupBy("term").agg(
            *alias_expressions(spread="count(*)", wanted=f"any({predicate})")
        )
        term_stats = counts_df.where("wanted").toArrow()
        order, hashes = arrays.sort_hashes(
            term_stats["term"].to_numpy().view(np.uint64)
        )
        doc_freqs = term_stats["spread"].to_numpy()[order]
        collection = CollectionStats(
            valid_items.rows, total_words / valid_items.rows, hashes, doc_freqs
        )
        return list(
            _build_tiers(bucketed_df.where(predicate).toArrow(), collection, rule)
        )

    cell_sizes = np.array(
        sorted(
            bucketed_df.groupBy("cell").agg(F.expr("8 * sum(size(words))")).collect()
        )
    )
    return [
        partial(
            load_part,
            f"cell BETWEEN {cell_sizes[start, 0]} AND {cell_sizes[end - 1, 0]}",
        )
        for start, end in split_by_budget(cell_sizes[:, 1], INDEX_BYTES)
    ]


def _tokenize_items(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each item's id, its question length in words, and the hashes of all its words."""
    question = chunk["question"]
    answer = chunk["answer"]
    words = tokenize_alphanumeric(
        pc.binary_join_element_wise(question, answer.fill_null(""), " ")
    )
    has_answer = answer.is_valid().to_numpy(zero_copy_only=False)
    question_lengths = np.where(
        has_answer,
        tokenize_alphanumeric(question).per_text,
        words.per_text - words.per_text // 3,
    )
    yield chunk["item_id"], question_lengths, arrays.to_list_array(
        words.hashes().view(np.int64), words.bounds
    )


def _build_tiers(
    items: pa.Table, collection: CollectionStats, rule: LeakRule
) -> Iterator[_IndexTier]:
    """Group items into tiers by stride, so long items do not lengthen passages for short ones."""
    stride = SHORTEST_STRIDE
    while len(items):
        fits_stride = pc.list_value_length(items["words"]).to_numpy() <= stride
        if fits_stride.any():
            yield _IndexTier(items.filter(fits_stride), stride, collection, rule)
        items = items.filter(~fits_stride)
        stride = stride * STRIDE_GROWTH


class _IndexTier:
    """A group of items of at most ``stride`` words each, with their BM25 index."""

    def __init__(
        self, items: pa.Table, stride: int, collection: CollectionStats, rule: LeakRule
    ) -> None:
        self.stride, self.rule = stride, rule
        self.ids = items["item_id"].to_numpy()
        self.asked = items["asked"].to_numpy()
        self.words = pc.list_flatten(items["words"]).to_numpy().view(np.uint64)
        self.bounds = arrays.sizes_to_offsets(
            pc.list_value_length(items["words"]).to_numpy()
        )
        sizes = np.concatenate([np.diff(self.bounds), self.asked])
        # Entries of similar length have similar weights, which keeps the block maxima tight.
        entry_order = np.argsort(sizes, kind="stable")
        self.item_of = entry_order % len(items)
        entry_words = self.words[
            arrays.concat_ranges(self.bounds[self.item_of], sizes[entry_order])
        ]
        self.index = Bm25Index(entry_words, sizes[entry_order], collection=collection)

    @cached_property
    def vocabulary(self) -> pd.Index:
        return pd.Index(self.index.terms)

    def leaks(self, words: WordSpans, hashes: np.ndarray) -> Iterator[tuple]:
        """Query the index with every passage of the given texts and yield the verified leaks."""
        passage_counts = np.maximum(-(-words.per_text // self.stride) - 1, 1)
        text_indices = arrays.owners(passage_counts)
        offsets = arrays.concat_ranges(0, passage_counts) * self.stride
        start = words.bounds[text_indices] + offsets
        sizes = np.minimum(words.per_text[text_indices] - offsets, 2 * self.stride)

        best_scores: dict[tuple[int, int], float] = {}
        queries = self._queries(hashes, start, sizes)
        for passage, entry, score in self.index.search(*queries, self.rule.min_score):
            pair = passage, self.item_of[entry]
            best_scores[pair] = max(score, best_scores.get(pair, 0))
        for (passage, item), score in best_scores.items():
            passage_words = hashes[
                start[passage] : start[passage] + sizes[passage]
            ].tolist()
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            question_length = self.asked[item]
            if overlaps := self.rule.verify(
                passage_words,
                item_words[:question_length],
                item_words[question_length:],
            ):
                yield text_indices[passage], self.ids[item], offsets[passage], round(
                    score, 9
                ), *overlaps

    def _queries(
        self, hashes: np.ndarray, start: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's distinct indexed terms as flat values and offsets."""
        term_ids = self.vocabulary.get_indexer(hashes)
        term_offsets = arrays.sizes_to_offsets(term_ids >= 0)
        start, sizes = (
            term_offsets[start],
            term_offsets[start + sizes] - term_offsets[start],
        )
        pairs = (arrays.owners(sizes) << 32) | term_ids[term_ids >= 0][
            arrays.concat_ranges(start, sizes)
        ]
        pairs.sort()
        pairs = pairs[arrays.mark_run_starts(pairs)]
        return pairs & 0xFFFFFFFF, np.searchsorted(
            pairs, np.arange(len(sizes) + 1) << 32
        )


def _count_overlapping_words(words: list[int], passage: list[int], run: int) -> int:
    """Count the ``words`` covered by an n-gram of length ``run`` that also occurs in the passage."""
    passage_ngrams = set(zip(*(passage[offset:] for offset in range(run))))
    item_ngrams = zip(*(words[offset:] for offset in range(run)))
    match_starts = [
        start for start, ngram in enumerate(item_ngrams) if ngram in passage_ngrams
    ]
    return len({start + offset for start in match_starts for offset in range(run)})
