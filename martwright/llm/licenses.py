"""Detect licence texts and notices in documents using only Spark SQL.

Passages and templates are compared by the Dice coefficient of their word bigram multisets: twice
the number of shared bigrams, divided by the total in both. To reach a threshold ``t``, the smaller
multiset must be at least ``t / (2 - t)`` the size of the larger, so a passage is compared only with
templates of similar size. The same fraction of its words must be in the template vocabulary, which
filters out nearly all other text before any bigrams are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions
from martwright.llm.corpus import select_texts
from martwright.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from martwright.sources.frames import create_small_df

# Limit on total template length, since templates are broadcast and their vocabulary is collected.
TEMPLATE_CHARACTERS = 4_000_000

# Copyright holders vary between files, so copyright statements are stripped before comparison.
COPYRIGHT_PATTERN = r"copyright (?:\(c\) |© )?[0-9]{4}[^\n.]*"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"

# A sentence ends after terminal punctuation, or before a line without words.
SENTENCE_END_PATTERN = r"(?<=[.!?])(?=\s)|(?=\n[^\p{L}\p{N}\n]*+\n)"

# Each licence listed in an SPDX tag is treated as a separate sentence.
SPDX_TAG = "spdx-license-identifier:"
SPDX_OPERATOR_PATTERN = rf" (?:or|and) (?<={SPDX_TAG}[^\n]{{1,200}})"

# Maximum number of consecutive blank or non-licence lines within a passage.
GAP_LINES = 2

# Segmentation levels for the ``cut`` column. RUNS are merged sequences of candidate lines.
WHOLE, LINES, SENTENCES, RUNS = range(4)

PASSAGE_COLUMNS = ["doc_id", "cut", "place", "first_line", "last_line"]


def scan(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document, with its best ``license`` and ``dice`` and all its ``matches``.

    ``templates`` are (licence id, text) pairs and default to ``build_standard_templates()``. Case,
    punctuation, British spelling and copyright statements are ignored. Templates are compared with
    the whole text, each line, each sentence, and each run of lines made mostly of template words.

    ``matches`` lists, in document order, the zero-based line range and closest template of each
    passage that reaches ``threshold``; ties are broken by ascending licence id. The best match is
    the one with the most shared bigrams, but "All rights reserved" is used only as a fallback.
    Documents with no match, including empty ones, get a null licence and a ``dice`` of 0. Input
    rows are deduplicated.
    """
    template_pairs = build_standard_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    if sum(len(text) for _, text in template_pairs) > TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have at most {TEMPLATE_CHARACTERS} characters in all"
        )
    templates_df = create_small_df(
        documents.sparkSession,
        [(template_id, *pair) for template_id, pair in enumerate(template_pairs)],
        "template int, license string, text string",
    ).withColumn("text", _normalise_text("text"))
    templates_df = templates_df.selectExpr(
        "template", "license", f"{_tokenize_sql('text')} AS words"
    )
    vocabulary, max_template_words = templates_df.selectExpr(
        "array_distinct(flatten(collect_list(words)))", "coalesce(max(size(words)), 0)"
    ).first()
    template_bigrams = _count_bigrams(templates_df).withColumnsRenamed(
        {"size": "its_size", "count": "its_count"}
    )

    min_ratio = threshold / (2 - threshold) * (1 - 1e-9)
    corpus = select_texts(documents)
    size_filter_sql = (
        f"least(size, its_size) >= {min_ratio}D * greatest(size, its_size)"
    )
    sort_key_sql = f"struct(license = {literal(ALL_RIGHTS_RESERVED)}, -shared, -dice, license, dice)"
    matches = (
        _count_bigrams(
            _find_candidate_passages(
                corpus,
                vocabulary,
                min_ratio,
                most_words=int(max_template_words / min_ratio) + 1,
            )
        )
        .join(F.broadcast(template_bigrams), "bigram")
        .filter(size_filter_sql)
        .groupBy(*PASSAGE_COLUMNS, "size", "template", "license", "its_size")
        .agg(*alias_expressions(shared="sum(least(count, its_count))"))
        .withColumn("dice", F.expr("2 * shared / (size + its_size)"))
        .filter(f"dice >= {threshold}D")
        .groupBy(*PASSAGE_COLUMNS)
        .agg(
            *alias_expressions(
                closest="min(struct(-dice AS distance, license, dice, shared))"
            )
        )
        .select(*PASSAGE_COLUMNS, "closest.*")
        .groupBy("doc_id", "first_line", "last_line", "license")
        .agg(*alias_expressions(dice="max(dice)", standing=f"min({sort_key_sql})"))
    )
    match_sql = "struct(first_line, last_line, license, dice)"
    combined_df = corpus.select("doc_id").unionByName(matches, allowMissingColumns=True)
    return combined_df.groupBy("doc_id").agg(
        *alias_expressions(
            license="min(standing).license",
            dice="coalesce(min(standing).dice, 0)",
            matches=f"sort_array(collect_list(if(standing IS NULL, NULL, {match_sql})))",
        )
    )


def _normalise_text(column: str) -> Column:
    normalised = F.replace(F.lower(column), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(normalised, COPYRIGHT_PATTERN, "")


def _tokenize_sql(text_sql: str, split_limit: int = -1) -> str:
    return (
        f"array_remove(split({text_sql}, r'{SEPARATOR_PATTERN}+', {split_limit}), '')"
    )


def _count_line_breaks_sql(text_sql: str) -> str:
    return rf"(octet_length({text_sql}) - octet_length(replace({text_sql}, '\n')))"


def _find_candidate_passages(
    corpus: DataFrame, vocabulary: list[str], min_ratio: float, most_words: int
) -> DataFrame:
    """Return ``words`` for each text, line, sentence and run that could reach the threshold."""
    segment_window = Window.partitionBy("doc_id", "cut").orderBy("place")
    line_offset = F.when(F.col("cut") == LINES, F.col("place")).otherwise(
        F.sum("breaks").over(segment_window) - F.col("breaks")
    )
    leading_breaks_sql, trailing_breaks_sql = (
        _count_line_breaks_sql(
            f"regexp_extract({text_sql}, r'^{SEPARATOR_PATTERN}*', 0)"
        )
        for text_sql in ("text", "reverse(text)")
    )
    gap = F.col("place") - F.lag("place").over(segment_window) - 1
    is_run_start = F.when((F.col("cut") == LINES) & (gap <= GAP_LINES), 0).otherwise(1)
    segment_sql = f"""struct(place, cut, int(before + {leading_breaks_sql}) AS first_line,
        int(before + breaks - {trailing_breaks_sql}) AS last_line, {_tokenize_sql("text")} AS words)"""
    runs = (
        _segment_texts(corpus, vocabulary, min_ratio, most_words)
        .withColumn("before", line_offset)
        .filter("text IS NOT NULL")
        .withColumn("starts", is_run_start)
        .withColumn("run", F.sum("starts").over(segment_window))
        .groupBy("doc_id", "cut", "run")
        .agg(*alias_expressions(parts=f"sort_array(collect_list({segment_sql}))"))
    )
    merged_run_sql = f"""struct(parts[0].place AS place, {RUNS} AS cut, parts[0].first_line AS first_line,
        element_at(parts, -1).last_line AS last_line, flatten(parts.words) AS words)"""
    passages_sql = (
        f"inline(if(size(parts) > 1, array_append(parts, {merged_run_sql}), parts))"
    )
    return runs.selectExpr("doc_id", passages_sql).filter(
        f"size(words) <= {most_words}"
    )


def _segment_texts(
    corpus: DataFrame, vocabulary: list[str], min_ratio: float, most_words: int
) -> DataFrame:
    """Return ``text`` and line ``breaks`` of segments that pass the size and vocabulary filters.

    Rejected sentences with line breaks are kept with null text so line numbers can be computed.
    Tokenization stops shortly after ``most_words`` words, which bounds memory on very long texts.
    """
    delimited_tags = F.regexp_replace("text", rf"{SPDX_TAG}[^\n]*", ". $0.")
    expanded_tags = F.regexp_replace(
        delimited_tags, SPDX_OPERATOR_PATTERN, f". {SPDX_TAG} "
    )
    prepared_text = F.when(F.col("text").contains(SPDX_TAG), expanded_tags).otherwise(
        F.col("text")
    )
    segmentations = F.array(
        F.array("text"), F.split("text", "\n"), F.split("text", SENTENCE_END_PATTERN)
    )
    known_words_sql = (
        f"filter(words, word -> word IN ({', '.join(map(literal, ['', *vocabulary]))}))"
    )
    is_candidate_sql = f"""exists(array({_tokenize_sql("piece", most_words + 3)}), words ->
        size(words) BETWEEN 1 AND {most_words} AND size({known_words_sql}) >= {min_ratio}D * size(words))"""
    segment_sql = f"struct({_count_line_breaks_sql('piece')} AS breaks, if({is_candidate_sql}, piece, NULL) AS text)"
    segments_or_null_sql = (
        "if(exists(pieces, piece -> piece.text IS NOT NULL), pieces, NULL)"
    )
    return (
        corpus.withColumn("text", _normalise_text("text"))
        .withColumn("text", prepared_text)
        .select("doc_id", F.posexplode(segmentations).alias("cut", "pieces"))
        .selectExpr(
            "doc_id", "cut", f"transform(pieces, piece -> {segment_sql}) AS pieces"
        )
        .selectExpr(
            "doc_id", "cut", f"posexplode({segments_or_null_sql}) AS (place, piece)"
        )
        .select("doc_id", "cut", "place", "piece.*")
        .filter(f"text IS NOT NULL OR (cut = {SENTENCES} AND breaks > 0)")
        .repartition("doc_id")
        .distinct()
    )


def _count_bigrams(passages: DataFrame) -> DataFrame:
    """Replace ``words`` with a row per ``bigram``, its ``count`` and the multiset's ``size``."""
    key_columns = [name for name in passages.columns if name != "words"]
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    bigrams_df = passages.selectExpr(
        *key_columns, "size(words) - 1 AS size", f"{bigrams_sql} AS pairs"
    )
    exploded_df = bigrams_df.select(
        *key_columns, "size", F.explode_outer("pairs").alias("bigram")
    )
    return exploded_df.groupBy(*key_columns, "size", "bigram").count()
