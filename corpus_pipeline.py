"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages but the last preserve the input columns. Every
stage processes text without truncation, treats null text as empty, drops rows with a null
``doc_id``, accepts extra columns with any name, and returns an empty result for empty input.

Usage: ``python corpus_pipeline.py --source <corpus folder> --target <new folder>``.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql_text import alias_expressions, quoted
from martwright.llm import (
    decontamination,
    line_dedup,
    packing,
    presets,
    simhash,
    toxicity,
)
from martwright.llm.corpus import drop_null_ids, read_corpus, select_texts
from martwright.llm.storage import store
from martwright.operators.joins import lookup_join, with_exists_flag
from martwright.session import build_session
from martwright.sources import filesystem
from martwright.sources.scratch import delete_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model classifies as toxic.

    Null and empty texts are scored as non-toxic, long texts are not truncated, and duplicate rows
    are kept or dropped together. All other columns pass through. Empty input yields empty output.
    """
    return toxicity.filter_non_toxic(
        presets.train_toxicity_model(spark, docs, sf_dir), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate all lines across the corpus, keeping first occurrences and every document.

    A line must not survive only in a document that a later stage drops. Near-duplicate and
    contaminated documents are therefore identified up front on the full text and ordered last for
    line deduplication. Each near-duplicate cluster keeps its first uncontaminated document.

    Removing lines must not let a document escape later detection either. The text is cleared for
    near duplicates and for contaminated documents whose benchmark match was removed with their
    duplicate lines, so they form a single cluster in the next stage.

    Lines without words are kept, long texts are not truncated, and duplicate rows get the same
    text. All other columns except ``n_chars`` pass through. Empty input yields empty output.
    """
    benchmark_items = presets.load_benchmark_items(spark, sf_dir)
    contaminated_ids = store(
        decontamination.find_leaks(docs, benchmark_items).select("doc_id").distinct()
    )
    cluster_members = store(
        with_exists_flag(
            simhash.find_near_duplicates(docs), "doc_id", contaminated_ids.frame, "leak"
        )
    ).frame
    representatives = cluster_members.groupBy("component_id").agg(
        *alias_expressions(keeper="min(struct(leak, doc_id))")
    )
    with_representative = lookup_join(cluster_members, representatives, "component_id")
    duplicate_ids = store(
        with_representative.filter("doc_id != keeper.doc_id").select("doc_id")
    ).frame

    line_comparison = line_dedup.compare_lines(
        docs, last=duplicate_ids.union(contaminated_ids.frame)
    )

    contaminated_docs = lookup_join(
        select_texts(docs), contaminated_ids, "doc_id", "semi"
    )
    deduped_contaminated = store(
        line_dedup.remove_duplicate_lines(contaminated_docs, compared=line_comparison)
    )
    undetected_ids = decontamination.filter_uncontaminated(
        deduped_contaminated.frame, benchmark_items
    ).select("doc_id")
    ids_to_clear = store(duplicate_ids.union(undetected_ids).distinct())
    delete_materialized(deduped_contaminated)
    return line_dedup.remove_duplicate_lines(
        docs, length_column="n_chars", compared=line_comparison, emptied=ids_to_clear
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash near-duplicate cluster.

    Null and empty texts form one cluster, long texts are not truncated, and duplicate rows are
    collapsed into one. All other columns pass through. Empty input yields empty output.
    """
    duplicates = simhash.find_near_duplicates(docs).filter("doc_id != component_id")
    retained_docs = drop_null_ids(docs).join(
        duplicates.select("doc_id"), "doc_id", "anti"
    )
    return retained_docs.select(*map(quoted, docs.columns)).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts count as uncontaminated, long texts are not truncated, and duplicate rows
    are kept or dropped together. All other columns pass through. Empty input yields empty output.
    """
    return decontamination.filter_uncontaminated(
        docs, presets.load_benchmark_items(spark, sf_dir)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row of token ``ids`` per sequence.

    Null, blank and cleared texts are skipped. Long texts span multiple sequences, and duplicate
    rows are each packed. Other columns are ignored. Empty input yields empty output.
    """
    return packing.bucket_by_length(
        presets.build_token_pieces(docs.filter(r"text RLIKE r'\S'"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    return run_with_row_counts(spark, sf_dir)[0]


def run_with_row_counts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Run all stages and return the final DataFrame with each stage's output row count."""
    docs = read_corpus(spark, sf_dir)
    previous_outputs = []
    row_counts = {}
    for name, stage in STAGES:
        output = store(stage(spark, docs, sf_dir))
        delete_materialized(*previous_outputs)
        docs, previous_outputs, row_counts[name] = output.frame, [output], output.rows
    return docs, row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Write training sequences partitioned by length and print per-stage row counts as JSON."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder with the corpus tables")
    parser.add_argument("--target", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session("martwright corpus pipeline")
    if filesystem.exists(spark, args.target):
        parser.error(f"{args.target} exists already")
    sequences, row_counts = run_with_row_counts(spark, args.source)
    packing.write_buckets(sequences, args.target)
    print(json.dumps(row_counts))


if __name__ == "__main__":
    main()
