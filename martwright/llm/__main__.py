"""``python -m martwright.llm <query> --source <corpus folder> --target <location>``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import presets, queries, whitening
from martwright.llm.corpus import read_corpus
from martwright.session import build_session
from martwright.sources.warehouse import publishing


def hard_negatives(spark: SparkSession, source: str) -> DataFrame:
    """Build training triples for every fiftieth embedding."""
    return presets.build_training_triples(read_corpus(spark, source, "embeddings"))


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Project the embeddings onto all principal components and scale to unit variance."""
    embeddings = read_corpus(spark, source, "embeddings")
    return whitening.whiten(whitening.fit(embeddings), embeddings)


QUERIES = (
    queries.exact_duplicates,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.toxicity_scores,
    queries.quality_sample,
    queries.language_model_scores,
    queries.license_matches,
    queries.pseudonymized_texts,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.nearest_neighbours,
    hard_negatives,
    whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Publish one query's result as a table of the same name, and print its size as JSON."""
    parser = argparse.ArgumentParser(
        prog="martwright.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--source", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument("--target", required=True, help="location to publish to")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"martwright {args.query.__name__}")
    with publishing(spark, args.target) as release:
        release.replace(args.query.__name__, args.query(spark, args.source))
    print(json.dumps(release.written))


if __name__ == "__main__":
    main()
