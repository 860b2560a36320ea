"""Convert tables to knowledge-graph triples: ``subject, predicate, object, datatype``.

``datatype`` is null where the object is a class or another individual.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions
from martwright.sources.frames import create_small_df

RDF_TYPE = "rdf:type"


@dataclass(frozen=True)
class Predicate:
    """A property of a ``domain`` class (None for any), whose ``range`` is a class or datatype."""

    name: str
    domain: str | None
    range: str


@dataclass(frozen=True)
class Vocabulary:
    """The classes of a graph, the links between them and their literal attributes."""

    iri: str
    classes: tuple[str, ...]
    links: tuple[Predicate, ...]
    attributes: tuple[Predicate, ...]


def build_entity_triples(
    df: DataFrame, subject: Column, class_name: str, attributes: Mapping[Predicate, str]
) -> DataFrame:
    """Build a type triple per row, plus one per attribute whose SQL expression is not null."""
    triple_exprs = [f"{literal(RDF_TYPE)}, {literal(class_name)}, string(NULL)"]
    triple_exprs += [
        f"{literal(attribute.name)}, string({value_expr}), {literal(attribute.range)}"
        for attribute, value_expr in attributes.items()
    ]
    stacked = F.expr(
        f"stack({len(triple_exprs)}, {', '.join(triple_exprs)}) AS (predicate, object, datatype)"
    )
    return df.select(subject.alias("subject"), stacked).filter("object IS NOT NULL")


def build_link_triples(
    df: DataFrame, subject: Column, predicate: Predicate, target: Column
) -> DataFrame:
    """Build one triple per row, linking ``subject`` to the individual ``target``."""
    predicate_col, null_datatype = alias_expressions(
        predicate=literal(predicate.name), datatype="string(NULL)"
    )
    return df.select(
        subject.alias("subject"), predicate_col, target.alias("object"), null_datatype
    )


def class_instances(
    triples: DataFrame, classes: Sequence[str], name_predicates: Sequence[Predicate]
) -> DataFrame:
    """Return the instances of ``classes``, each named by its maximum ``name_predicates`` value."""
    is_member = (F.col("predicate") == RDF_TYPE) & F.col("object").isin(*classes)
    is_name = F.col("predicate").isin(
        *(predicate.name for predicate in name_predicates)
    )
    return (
        triples.filter(is_member | is_name)
        .groupBy("subject")
        .agg(
            F.collect_set(F.when(is_member, F.col("object"))).alias("classes"),
            F.max(F.when(is_name, F.col("object"))).alias("display_name"),
        )
        .selectExpr(
            "explode(classes) AS class_name", "subject AS individual", "display_name"
        )
    )


def build_class_graph(
    spark: SparkSession, vocabulary: Vocabulary, link_counts: DataFrame
) -> DataFrame:
    """Build one edge per linked class pair, with its last label, all labels and link count.

    ``link_counts`` holds the ``count`` for each ``predicate`` with at least one link.
    """
    declared_links = create_small_df(
        spark,
        [(i, p.name, p.domain, p.range) for i, p in enumerate(vocabulary.links)],
        "place int, predicate string, domain_class string, range_class string",
    )
    labels = "sort_array(collect_list(struct(place, predicate))).predicate"
    return (
        declared_links.join(link_counts, "predicate", "left")
        .groupBy("domain_class", "range_class")
        .agg(
            *alias_expressions(
                label="max_by(predicate, place)",
                all_labels=f"array_join({labels}, ', ')",
                link_count="coalesce(sum(count), 0)",
            )
        )
    )
