"""Relational division: match subjects to the targets they satisfy and find missing items.

A subject is a row with an array of items. ``targets`` has one row per target, with its distinct
items in the array ``required`` plus any descriptive columns. Items are integers. A target's last
item is its join key (the anchor), so putting the least frequent item last with
``sort_required_items`` makes the join cheaper. Item order never changes the matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions, quoted
from martwright.operators.joins import lookup_join

TARGETS_PER_PAGE = 1_000

# Only the most frequent items are ranked. The rest are rare enough to be selective join keys.
MAX_RANKED_ITEMS = 4_096


def rank_items_by_frequency(df: DataFrame, item_column: str) -> list[int]:
    """Return up to ``MAX_RANKED_ITEMS`` distinct non-null items, most frequent first."""
    counts = df.dropna(subset=[item_column]).groupBy(item_column).count()
    return [
        row[0]
        for row in counts.orderBy(F.desc("count"), item_column).take(MAX_RANKED_ITEMS)
    ]


def rank_targets_by_frequency(
    targets: DataFrame, key: str, ranked_items: Sequence[int]
) -> list[int]:
    """Estimate ``rank_items_by_frequency`` for targets that are themselves used as items.

    The frequency of a target's rarest item is an upper bound on its match count, so that item's
    rank is used as a proxy and the matches are never computed.
    """
    rank_sql = f"nvl(array_position({_array_literal(ranked_items)}, try_element_at(required, -1)), -1)"
    ranked_targets = sort_required_items(targets, ranked_items).selectExpr(
        quoted(key), f"nullif({rank_sql}, 0) AS n"
    )
    return [
        row[0]
        for row in ranked_targets.dropna().orderBy("n", key).take(MAX_RANKED_ITEMS)
    ]


def sort_required_items(targets: DataFrame, ranked_items: Sequence[int]) -> DataFrame:
    """Sort each target's ``required`` array in ``ranked_items`` order, with unranked items last."""
    ranked_sql = f"array_intersect({_array_literal(ranked_items)}, required)"
    return targets.withColumn(
        "required", F.expr(f"array_union({ranked_sql}, required)")
    )


def match_targets(
    subjects: DataFrame, items_column: str, targets: DataFrame
) -> DataFrame:
    """Return the subject-target pairs where ``items_column`` contains every required item."""
    return (
        _join_candidates(subjects, items_column, targets, "inner")
        .filter("_met")
        .drop("_anchor", "_met")
    )


def with_matched_targets(
    subjects: DataFrame,
    key: str,
    items_column: str,
    targets: DataFrame,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, a possibly empty array of the targets that each subject matches.

    If ``targets`` is small, subjects already partitioned by ``key`` are not shuffled again.
    """
    # Each subject has a null-anchor row; only that row passes its columns to the aggregation.
    subject_columns = [column for column in subjects.columns if column != key]
    matches = (
        _join_candidates(subjects, items_column, targets, "left")
        .filter("_met OR _anchor IS NULL")
        .selectExpr(
            quoted(key),
            *(
                f"if(_anchor IS NULL, {quoted(c)}, NULL) AS {quoted(c)}"
                for c in subject_columns
            ),
            f"if(_met, struct({_target_columns_sql(targets)}), NULL) AS _target",
        )
    )
    subject_aggregates = {
        column: f"any_value({quoted(column)}, true)" for column in subject_columns
    }
    return matches.groupBy(key).agg(
        *alias_expressions(
            **subject_aggregates, **{output_column: "collect_list(_target)"}
        )
    )


def find_missing_items(
    subjects: DataFrame, items_column: str, targets: DataFrame
) -> DataFrame:
    """Return every subject-target pair with its ``missing`` items, in ``required`` order.

    The result is a full cross product, so filter ``targets`` first if only some are needed.
    Targets are collected into arrays before the join: a single array if Spark would broadcast
    them, otherwise pages of bounded size.
    """
    num_pages = (
        1
        if _estimate_fits_broadcast(targets)
        else targets.count() // TARGETS_PER_PAGE + 1
    )
    target_pages = targets.groupBy(
        F.expr(f"pmod(hash({_target_columns_sql(targets)}), {num_pages}) AS _page")
    ).agg(F.expr("collect_list(struct(*)) AS _targets"))
    replicated_subjects = subjects.selectExpr(
        "*", f"explode(sequence(0, {num_pages - 1})) AS _page"
    )
    return (
        lookup_join(replicated_subjects, target_pages, "_page")
        .selectExpr(*map(quoted, subjects.columns), "inline(_targets)")
        .withColumn("missing", F.array_except("required", items_column))
        .drop("required")
    )


def _join_candidates(
    subjects: DataFrame, items_column: str, targets: DataFrame, how: str
) -> DataFrame:
    """Join subjects to candidate targets and flag the full matches in ``_met``.

    A matching subject must have the target's last required item, so an equi-join on that anchor
    finds every match exactly once. A target with no requirements has a null anchor, which is also
    added to every subject.
    """
    exploded_subjects = subjects.selectExpr(
        "*", f"explode(array_append({quoted(items_column)}, NULL)) AS _anchor"
    )
    keyed_targets = targets.selectExpr("*", "try_element_at(required, -1) AS _anchor")
    candidates = lookup_join(
        exploded_subjects, keyed_targets, "_anchor", how, nulls_match=True
    )
    is_match = F.expr(f"array_size(array_except(required, {quoted(items_column)})) = 0")
    return candidates.withColumn("_met", is_match).drop("required")


def _array_literal(items: Sequence[int]) -> str:
    return f"CAST(array({', '.join(f'{item}L' for item in items)}) AS array<bigint>)"


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _target_columns_sql(targets: DataFrame) -> str:
    return ", ".join(
        quoted(column) for column in targets.columns if column != "required"
    )
