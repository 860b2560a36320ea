"""Staffing coverage metrics for each competency and position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.sql_text import literal, alias_expressions


def compute_coverage(
    target_type: str, targets: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Count employees who qualify or lack one item, and find the top missing item, per target.

    The last column of ``gaps`` must list the items an employee is missing for a target. ``gaps`` is
    scanned once and partially aggregated before any shuffle. Ties for the most frequently missing
    item are broken by the smallest ID.
    """
    missing_items = gaps.select(targets.columns[0], gaps.columns[-1]).toDF(
        "target_id", "missing"
    )
    item_counts = (
        missing_items.selectExpr(
            "*", "size(missing) = 1 AS alone", "explode_outer(missing) AS item"
        )
        .groupBy("target_id", "item")
        .agg(*alias_expressions(employees="count(*)", alone="count_if(alone)"))
    )
    return (
        targets.toDF("target_id", "target_name")
        .join(item_counts, "target_id", "left")
        .groupBy(
            *alias_expressions(target_type=literal(target_type)),
            "target_id",
            "target_name",
        )
        .agg(
            *alias_expressions(
                qualified_count="coalesce(sum(employees) FILTER (WHERE item IS NULL), 0)",
                one_short_count="coalesce(sum(alone), 0)",
                top_missing_id="min_by(item, struct(item IS NULL, -employees, item))",
                top_missing_count="coalesce(max(employees) FILTER (WHERE item IS NOT NULL), 0)",
            )
        )
    )
