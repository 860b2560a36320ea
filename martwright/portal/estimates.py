"""Approximate portal metrics from mergeable sketches, for logs too costly to aggregate exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.portal.logs import ENROLMENT_KEY, HIGH, LOW, MEDIUM, event_totals

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def estimate_active_students(logs: DataFrame) -> DataFrame:
    """Estimate distinct active students by department and week, by each alone, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser groupings.
    """
    scopes = "array('department_week', 'department', 'week', 'all')"
    return (
        logs.filter("s_all > 0")
        .dropna(subset=["userid", "depart", "num_week"])
        .groupBy("depart", "num_week")
        .agg(F.expr(f"hll_sketch_agg(userid, {SKETCH_BITS}) AS sketch"))
        .cube("depart", "num_week")
        .agg(
            *alias_expressions(
                scope=f"{scopes}[int(grouping_id())]", sketch="hll_union_agg(sketch)"
            )
        )
        # Union each sketch with itself: an unmerged sketch's estimate depends on row order.
        .selectExpr(
            "scope",
            "depart",
            "num_week",
            "hll_sketch_estimate(hll_union(sketch, sketch)) AS active_students",
        )
    )


def estimate_activity_categories(logs: DataFrame) -> DataFrame:
    """Categorise each enrolment's event total using approximate quartiles of all totals."""
    totals = event_totals(logs)
    thresholds = totals.agg(
        F.percentile_approx("total_events", [0.25, 0.75], RANK_ACCURACY)
    ).scalar()
    category = (
        F.when(F.expr("total_events <= low_cut"), LOW)
        .when(F.expr("total_events <= high_cut"), MEDIUM)
        .otherwise(HIGH)
    )
    totals_with_thresholds = totals.withColumn("cuts", thresholds).selectExpr(
        *ENROLMENT_KEY, "total_events", "cuts[0] AS low_cut", "cuts[1] AS high_cut"
    )
    return totals_with_thresholds.withColumn("activity_category", category)
