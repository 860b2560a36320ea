"""Log pre-aggregation that lets the performance marts compute all measures in one scan.

The marts need the distinct weeks, peak-activity row and latest row of each enrolment. Collecting
sets and taking struct maxima would make Spark sort the entire log. Instead, each enrolment's rows
are grouped by their descriptive columns, which rarely change during a term. Within each group (a
"spell"), weeks are encoded as a bitmask and the peak row is packed into a single integer. The log
then needs only a hash aggregation, and the slower sort aggregation runs on far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.sql_text import alias_expressions, build_nulls_last_key
from martwright.portal.logs import COUNTER_COLUMNS, ENROLMENT_KEY, select_enrolment_rows

# Sentinel for a null event count when it must rank above every real count.
COUNT_UPPER_BOUND = 2**31

# Aggregate expressions over the pre-aggregated rows of one enrolment.
WEEK_COUNT = "bit_count(bit_or(weeks)) + size(collect_set(stray_week))"
ACTIVE_WEEK_COUNT = (
    "bit_count(bit_or(active_weeks)) + size(collect_set(active_stray_week))"
)
PEAK_WEEK = "min(struct(-peak_events, isnull(peak_week), peak_week)).peak_week"
LATEST_NUMERIC_GRADE_ROW = f"""max(if(
    numeric_grade IS NOT NULL,
    {build_nulls_last_key("last_week", "depart", "num_sem", "kurs", "numeric_grade")},
    NULL))"""


def preaggregate_logs(
    logs: DataFrame, group_cols: Sequence[str], default_events: int = 0
) -> DataFrame:
    """Aggregate the logs by enrolment, raw grade and ``group_cols``.

    A week that is null or outside 0 to 63 does not fit the bitmask and gets its own group. When
    finding the peak-activity row, a null ``s_all`` is treated as ``default_events``.
    """
    enrolment_logs = select_enrolment_rows(logs).selectExpr(
        "*",
        "if(num_week BETWEEN 0 AND 63, 0, num_week) AS base",
        "if(num_week BETWEEN 0 AND 63, num_week, 0) AS bit",
    )
    packed = enrolment_logs.groupBy(
        *ENROLMENT_KEY, "base", "namer_level", *group_cols
    ).agg(
        *alias_expressions(
            **{counter: f"sum({counter})" for counter in COUNTER_COLUMNS},
            mask="bit_or(shiftleft(1L, bit))",
            active_mask="bit_or(if(s_all > 0, shiftleft(1L, bit), 0))",
            last_bit="max(bit)",
            peak=f"max(coalesce(s_all, {default_events}L) * 64 + (63 - bit))",
        )
    )
    return packed.selectExpr(
        *ENROLMENT_KEY,
        *group_cols,
        *COUNTER_COLUMNS,
        "namer_level",
        r"if(namer_level RLIKE r'^[0-9]{1,9}\z', int(namer_level), NULL) AS numeric_grade",
        "if(base = 0, mask, 0) AS weeks",
        "if(base = 0, active_mask, 0) AS active_weeks",
        "nullif(base, 0) AS stray_week",
        "if(active_mask != 0, nullif(base, 0), NULL) AS active_stray_week",
        "base + last_bit AS last_week",
        "shiftright(peak, 6) AS peak_events",
        "base + int(63 - (peak & 63)) AS peak_week",
    )
