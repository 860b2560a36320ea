"""Publish eligibility as soon as incoming knowledge records qualify an employee for a position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.sql_text import alias_expressions
from martwright.operators.joins import with_exists_flag
from martwright.skills.base import TABLES, SkillBase, filter_valid_employees
from martwright.skills.inference import infer_eligible_positions
from martwright.sources.scratch import checkpoint
from martwright.sources.warehouse import Release
from martwright.streaming.runner import StreamConfig

ELIGIBILITY_TABLE = "eligibility"
STREAM_SOURCE_TABLE = "employee_knowledge"

# Salting spreads a record's duplicates over at most this many tasks and state store entries.
NUM_SALTS = 64


def announce_eligibility(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Append each employee-position pair once, in the batch where the employee becomes eligible.

    The state holds each employee's knowledge ids with their batch timestamps. For the employees in
    a batch, eligibility is inferred with and without that batch, and only the difference is
    appended, so deduplication never needs to read earlier output.
    """
    static_tables = {
        name: feed.static_table(spark, name)
        for name in TABLES
        if name != STREAM_SOURCE_TABLE
    }
    base = SkillBase(
        **static_tables, employee_knowledge=feed.read(spark, STREAM_SOURCE_TABLE)
    )
    competency_reqs = base.competency_needs()
    position_reqs = base.position_needs()

    flagged_df = with_exists_flag(
        filter_valid_employees(base.employee_knowledge),
        "knowledge_id",
        base.knowledge,
        "ok",
    )
    prior_knowledge_sql = "filter(learned, fact -> fact.batch != current_timestamp())"
    employee_knowledge_df = (
        flagged_df.selectExpr("employee_id", "if(ok, knowledge_id, NULL) AS id")
        .withColumn("salt", F.spark_partition_id() % NUM_SALTS)
        .dropDuplicates()
        .withColumn("batch", F.current_timestamp())
        .groupBy("employee_id")
        .agg(*alias_expressions(learned="collect_set(struct(id, batch))"))
        .selectExpr(
            "employee_id", "learned.id AS now", f"{prior_knowledge_sql}.id AS before"
        )
    )

    def get_eligible_positions(employees_df: DataFrame, ids_col: str) -> DataFrame:
        ids_sql = f"array_distinct(array_compact({ids_col})) AS knowledge_ids"
        return infer_eligible_positions(
            employees_df.selectExpr("employee_id", ids_sql),
            competency_reqs,
            position_reqs,
        )

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        changes_df = checkpoint(batch_df).frame
        already_eligible_df = get_eligible_positions(
            changes_df.filter("size(before) > 0"), "before"
        )
        newly_eligible_df = get_eligible_positions(changes_df, "now").join(
            already_eligible_df, ["employee_id", "position_id"], "anti"
        )
        release.append(ELIGIBILITY_TABLE, newly_eligible_df)
        release.compact(ELIGIBILITY_TABLE)

    return feed.start(employee_knowledge_df, append_batch)
