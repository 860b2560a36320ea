"""Declared schemas and readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.warehouse import Namespace

SCHEMAS = {
    # Expected grain: one row per course, student and week. Each counter is followed by its running
    # average, with a decimal comma. The remaining columns are grade, assessment type, department,
    # funding code, mode of study, education level, semester, year of study and assessment date.
    "user_logs": """
        courseid bigint, userid bigint, num_week int,
        s_all int, s_all_avg string,
        s_course_viewed int, s_course_viewed_avg string,
        s_q_attempt_viewed int, s_q_attempt_viewed_avg string,
        s_a_course_module_viewed int, s_a_course_module_viewed_avg string,
        s_a_submission_status_viewed int, s_a_submission_status_viewed_avg string,
        namer_level string, name_vatt string, depart bigint, name_osno string,
        name_formopril string, leveled string, num_sem int, kurs int, date_vatt string""",
    "departments": "department_id bigint, department_name string",
    "estate_owners": """
        owner_id bigint, full_name string, passport_series bigint, passport_number bigint,
        passport_issued_by string, address string, phone string, email string""",
    # owner_info is JSON such as [{"owner_id": 12, "share": 1.0}]. Deals do not update it.
    "estate_properties": """
        property_id bigint, address string, property_type string, area double, rooms bigint,
        floor_no bigint, build_year bigint, cadastral_number string, owner_info string""",
    "estate_transactions": """
        transaction_id bigint, deal_date date, property_id bigint, seller_id bigint,
        buyer_id bigint, price bigint, notary string""",
    # One row per listing price change. Redelivered records are exact duplicates.
    "price_history": """
        price_history_id bigint, property_id bigint, change_date date, new_price bigint""",
    "knowledge": "knowledge_id bigint, knowledge_name string",
    "competencies": "competency_id bigint, competency_name string",
    "job_positions": "position_id bigint, position_name string",
    # Bridge tables with no primary key: competency and position requirements, employee knowledge.
    "competency_knowledge": "competency_id bigint, knowledge_id bigint",
    "position_competency": "position_id bigint, competency_id bigint",
    "employee_knowledge": "employee_id bigint, full_name string, knowledge_id bigint",
}


def column_types(table: str) -> dict[str, str]:
    """Return the declared type of each column of a raw table, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match a raw table's schema. An invalid cast fails the job."""
    casts = (
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in column_types(table).items()
    )
    return df.selectExpr(*casts)


def read_tables(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    """Read raw tables from one release at ``location``, falling back to ``<table>.parquet``."""
    namespace = Namespace(spark, location)
    return [
        (
            conform_to_schema(namespace.read(table), table)
            if table in namespace
            else spark.read.schema(SCHEMAS[table]).parquet(
                f"{namespace.location}/{table}.parquet"
            )
        )
        for table in tables
    ]


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a single raw table; see ``read_tables``."""
    return read_tables(spark, location, table)[0]
