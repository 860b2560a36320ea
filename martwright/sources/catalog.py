"""Helpers that expose tables through the session catalog for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql_text import literal, quoted
from martwright.sources.warehouse import Namespace


def create_table_if_absent(
    spark: SparkSession, database: str, table: str, schema_ddl: str, location: str
) -> str:
    """Create a database and Parquet table if they do not exist, and return the qualified name.

    Column definitions in ``schema_ddl`` may include a ``DEFAULT`` clause.
    """
    qualified_name = f"{quoted(database)}.{quoted(table)}"
    table_location = literal(f"{location}/{table}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(location)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema_ddl}) USING parquet LOCATION {table_location}"
    )
    return qualified_name


def insert_with_defaults(df: DataFrame, table: str) -> None:
    """Insert ``df`` into a table, filling any omitted columns with their default values."""
    columns = ", ".join(map(quoted, df.columns))
    df.sparkSession.sql(
        f"INSERT INTO {table} ({columns}) SELECT * FROM {{rows}}", rows=df
    )


def register_views(namespace: Namespace) -> list[str]:
    """Register each Parquet table in a namespace as a temporary view with the same name."""
    for table in namespace.tables:
        namespace.read(table).createOrReplaceTempView(table)
    return namespace.tables
