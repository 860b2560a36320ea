"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | date | datetime) -> str:
    """Format a string, date or wall-clock timestamp as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_expressions(**expressions: str) -> list[Column]:
    """Return an aliased column for each ``name=SQL expression``, in the order given."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def build_nulls_last_key(*columns: str) -> str:
    """Build SQL for a struct sort key that orders by ``columns``, nulls last.

    Taking its ``max`` selects a group's last row and, unlike a window function, allows partial
    aggregation before the shuffle.
    """
    fields = (f"{column} IS NULL AS no_{column}, {column}" for column in columns)
    return f"struct({', '.join(fields)})"


def build_linear_formula(intercept: float, weights: Mapping[str, float]) -> str:
    """Build SQL that evaluates a fitted linear model.

    Coefficients are rounded to nine decimals because further digits depend on the order in which
    the training tasks finished.
    """
    terms = (f"{weight:.9f}D * {quoted(column)}" for column, weight in weights.items())
    return f"({' + '.join([f'{intercept:.9f}D', *terms])})"
