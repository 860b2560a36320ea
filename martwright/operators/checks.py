"""Data quality checks that report primary key, foreign key and column rule violations."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions, quoted
from martwright.operators.joins import REFERENCE_COLUMNS, lookup_join, stack_references

log = logging.getLogger(__name__)

MAX_ERROR_EXAMPLES = 5


class IntegrityError(Exception):
    """Raised when data violates a constraint that must hold before it is published."""


@dataclass(frozen=True)
class Rule:
    """A row-level SQL condition. As with a ``CHECK`` constraint, a null result passes."""

    name: str
    condition: str
    column: str


def not_null(column: str) -> Rule:
    """Build a rule that requires the column to be non-null."""
    return Rule(f"{column}_not_null", f"{quoted(column)} IS NOT NULL", column)


def max_length(column: str, max_chars: int) -> Rule:
    """Build a rule that limits a string column to ``max_chars`` code points."""
    quoted_column = quoted(column)
    # Check the byte length first: it needs no decoding and short-circuits for nearly every row.
    condition = f"octet_length({quoted_column}) <= {max_chars} OR char_length({quoted_column}) <= {max_chars}"
    return Rule(f"{column}_length", condition, column)


def rule_violations(
    df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per violation, with the ``keep`` columns, ``rule_name`` and ``bad_value``."""
    rule_structs = ", ".join(
        f"struct({literal(rule.name)} AS rule_name, string({quoted(rule.column)}) AS bad_value, "
        f"NOT ({rule.condition}) AS broken)"
        for rule in rules
    )
    return (
        df.filter(" OR ".join(f"NOT ({rule.condition})" for rule in rules))
        .selectExpr(*map(quoted, keep), f"inline(array({rule_structs}))")
        .filter("broken")
        .drop("broken")
    )


def key_violation_condition(key: Sequence[str]) -> str:
    """Build a SQL predicate that matches duplicate or null keys, given a ``row_count`` per key."""
    return " OR ".join(["row_count > 1", *(f"{quoted(name)} IS NULL" for name in key)])


def key_violations(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``aggregates``."""
    return (
        df.groupBy(*key)
        .agg(F.expr("count(*) AS row_count"), *aggregates)
        .filter(key_violation_condition(key))
    )


def dangling_references(
    child: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``row_id``, ``column_name`` and ``missing_id`` for each foreign key violation.

    Each table's first column is its primary key, and null references are ignored. If either side is
    a string, which one non-numeric value in a CSV file can cause, both are compared as strings.
    """
    parents_by_type = defaultdict(dict)
    for column, parent in parents.items():
        types = dict(child.dtypes)[column], parent.dtypes[0][1]
        parents_by_type[
            next((t for t in ("string", "double") if t in types), "bigint")
        ][column] = parent
    missing_id_sql = "value" if len(parents_by_type) == 1 else "string(value)"
    violations = (
        lookup_join(
            *stack_references(child, parent_group, data_type), REFERENCE_COLUMNS, "anti"
        ).selectExpr("row_id", "column_name", f"{missing_id_sql} AS missing_id")
        for data_type, parent_group in parents_by_type.items()
    )
    return reduce(DataFrame.union, violations)


def report_overflow(count: int, table_name: str, strict: bool) -> dict[str, int]:
    """Return the job metric for values stored as null because they overflowed their type.

    If there are any, raise ``IntegrityError`` in strict mode and log a warning otherwise.
    """
    if count:
        message = f"{count} values of {table_name} are too large for their columns"
        if strict:
            raise IntegrityError(message)
        log.warning("%s and are stored as null", message)
    return {"values_too_large": count}


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_primary_key(
    df: DataFrame, table_name: str, key: Sequence[str], *rules: Rule
) -> None:
    """Raise ``IntegrityError`` unless ``key`` is unique and non-null and all ``rules`` hold."""
    violation_flags = {
        f"breaks_{rule.name}": f"bool_or(NOT ({rule.condition}))" for rule in rules
    }
    key_stats = df.groupBy(*key).agg(
        *alias_expressions(row_count="count(*)", **violation_flags)
    )
    violations = key_stats.filter(
        " OR ".join([key_violation_condition(key), *map(quoted, violation_flags)])
    )
    require_no_violations(
        violations, f"{table_name} breaks its key ({', '.join(key)}) or column rules"
    )
