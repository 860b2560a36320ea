"""Data quality checks for real-estate keys, referential integrity, owner lists and sellers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.estate.tables import FOREIGN_KEYS, NATURAL_KEYS
from martwright.functions.owner_lists import owners_from_json
from martwright.functions.sql_text import literal, alias_expressions
from martwright.operators.checks import dangling_references, key_violations
from martwright.operators.joins import lookup_join

SHARE_TOLERANCE = 1e-6


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return primary and natural key values that occur in more than one row."""

    def check_key(table_name: str, key_name: str, key_columns: list[str]) -> DataFrame:
        first_id = F.min(tables[table_name].columns[0]).alias("first_id")
        return key_violations(
            tables[table_name].dropna(subset=key_columns), key_columns, first_id
        ).selectExpr(
            f"{literal(table_name)} AS table_name",
            f"{literal(key_name)} AS key_name",
            f"concat_ws(' ', {', '.join(key_columns)}) AS key_value",
            "row_count",
            "first_id",
        )

    violations = [
        check_key(table_name, key_name, key_columns)
        for table_name, df in tables.items()
        for key_name, key_columns in {
            "primary": df.columns[:1],
            **NATURAL_KEYS.get(table_name, {}),
        }.items()
    ]
    return reduce(DataFrame.union, violations)


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return deals and price records that reference a missing property or owner."""
    violations = [
        dangling_references(
            tables[table_name],
            {column: tables[parent] for column, parent in references.items()},
        ).selectExpr(f"{literal(table_name)} AS table_name", "*")
        for table_name, references in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.union, violations).distinct()


def audit_ownership(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Validate owner lists, returning one row per property and problem with the list's length."""
    owner_lists = properties.select(
        "property_id", owners_from_json("owner_info").alias("entries")
    )
    ids_sql = "array_compact(entries.owner_id)"
    share_sum_sql = "aggregate(entries, 0D, (total, e) -> total + coalesce(e.share, 0))"
    deviation_sql = f"round(abs({share_sum_sql} - 1), 12)"
    problems_sql = _explode_problems_sql(
        unreadable="entries IS NULL",
        no_owner="array_size(entries) = 0",
        repeated_owner=f"array_size(array_distinct({ids_sql})) < array_size({ids_sql})",
        bad_share="exists(entries, e -> e.share IS NULL OR e.share <= 0 OR e.share > 1)",
        share_sum=f"array_size(entries) > 0 AND {deviation_sql} > {SHARE_TOLERANCE}",
    )
    entry_count_sql = "array_size(entries) AS entry_count"
    listed_owners = owner_lists.selectExpr(
        "property_id", entry_count_sql, "explode(entries.owner_id) AS owner_id"
    )
    unknown_owners = lookup_join(
        listed_owners, owners.select("owner_id"), "owner_id", "anti"
    )
    return owner_lists.selectExpr("property_id", problems_sql, entry_count_sql).union(
        unknown_owners.selectExpr(
            "property_id", "'unknown_owner'", "entry_count"
        ).distinct()
    )


def deal_party_problems(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Find self-sales and deals whose seller is neither a listed owner nor an earlier buyer."""
    first_purchases = (
        transactions.filter("deal_date IS NOT NULL")
        .groupBy("property_id", F.expr("buyer_id AS seller_id"))
        .agg(*alias_expressions(bought_on="min(deal_date)"))
    )
    owner_lists = properties.select(
        "property_id", owners_from_json("owner_info").owner_id.alias("ids")
    )
    sales = transactions.filter("seller_id IS NOT NULL")
    flagged_sales = lookup_join(sales, owner_lists, "property_id").selectExpr(
        *sales.columns, "array_contains(ids, seller_id) AS listed"
    )
    sales_with_purchases = lookup_join(
        flagged_sales, first_purchases, ["property_id", "seller_id"], "left"
    )
    problems_sql = _explode_problems_sql(
        self_sale="seller_id = buyer_id",
        seller_without_title="(listed OR bought_on < deal_date) IS NOT TRUE",
    )
    return sales_with_purchases.selectExpr(
        "transaction_id", problems_sql, "property_id", "seller_id"
    )


def _explode_problems_sql(**conditions: str) -> str:
    """Build SQL that emits one row per true condition, with the condition's name as ``problem``."""
    cases = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({', '.join(cases)}))) AS problem"
