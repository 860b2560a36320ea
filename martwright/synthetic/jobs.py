"""Jobs that generate a synthetic dataset and export it as CSV. Each returns its row counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from martwright.sources.csv_files import export_csv
from martwright.synthetic import hr, market, registry


def export_company(
    spark: SparkSession,
    target: str,
    seed: int,
    today: date,
    employees: int,
    departments: int = hr.CompanySize.departments,
    positions: int = hr.CompanySize.positions,
) -> dict[str, int]:
    """Write a company's departments, positions, employees and salary history as CSV."""
    size = hr.CompanySize(employees, departments, positions)
    return export_csv(spark, target, hr.generate(spark, size, seed, today))


def export_market(
    spark: SparkSession,
    target: str,
    seed: int,
    today: date,
    owners: int,
    properties: int,
    deals: int,
) -> dict[str, int]:
    """Write the four source tables to ``target`` as CSV input for the daily real-estate job."""
    size = market.MarketSize(owners, properties, deals)
    return export_csv(spark, target, market.generate(spark, size, seed, today))


def export_registry(
    spark: SparkSession,
    target: str,
    seed: int,
    today: date,
    owners: int,
    properties: int,
    deals: int,
) -> dict[str, int]:
    """Write a registry's owners, objects, deals and price archive as CSV."""
    size = market.MarketSize(owners, properties, deals)
    return export_csv(spark, target, registry.generate(spark, size, seed, today))
