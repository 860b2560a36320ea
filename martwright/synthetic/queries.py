"""Predefined synthetic data queries, sized by or derived from the raw tables in ``data_dir``."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from martwright.defaults import SEED, TODAY
from martwright.estate.tables import OWNERS, PROPERTIES, TRANSACTIONS
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import read_table, read_tables
from martwright.synthetic import hr, jobs, market, registry


def synth_hr_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a synthetic company and return its employees joined to departments and positions."""
    size = hr.CompanySize(
        employees=read_table(spark, data_dir, "employee_knowledge").count()
    )
    jobs.export_company(
        spark, create_scratch_folder(spark, "company"), SEED, TODAY, **asdict(size)
    )
    employees_df = hr.employees(spark, size, SEED, TODAY)
    joined_df = lookup_join(
        employees_df, hr.departments(spark, size.departments, SEED), "department_id"
    )
    return lookup_join(
        joined_df, hr.positions(spark, size.positions, SEED), "position_id"
    )


def synth_estate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a synthetic market of the same size as the input and return its properties."""
    size = market.MarketSize.of_tables(spark, data_dir)
    jobs.export_market(
        spark, create_scratch_folder(spark, "market"), SEED, TODAY, **asdict(size)
    )
    return market.properties(spark, size, SEED)


def synth_registry_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a synthetic registry and return its deals joined to seller and object details."""
    size = market.MarketSize.of_tables(spark, data_dir)
    jobs.export_registry(
        spark, create_scratch_folder(spark, "registry"), SEED, TODAY, **asdict(size)
    )
    deals_df = registry.deals(spark, size, SEED, TODAY)
    sellers_df = registry.owners(spark, size.owners, SEED).selectExpr(
        "owner_id AS seller_id", "passport AS seller_passport", "share AS seller_share"
    )
    objects_df = registry.objects(spark, size, SEED).drop("address", "cadastral_number")
    # The join keys are sampled uniformly, so these joins need no skew handling.
    joined_df = deals_df.join(sellers_df, "seller_id").join(objects_df, "object_id")
    return joined_df.selectExpr(
        *deals_df.columns, *sellers_df.columns[1:], *objects_df.columns[1:]
    )


def synth_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic listing price history for the input properties."""
    return market.price_history(read_table(spark, data_dir, PROPERTIES), SEED, TODAY)


def synth_price_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic registry price archive for the input properties."""
    return registry.price_archive(read_table(spark, data_dir, PROPERTIES), SEED, TODAY)


def synth_estate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deals for the input properties and owners, matching the input deal count."""
    properties_df, owners_df, deals_df = read_tables(
        spark, data_dir, PROPERTIES, OWNERS, TRANSACTIONS
    )
    return market.generate_deals_from_tables(
        properties_df, owners_df, deals_df.count(), SEED, TODAY
    )
