"""Box plot statistics for deal prices in the districts with the most deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from martwright.estate.deals import get_deals_with_district
from martwright.estate.market import Deals
from martwright.functions.sql_text import alias_expressions
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.ranking import keep_largest_groups
from martwright.sources.scratch import checkpoint, materialize

MAX_DISTRICTS = 10
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def get_district_prices(
    transactions: Deals, properties: DataFrame, district_expr: Column
) -> DataFrame:
    """Return each deal's district and price, materialized because the plots reuse the result."""
    deals = get_deals_with_district(transactions, properties, district_expr)
    return materialize(deals.selectExpr("transaction_id", "district", "price")).frame


def compute_boxplot_stats(
    prices: DataFrame, max_districts: int = MAX_DISTRICTS
) -> DataFrame:
    """Compute quartiles, whiskers (extreme prices within the fences) and outlier counts."""
    return (
        _with_fences(prices, max_districts)
        .groupBy("district")
        .agg(
            *alias_expressions(
                deal_count="count(*)",
                **{name: f"max({name})" for name in QUARTILES},
                whisker_low="min(if(price >= low_fence, least(price, q1), q1))",
                whisker_high="max(if(price <= high_fence, greatest(price, q3), q3))",
                outlier_count="count_if(price < low_fence OR price > high_fence)",
            )
        )
    )


def find_outliers(prices: DataFrame, max_districts: int = MAX_DISTRICTS) -> DataFrame:
    """Return deals priced outside Tukey's fences, with the side and value of the fence crossed."""
    return (
        _with_fences(prices, max_districts)
        .filter("price < low_fence OR price > high_fence")
        .selectExpr(
            "transaction_id",
            "district",
            "price",
            "if(price < low_fence, 'low', 'high') AS side",
            "if(price < low_fence, low_fence, high_fence) AS fence",
        )
    )


def _with_fences(prices: DataFrame, max_districts: int) -> DataFrame:
    top_district_prices = keep_largest_groups(prices, "district", max_districts)
    fences = exact_quantiles(
        top_district_prices, ["district"], "price", QUARTILES
    ).selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS low_fence",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS high_fence",
    )
    return lookup_join(top_district_prices, checkpoint(fences), "district", "left")
