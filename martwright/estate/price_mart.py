"""Price mart by district and property type, built from the output of ``deals.build_deal_facts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import percent_change, round_half_up
from martwright.functions.sql_text import alias_expressions
from martwright.operators.quantiles import exact_quantiles
from martwright.sources.scratch import materialize

TABLE = "district_prices"
SEGMENT = ("district", "property_type")

# Approximate quartiles have a relative rank error of at most 1 / RANK_ACCURACY per segment.
RANK_ACCURACY = 1_000

_QUARTER_WITH_CHANGE = "if(price_change_quarter IS NOT NULL, quarter_num, NULL)"


def compute_quarterly_changes(facts: DataFrame) -> DataFrame:
    """Compute the quarterly mean unit price and percent change from the prior quarter with deals."""
    latest_quarter = (
        f"max({_QUARTER_WITH_CHANGE}) OVER (PARTITION BY {', '.join(SEGMENT)})"
    )
    return _aggregate_by_quarter(facts.filter("quarter_num IS NOT NULL")).selectExpr(
        *SEGMENT,
        "quarter_num",
        "avg_price_per_sqm",
        "price_change_quarter",
        f"quarter_num <=> {latest_quarter} AS is_latest",
    )


def summarize_segments(facts: DataFrame) -> DataFrame:
    """Roll up quarterly aggregates into all mart metrics except the median.

    ``too_large`` counts the values in each row that are null because of numeric overflow.
    """
    latest_change = f"max_by(price_change_quarter, {_QUARTER_WITH_CHANGE})"
    metrics = {
        "avg_price_per_sqm": (
            F.expr("try_divide(sum(unit_price_sum), sum(unit_prices))"),
            0,
        ),
        "avg_area": (F.expr("try_divide(sum(area_sum), sum(areas))"), 1),
        "price_change_quarter": (F.expr(latest_change), 2),
    }
    overflow_flags = (
        x.isNotNull() & round_half_up(x, scale).isNull()
        for x, scale in metrics.values()
    )
    return (
        _aggregate_by_quarter(facts)
        .groupBy(*SEGMENT)
        .agg(
            F.expr("sum(deals) AS total_deals"),
            *(round_half_up(*metric).alias(name) for name, metric in metrics.items()),
            sum(flag.cast("int") for flag in overflow_flags).alias("too_large"),
        )
    )


def build_price_mart(facts: DataFrame) -> DataFrame:
    """Compute mean unit price, exact median price, deal count, mean area and latest change per segment."""
    projected = facts.selectExpr(*SEGMENT, "quarter_num", "price", "area")
    materialized = materialize(projected.filter("property_type IS NOT NULL")).frame
    summary = summarize_segments(
        materialized.selectExpr("*", "try_divide(price, area) AS price_per_sqm")
    )
    medians = exact_quantiles(materialized, SEGMENT, "price", {"median_price": 0.5})
    return summary.join(medians, list(SEGMENT), "left").selectExpr(
        *SEGMENT,
        "avg_price_per_sqm",
        "median_price",
        "total_deals",
        "avg_area",
        "price_change_quarter",
        "too_large",
    )


def estimate_quartiles(facts: DataFrame) -> DataFrame:
    """Estimate price quartiles per segment in a single pass using a mergeable sketch."""
    quartiles = f"percentile_approx(price, array(0.25, 0.5, 0.75), {RANK_ACCURACY})"
    return (
        facts.filter("property_type IS NOT NULL AND price IS NOT NULL")
        .groupBy(*SEGMENT)
        .agg(*alias_expressions(priced_deals="count(*)", found=quartiles))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS q1", "found[1] AS median", "found[2] AS q3"
        )
    )


def _aggregate_by_quarter(facts: DataFrame) -> DataFrame:
    """Aggregate by segment and quarter. Undated deals form a final row with a null price change."""
    window = Window.partitionBy(*SEGMENT).orderBy(F.asc_nulls_last("quarter_num"))
    change = percent_change(
        F.col("avg_price_per_sqm"), F.lag("avg_price_per_sqm").over(window)
    )
    return (
        facts.filter("property_type IS NOT NULL")
        .groupBy(*SEGMENT, "quarter_num")
        .agg(
            *alias_expressions(
                deals="count(*)",
                unit_price_sum="sum(price_per_sqm)",
                unit_prices="count(price_per_sqm)",
                area_sum="sum(area)",
                areas="count(area)",
            )
        )
        .selectExpr("*", "try_divide(unit_price_sum, unit_prices) AS avg_price_per_sqm")
        .withColumn("price_change_quarter", F.when(F.isnotnull("quarter_num"), change))
    )
