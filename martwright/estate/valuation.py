"""Predict property prices from historical deals.

Log price per square metre is modelled as a linear function of date, property type and building
features, plus the district's median residual. Registered prices include nominal amounts and typos
that are off by orders of magnitude; medians and Huber loss make the model robust to these outliers.
"""

from __future__ import annotations

import logging
import math
import sys
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from martwright.functions.addresses import extract_district_lenient
from martwright.functions.sql_text import (
    build_linear_formula,
    literal,
    alias_expressions,
)
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import exact_median, exact_quantiles
from martwright.sources.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

FIRST_TEST_DAY = date(2026, 1, 1)

# Residual threshold, on the natural log scale, beyond which a deal's influence is capped.
HUBER_DELTA = 0.7

# The fit has converged when every coefficient changes by less than TOLERANCE.
TOLERANCE, MOST_STEPS = 1e-3, 30

# Pseudo-count of zero-residual deals, used to shrink each district's correction towards zero.
PRIOR_DEALS = 0.5

PROPERTY_FEATURES = {
    "is_house": "if(trim(property_type) IN ('Дом', 'дом'), 1D, 0D)",
    "is_commercial": "if(trim(property_type) IN ('Коммерческое', 'коммерческое'), 1D, 0D)",
    "is_ground_floor": "if(floor_no = 1, 1D, 0D)",
    "log_area": "ln(area)",
    "decades_newer": "if(build_year BETWEEN 1800 AND 2100, (build_year - 1990) / 10, 0)",
}


class Valuation(NamedTuple):
    """Price predictions, median relative errors on the test set, and whether the fit converged."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None
    converged: bool


def predict_deal_prices(
    transactions: DataFrame,
    properties: DataFrame,
    first_test_day: date = FIRST_TEST_DAY,
) -> Valuation:
    """Train on deals before ``first_test_day`` and score all dated deals with a price and area.

    The baseline prediction is the area times the training set's median price per square metre.
    """
    district = extract_district_lenient("address").alias("district")
    property_features = properties.filter("area > 0").select(
        "property_id", "area", district, *alias_expressions(**PROPERTY_FEATURES)
    )
    deal_features = transactions.filter(
        "price > 0 AND deal_date IS NOT NULL"
    ).selectExpr(
        "transaction_id",
        "property_id",
        "price",
        f"deal_date >= {literal(first_test_day)} AS is_test",
        f"datediff(deal_date, {literal(first_test_day)}) / 365.25D AS years",
    )
    materialized = materialize(
        lookup_join(deal_features, property_features, "property_id").drop("property_id")
    )
    deals = materialized.frame.selectExpr("*", "ln(price / area) AS label")
    train_df = deals.filter("NOT is_test")

    median_unit_price = exact_median(train_df, "price / area") or 1.0
    trend_expr, converged = _fit_huber_regression(train_df, math.log(median_unit_price))
    if not converged:
        log.warning("valuation: the fit did not converge in %d steps", MOST_STEPS)
    prediction_expr = f"area * exp({trend_expr} + coalesce(correction, 0))"
    clamped_expr = f"least(greatest({prediction_expr}, {sys.float_info.min}D), {sys.float_info.max}D)"
    corrections = checkpoint(_compute_district_corrections(train_df, trend_expr))
    deals_with_corrections = lookup_join(deals, corrections, "district", "left")
    predictions = materialize(
        deals_with_corrections.selectExpr(
            "transaction_id",
            "is_test",
            "price",
            f"{clamped_expr} AS predicted_price",
            "area",
        )
    ).frame

    errors = [
        exact_median(
            predictions.filter("is_test"), f"abs({estimate_expr} - price) / price"
        )
        for estimate_expr in ("predicted_price", f"area * {median_unit_price}D")
    ]
    log.info(
        "valuation: on the test deals the model is off by %s, the baseline by %s",
        *errors,
    )
    return Valuation(predictions.drop("area"), *errors, converged)


def _compute_district_corrections(train_df: DataFrame, trend_expr: str) -> DataFrame:
    """Compute each district's median residual, shrunk towards zero for districts with few deals."""
    residuals = train_df.selectExpr(
        "district", f"try_cast((label - {trend_expr}) * 1e9 AS long) nanos"
    )
    medians = exact_quantiles(residuals, ["district"], "nanos", {"median": 0.5})
    return medians.join(residuals.groupBy("district").count(), "district").selectExpr(
        "district", f"median / 1e9 * count / (count + {PRIOR_DEALS}D) AS correction"
    )


def _fit_huber_regression(
    train_df: DataFrame, initial_intercept: float
) -> tuple[str, bool]:
    """Fit market-wide log unit price with Huber loss. Return the SQL formula and a convergence flag.

    Uses iteratively reweighted least squares (IRLS), downweighting deals with large residuals.
    """
    trend_expr = f"({initial_intercept}D)"
    previous_coefficients = math.inf
    if train_df.isEmpty():
        return trend_expr, True
    feature_cols = ["years", *PROPERTY_FEATURES]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    for _ in range(MOST_STEPS):
        weight_expr = f"{HUBER_DELTA}D / greatest(abs(label - {trend_expr}), {HUBER_DELTA}D) AS weight"
        model = regression.fit(
            assembled_df.selectExpr("label", "features", weight_expr)
        )
        trend_expr = build_linear_formula(
            model.intercept, dict(zip(feature_cols, model.coefficients))
        )
        coefficients = np.array([model.intercept, *model.coefficients])
        if np.abs(coefficients - previous_coefficients).max() < TOLERANCE:
            return trend_expr, True
        previous_coefficients = coefficients
    return trend_expr, False
