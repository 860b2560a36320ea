"""Predict which students are likely to fail a course from activity in the first half of term."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from martwright.functions.sql_text import build_linear_formula, alias_expressions
from martwright.operators.ranking import with_row_number
from martwright.portal.logs import (
    COUNTER_COLUMNS,
    ENROLMENT_KEY,
    FAILING_GRADE,
    HAS_VALID_GRADE,
    select_enrolment_rows,
)
from martwright.sources.scratch import checkpoint

log = logging.getLogger(__name__)

MIDTERM_WEEK = 14

# Split by student so that a test student's other courses cannot leak into the training set.
IS_TEST_STUDENT = "student_id % 5 = 0"

MAX_NEWTON_STEPS = 50


class RiskScores(NamedTuple):
    """Scored enrolments, the test set ROC AUC and whether the model converged."""

    scores: DataFrame
    test_auc: float | None
    converged: bool


def score_failure_risk(logs: DataFrame, last_week: int = MIDTERM_WEEK) -> RiskScores:
    """Fit a logistic regression on activity up to ``last_week`` and score all graded enrolments."""
    in_window = f"num_week <= {last_week}"
    features = {
        **{
            name: f"log1p(avg(if({in_window}, greatest({name}, 0), NULL)))"
            for name in COUNTER_COLUMNS
        },
        "active_share": f"avg(if({in_window}, if(s_all > 0, 1, 0), NULL))",
    }
    label_expr = (
        f"bool_or(if({HAS_VALID_GRADE}, namer_level = '{FAILING_GRADE}', NULL))"
    )
    enrolments = checkpoint(
        select_enrolment_rows(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(*alias_expressions(is_test=IS_TEST_STUDENT, failed=label_expr, **features))
        .filter("failed IS NOT NULL AND active_share IS NOT NULL")
    ).frame
    probability_expr, converged = _fit_risk_model(
        enrolments.filter("NOT is_test"), list(features)
    )
    if not converged:
        log.warning(
            "failure risk: the fit did not converge in %d steps", MAX_NEWTON_STEPS
        )
    scores = enrolments.selectExpr(
        *ENROLMENT_KEY, "is_test", "failed", f"{probability_expr} AS fail_probability"
    )
    auc = area_under_roc(scores.filter("is_test"))
    log.info("failure risk: area under the ROC curve on held-out students is %s", auc)
    return RiskScores(scores, auc, converged)


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC with failure as the positive class, or None if either class is absent."""
    predictions = scores.select("fail_probability", "failed")
    score_groups = (
        with_row_number(predictions, ["fail_probability"], "place")
        .frame.groupBy("fail_probability")
        .agg(
            *alias_expressions(
                rank="avg(place)", fails="double(count_if(failed))", size="count(*)"
            )
        )
    )
    mann_whitney_u = "sum(fails * rank) - sum(fails) * (sum(fails) + 1) / 2"
    return score_groups.selectExpr(
        f"try_divide({mann_whitney_u}, sum(fails) * sum(size - fails))"
    ).first()[0]


def _fit_risk_model(train_df: DataFrame, feature_cols: list[str]) -> tuple[str, bool]:
    """Fit the model and return a SQL expression for failure probability and a convergence flag.

    Falls back to a smoothed base rate if either class is absent from the training set.
    """
    row_count, fail_count = train_df.selectExpr("count(*)", "count_if(failed)").first()
    if fail_count in (0, row_count):
        return f"{(fail_count + 1) / (row_count + 2)}D", True
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    # Newton's method converges in a few passes, whereas gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, maxIter=MAX_NEWTON_STEPS
    )
    # Label smoothing keeps the optimum finite even if the classes are perfectly separable.
    smoothed_label = f"(double(failed) * {row_count} + 1) / {row_count + 2} AS label"
    model = regression.fit(assembled_df.selectExpr("features", smoothed_label))
    log_odds = build_linear_formula(
        model.intercept, dict(zip(feature_cols, model.coefficients))
    )
    return f"1 / (1 + exp(-{log_odds}))", model.summary.numIterations < MAX_NEWTON_STEPS
