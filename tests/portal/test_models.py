"""Tests for the failure risk model on held-out students and for study pattern cluster quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.portal import queries, sql
from martwright.portal.failure_risk import score_failure_risk
from martwright.portal.study_patterns import TERM_PHASES, study_patterns
from martwright.sources.tables import read_table
from tests.support import assert_matches_sql, rows, run_sql, table


def pairwise_auc(scores, failed):
    score_diffs = scores[failed].to_numpy()[:, None] - scores[~failed].to_numpy()
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def test_scores_every_graded_enrollment_with_early_logs(spark, data_dir):
    scores = queries.predict_failing_students(spark, data_dir)
    outcomes_sql = f"SELECT * EXCLUDE (mean_events) FROM ({sql.MIDTERM_OUTCOMES})"
    assert_matches_sql(scores.drop("fail_probability"), outcomes_sql, data_dir)
    assert all(
        0 <= probability <= 1 for (probability,) in rows(scores, "fail_probability")
    )


def test_held_out_auc_is_comparable_to_low_activity_baseline(spark, sample_dir):
    risk = score_failure_risk(read_table(spark, sample_dir, "user_logs"))
    outcomes = run_sql(sql.MIDTERM_OUTCOMES, sample_dir).df()
    test_set = risk.scores.where("is_test").toPandas().merge(outcomes)
    expected_auc = pairwise_auc(test_set.fail_probability, test_set.failed)
    assert risk.converged and risk.test_auc == pytest.approx(expected_auc, 1e-12)
    assert risk.test_auc > pairwise_auc(-test_set.mean_events, test_set.failed) - 0.02


def test_held_out_grades_and_late_activity_do_not_leak_into_model(spark, sample_dir):
    logs = read_table(spark, sample_dir, "user_logs")
    regrade_expr = (
        "if(userid % 5 = 0 AND namer_level IN ('3', '4', '5'), '2', namer_level)"
    )
    modified_logs = logs.withColumns(
        {
            "namer_level": F.expr(regrade_expr),
            "s_all": F.expr("if(num_week <= 14, s_all, 0)"),
        }
    )
    before, after = (
        rows(score_failure_risk(df).scores.drop("failed"))
        for df in (logs, modified_logs)
    )
    assert before == after


@pytest.mark.parametrize("grades", ["55", "25"], ids=["one outcome", "separable"])
def test_tiny_training_sets_produce_valid_probabilities(spark, grades):
    records = [
        {
            "userid": i + 1,
            "courseid": 1,
            "num_week": 6,
            "s_all": 9 * i,
            "namer_level": grade,
        }
        for i, grade in enumerate(grades)
    ]
    risk = score_failure_risk(table(spark, "user_logs", records))
    assert all(0 < row.fail_probability < 1 for row in risk.scores.collect())
    assert risk.test_auc is None


def test_phase_shares_match_reference_sql(spark, data_dir):
    patterns = queries.cluster_study_patterns(spark, data_dir)
    assert_matches_sql(patterns.drop("cluster_id"), sql.TERM_PHASE_SHARES, data_dir)
    assert {cluster for (cluster,) in rows(patterns, "cluster_id")} <= {0, 1, 2, 3}


def test_four_clusters_explain_most_variance_and_are_deterministic(spark, sample_dir):
    logs = read_table(spark, sample_dir, "user_logs")
    patterns = study_patterns(logs)
    patterns_pdf = patterns.toPandas()
    shares = patterns_pdf[list(TERM_PHASES)]
    residuals = shares - shares.groupby(patterns_pdf.cluster_id).transform("mean")
    assert patterns_pdf.cluster_id.nunique() == 4
    assert np.square(residuals).to_numpy().sum() < 0.4 * shares.var(ddof=0).sum() * len(
        shares
    )
    assert rows(study_patterns(logs.repartition(3))) == rows(patterns)
