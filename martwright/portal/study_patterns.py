"""Cluster enrolments into study patterns, such as steady work or cramming, by term activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.sql_text import alias_expressions
from martwright.operators.clustering import fit_centres, nearest_centre
from martwright.portal.logs import ENROLMENT_KEY, select_enrolment_rows
from martwright.sources.scratch import checkpoint

TERM_PHASES = {
    "share_1": "num_week <= 10",
    "share_2": "num_week BETWEEN 11 AND 14",
    "share_3": "num_week BETWEEN 15 AND 19",
    "share_4": "num_week >= 20",
}


def compute_phase_shares(logs: DataFrame) -> DataFrame:
    """Compute the share of each active enrolment's events in each phase of the term."""
    share_exprs = {
        name: f"sum(if({condition}, s_all, 0)) / sum(s_all)"
        for name, condition in TERM_PHASES.items()
    }
    active_logs = select_enrolment_rows(logs).filter(
        "s_all > 0 AND num_week IS NOT NULL"
    )
    return active_logs.groupBy(*ENROLMENT_KEY).agg(*alias_expressions(**share_exprs))


def study_patterns(logs: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster the phase shares and add a deterministic, zero-based ``cluster_id``."""
    shares = checkpoint(compute_phase_shares(logs)).frame
    centres = fit_centres(shares, list(TERM_PHASES), num_clusters, seed)
    return shares.withColumn("cluster_id", nearest_centre(list(TERM_PHASES), centres))
