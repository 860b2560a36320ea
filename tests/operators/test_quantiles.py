"""Tests for exact quantiles against NumPy."""

import random
import statistics

import numpy as np
import pytest

from martwright.operators.quantiles import exact_median, exact_quantiles
from martwright.session import settings
from martwright.sources.frames import create_small_df
from tests.support import assert_same_rows

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_quantiles_are_interpolated_within_and_across_buckets(spark, broadcast_limit):
    rng = random.Random(0)
    groups = {
        "hot": [rng.randrange(10**9) for _ in range(3000)],
        "crowded": [10**12 + rng.randrange(50) for _ in range(400)],
        "far apart": [-(2**63), -5, 0, 2**62],
        "example": [1, 2, 4, 10],
        "single": [7],
        None: [3, 3, 9],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = create_small_df(
        spark, [*records, ("no values", None)], "key string, price bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = exact_quantiles(df, ["key"], "price", QUANTILES).collect()
    expected = [
        (key, *np.quantile(np.array(values, dtype=float), list(QUANTILES.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "values", [[], [0.0], [0.1, 0.1 + 2**-56, 1e300, 0.0], [4.0, 4.0, 1e-300]]
)
def test_floating_point_median_is_exact(spark, values):
    df = create_small_df(spark, [(value,) for value in [*values, None]], "x double")
    assert exact_median(df, "x") == (statistics.median(values) if values else None)
