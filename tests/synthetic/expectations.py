"""Statistical assertions for sampled values, each with a tolerance of five standard errors."""

import pandas as pd
import pytest


def assert_uniform(values, low, high, step=1):
    """Assert that values are within bounds and centred on the midpoint. Bounds may vary by row."""
    assert values.between(low, high).all()
    variance = pd.Series((high - low + step) ** 2 - step**2, index=values.index) / 12
    assert abs((values - (low + high) / 2).sum()) <= 5 * variance.sum() ** 0.5


def assert_weights(values, weights):
    """Assert that exactly the values in ``weights`` occur, at about their expected frequencies."""
    frequencies = values.value_counts(normalize=True)
    assert set(frequencies.index) == set(weights)
    for value, weight in weights.items():
        tolerance = 5 * (weight * (1 - weight) / len(values)) ** 0.5
        assert frequencies[value] == pytest.approx(weight, abs=tolerance)


def assert_history(history, parent_key, id_column):
    """Assert no nulls, unique ids and per-parent numbering from 1 in id order; return the groups."""
    assert history.notna().all(axis=None)
    assert history[id_column].is_unique
    sorted_history = history.sort_values([parent_key, id_column])
    groups = sorted_history.groupby(parent_key)
    assert (sorted_history.record_no == groups.cumcount() + 1).all()
    return groups


def to_day_numbers(dates):
    """Convert dates to ordinal day numbers."""
    return dates.map(lambda day: day.toordinal())
