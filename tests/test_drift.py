import numpy as np
import pytest
from tillcast.models.drift import CATEGORICAL_FEATURES, compute_feature_drift
from tillcast.queries.forecasts import input_drift_report


def reference_drift(feature, seen, requested):
    if feature in CATEGORICAL_FEATURES:
        freq_diffs = seen.value_counts(normalize=True).sub(
            requested.value_counts(normalize=True), fill_value=0
        )
        return (~requested.isin(seen)).sum(), freq_diffs.abs().sum() / 2
    values = np.union1d(seen, requested)
    cdfs = [
        np.searchsorted(np.sort(sample), values[:-1], "right") / len(sample)
        for sample in (seen, requested)
    ]
    wasserstein_distance = np.abs(cdfs[0] - cdfs[1]) @ np.diff(values)
    stddev = seen.std(ddof=0)
    out_of_range_count = (
        ~requested.between(seen.min() - 1e-6, seen.max() + 1e-6)
    ).sum()
    return out_of_range_count, wasserstein_distance / stddev if stddev >= 1e-9 else None


def test_distance_is_null_for_all_null_requests_and_unmatched_segments_are_dropped(
    frame,
):
    schema = "pool string, city string, x double"
    training_df = frame(
        schema,
        *((pool, "Rome", x) for pool in ("null", "far", "unasked") for x in (0.0, 2.0))
    )
    requests_df = frame(
        schema,
        ("null", None, None),
        ("far", "rome", 1e9),
        ("far", None, None),
        ("untrained", "a", 1.0),
    )
    assert sorted(
        compute_feature_drift(
            training_df, requests_df, ["pool"], ["city"], ["x"]
        ).collect()
    ) == [
        ("far", "city", 2, 2, 1, 1, 1),
        ("far", "x", 2, 2, 1, 1, 1e9 - 1),
        ("null", "city", 2, 1, 1, 0, None),
        ("null", "x", 2, 1, 1, 0, None),
    ]
