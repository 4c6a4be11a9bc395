"""Tests for bin thresholds: agreement with a NumPy reference and the number of Spark jobs."""

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.models.boosting import TreeSettings, bin_features
from ebbwatch.models.thresholds import compute_bin_thresholds
from ebbwatch.operators.encode import CategoryCodes


def reference_thresholds(column, max_bins):
    values, counts = np.unique(column[np.isfinite(column)], return_counts=True)
    if len(values) <= max_bins:
        return values[1:].tolist()
    cum_counts = np.cumulative_sum(counts, include_initial=True)
    bin_starts = [0]
    for bins_left in range(max_bins, 1, -1):
        target_rank = (
            cum_counts[bin_starts[-1]]
            + (cum_counts[-1] - cum_counts[bin_starts[-1]]) / bins_left
        )
        bin_starts.append(
            min(np.searchsorted(cum_counts, target_rank), len(values) - bins_left + 1)
        )
    return values[bin_starts[1:]].tolist()


@pytest.mark.parametrize("pieces", [0, 50_000])
def test_thresholds_match_numpy_reference(spark, pieces):
    rng, row_count = np.random.default_rng(1), 60_000
    columns = {
        "spend": rng.lognormal(4, 1, row_count),
        "cents": rng.normal(size=row_count).round(2),
        "mostly_zero": rng.normal(size=row_count) * (rng.random(row_count) < 0.2),
        "capped": rng.normal(size=row_count).clip(max=-1),
        "any_magnitude": rng.normal(size=row_count)
        * 10.0 ** rng.integers(-320, 300, row_count),
        "neighbours": 1 + rng.integers(33, size=row_count) * np.finfo(float).eps,
        "odd": rng.choice(
            [np.nan, np.inf, -np.inf, -0.0, 0.0, np.finfo(float).max], row_count
        ),
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(2)
    expected = {
        name: reference_thresholds(column, 32) for name, column in columns.items()
    }
    assert compute_bin_thresholds(df, 32, pieces) == expected


def test_high_cardinality_binning_uses_few_jobs_and_no_checkpoint(spark, monkeypatch):
    df = spark.range(320_000).selectExpr("id / 8 AS amount")
    sc = spark.sparkContext
    monkeypatch.setattr(type(df), "checkpoint", None)
    sc.setLocalProperty("spark.jobGroup.id", "thresholds")
    try:
        (amount_feature,) = bin_features(df, CategoryCodes(), TreeSettings())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert amount_feature.cuts == list(range(1_250, 40_000, 1_250))
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("thresholds")) <= 10


def test_binning_million_distinct_values_across_partitions_takes_at_most_two_scans(
    spark,
):
    df = spark.range(1_000_000, numPartitions=20).selectExpr("sqrt(id) AS amount")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "two scans")
    try:
        thresholds = compute_bin_thresholds(df, 32, 50_000)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert thresholds == {
        "amount": reference_thresholds(np.sqrt(np.arange(1_000_000)), 32)
    }
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("two scans")) <= 2
