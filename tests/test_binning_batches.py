"""Tests for the Arrow batches that pass training rows to the binning step."""

import numpy as np
import pytest

from ebbwatch.models.binned_trees import BinnedFeature
from ebbwatch.models.shared_boosting import (
    SHORT_TEXT_LENGTH,
    ModelSpec,
    SharedBoosting,
    TreeSettings,
)
from ebbwatch.session import UNLIMITED_ARROW_BATCH_SETTINGS


@pytest.mark.parametrize("length", [SHORT_TEXT_LENGTH, SHORT_TEXT_LENGTH + 1])
def test_binning_flattens_columns_and_lifts_batch_limit_for_short_text(
    spark, monkeypatch, length
):
    train_df = spark.range(10).selectExpr(
        f"struct(double(id) AS label, repeat('x', {length}) AS fold) AS inputs",
        "0 AS label",
        "0 AS fold",
    )
    features = [
        BinnedFeature("label", [4.0], False),
        BinnedFeature("fold", ["x" * length], True),
    ]
    ((conf_key, unlimited),) = UNLIMITED_ARROW_BATCH_SETTINGS.items()
    original_limit = spark.conf.get(conf_key)
    map_in_arrow = type(train_df).mapInArrow
    calls = []

    def spy_map_in_arrow(df, *args):
        calls.append(([dtype for _, dtype in df.dtypes], spark.conf.get(conf_key)))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(train_df), "mapInArrow", spy_map_in_arrow)
    with SharedBoosting(
        train_df, 10, features, [ModelSpec(TreeSettings())]
    ) as boosting:
        cells = np.vstack([cells for cells, *_ in boosting._blocks.collect()])
    expected_limit = unlimited if length <= SHORT_TEXT_LENGTH else original_limit
    assert calls == [(["double", "string", "int", "int"], expected_limit)]
    assert spark.conf.get(conf_key) == original_limit
    assert np.bincount(cells.ravel()).tolist() == [0, 4, 6, 0, 10]
