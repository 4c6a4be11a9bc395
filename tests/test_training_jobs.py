"""Tests for training jobs: exact row selection and model quality on held-out months."""

import datetime as dt
import json

import numpy as np
import pytest
from ebbwatch.models.boosting import ChurnModel, TreeSettings
from ebbwatch.operators.metrics import evaluate, compute_ranking_metrics
from ebbwatch.plans import evaluation, profiles
from ebbwatch.sql_files import load_sql
from tests.compare import assert_same_rows, run_sql

SMALL_TREE_SETTINGS = TreeSettings(max_depth=2, trees=2)
LABELLED_FILTER = "churn_2m IN (0, 1)"
OCTOBER_FILTER = "date >= '2023-10-01' AND date < '2023-11-01'"


def select(data_dir, columns, query_name, condition):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({load_sql(query_name)}) WHERE {condition}"
    )


def count(data_dir, query_name, condition):
    return select(data_dir, "1", query_name, condition).num_rows


def load_training_table(data_dir):
    condition = f"{LABELLED_FILTER} AND date < '2023-10-01'"
    columns = "* EXCLUDE (customer_id, date, churn)"
    return (
        select(data_dir, columns, "preprocess_panel", condition)
        .to_pandas()
        .astype(float)
    )


def roc_auc(scored_df):
    return compute_ranking_metrics(scored_df.where("label IN (0, 1)")).first().roc_auc


def test_infers_features_from_profile_columns(spark, odd_dir, tmp_path):
    scored_df = profiles.train_with_profiles(
        spark, odd_dir, str(tmp_path), SMALL_TREE_SETTINGS
    )
    has_profile = (
        "customer_id IN (SELECT customer_id FROM customer_profiles) AS has_profile"
    )
    columns = f"customer_id, date, {has_profile}, churn_2m AS label"
    expected = select(
        odd_dir, columns, "preprocess_panel", f"{LABELLED_FILTER} AND {OCTOBER_FILTER}"
    )
    assert_same_rows(scored_df.drop("probability", "prediction"), expected)
    model = ChurnModel.load(spark, f"{tmp_path}/model_2M")
    assert set(model.codes.ordinal) == {"plan_type", "segment", "billing_cycle"}
    assert set(model.codes.one_hot) == {"pay_method", "area"}
    assert {"seats", "segment", "pay_method"} <= set(model.features)
    assert "cash" in model.inputs[model.features.index("pay_method")].cuts
    assert not {"support_note", "has_profile", "churn", "churn_1m"} & set(
        model.features
    )


def test_calibration_covers_each_horizon_with_labelled_scores(
    spark, odd_dir, empty_dir
):
    calibrations = evaluation.calibrate_scores(spark, odd_dir).collect()
    assert [row.horizon for row in calibrations] == [1, 2]
    for row in calibrations:
        assert row.score_count == count(
            odd_dir, "labelled_scores", f"horizon = {row.horizon}"
        )
        assert row.loss_after < row.loss_before
    assert evaluation.calibrate_scores(spark, empty_dir).count() == 0


@pytest.mark.slow
class TestHeldOutQuality:

    def test_profile_model_meets_min_roc_auc(self, spark, medium_dir):
        assert roc_auc(profiles.train_with_profiles(spark, medium_dir)) >= 0.85
