"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from ebbwatch.operators.encode import CategoryCodes
from ebbwatch.operators.features import engineer_features, prepared
from ebbwatch.operators.impute import impute_panel
from ebbwatch.plans import evaluation, features, quality, retention, scoring

CODES = CategoryCodes({"plan_type": ["Core", "Plus"]})


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_all_feature_windows_share_one_shuffle_after_deduplication(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        engineer_features(impute_panel(features.read_panel(spark, odd_dir)), CODES)
    )
    assert count_shuffles(plan) == 2
    assert "partial_max_by" in plan
    assert "Python" not in plan
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) == 2


def test_fitting_category_codes_adds_no_shuffle_to_feature_plan(
    spark, odd_dir, plan_of
):
    with prepared(features.read_panel(spark, odd_dir)) as (df, _):
        post_cache_plan, _ = plan_of(df).split("InMemoryTableScan", 1)
    assert "Window" in post_cache_plan and "Exchange" not in post_cache_plan


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (features.leak_free_features, 2),
        (features.calendar_month_features, 2),
        (features.customer_plan_usage, 2),
        (quality.panel_gaps, 2),
        (scoring.final_predictions, 2),
        (evaluation.read_labelled_scores, 2),
        (retention.monthly_churn_rates, 3),
    ],
)
def test_shuffle_counts(spark, odd_dir, plan_of, job, expected):
    plan = plan_of(job(spark, odd_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("SinglePartition|Join|Cartesian|Python", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    assert "struct<customer_id:string,date:date>" in plan_of(
        quality.panel_gaps(spark, odd_dir)
    )
    top_k_plan = plan_of(scoring.top_k_at_risk(spark, odd_dir))
    assert "GreaterThanOrEqual(date,2023-12-01)" in top_k_plan
    assert "TakeOrderedAndProject" in top_k_plan
