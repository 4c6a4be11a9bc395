"""Tests for partition sizing in chained window operations."""

from ebbwatch.operators import windows
from ebbwatch.plans.features import leak_free_features
from ebbwatch.sources.tables import read_table
from ebbwatch.sql_files import load_sql
from tests.compare import assert_same_rows, run_sql


def test_partitions_scale_with_row_count_without_changing_features(
    spark, odd_dir, monkeypatch
):
    row_count = read_table(spark, odd_dir, "customer_months").count()
    monkeypatch.setattr(windows, "ROWS_PER_WINDOW_TASK", row_count // 20)
    features_df = leak_free_features(spark, odd_dir)
    assert features_df.rdd.getNumPartitions() >= 20
    assert_same_rows(features_df, run_sql(odd_dir, load_sql("leak_free_features")))
