"""Tests for point-in-time features built from per-plan running totals when there are few plans."""

import numpy as np

from ebbwatch.operators.features import build_point_in_time_features
from ebbwatch.plans.features import read_panel, read_point_in_time_features
from ebbwatch.schemas import TABLE_SCHEMAS, UNKNOWN_PLAN
from ebbwatch.sources.tables import create_local_df, table_path
from tests.odd_tables import month


def test_low_cardinality_plans_give_same_features_in_two_window_passes(spark, tmp_path):
    rng = np.random.default_rng(0)
    plans = [None, None, "", "Core", "core", "Éco", UNKNOWN_PLAN]
    amounts = [None if rng.random() < 0.4 else rng.uniform(0, 100) for _ in range(900)]
    records = [
        (
            row_id,
            f"c{row_id // 9}",
            month(row_id % 9),
            amount,
            plans[rng.integers(7)],
            row_id % 2,
        )
        for row_id, amount in enumerate(amounts)
    ]
    data_dir = str(tmp_path)
    df = create_local_df(spark, records, TABLE_SCHEMAS["customer_months"])
    df.write.parquet(table_path(data_dir, "customer_months"))

    actual_df = read_point_in_time_features(spark, data_dir)
    expected_df = build_point_in_time_features(read_panel(spark, data_dir))
    assert (
        actual_df._jdf.queryExecution().executedPlan().toString().count("Window [") == 2
    )
    assert actual_df.schema == expected_df.schema
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
