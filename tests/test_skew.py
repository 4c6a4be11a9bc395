"""Tests that skew-handling code paths return the same results as plain windows and joins."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch.operators import skew
from ebbwatch.operators.ranking import (
    BLOCK_COL,
    sort_into_blocks,
    with_running_totals,
    with_tile,
)
from ebbwatch.operators.skew import HotKeys, salted_left_join
from ebbwatch.operators.windows import with_sliding_columns
from ebbwatch.plans import features, profiles
from ebbwatch.sources.tables import create_local_df
from ebbwatch.sql_files import load_sql
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with pseudo-random row IDs, a third of which share one hot key."""
    id_col = F.col("id")
    return spark.range(30_000).select(
        F.xxhash64(id_col).alias("row_id"),
        F.when(id_col % 3 == 0, "house")
        .otherwise((id_col % 997).cast("string"))
        .alias("key"),
        (id_col % 11).alias("value"),
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_slice_size_is_capped_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "KEY_BUCKETS", 16)
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 5_000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    for num_rows, num_slices in [(30_000, 2), (300_000, 20)]:
        hot_keys = HotKeys.find(spark.range(num_rows).select(key), "key")
        assert (hot_keys.slice_rows, list(hot_keys.slices.values())) == (
            5_000,
            [num_slices],
        )


def test_detects_only_skewed_key_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert list(hot_keys.slices.values()) == [5]
    assert skewed.filter(hot_keys.is_hot()).select("key").distinct().collect() == [
        ("house",)
    ]


@pytest.mark.parametrize(("before", "after"), [(6, 0), (0, 2), (3, 2)])
@pytest.mark.parametrize("slice_rows", [2, 500])
def test_sliding_columns_match_plain_window(
    skewed, monkeypatch, before, after, slice_rows
):
    monkeypatch.setattr(skew, "HOT_FACTOR", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", slice_rows)

    def build_columns(window):
        return {
            "frame": F.collect_list("row_id").over(window.rowsBetween(-before, after))
        }

    assert_same_rows(
        with_sliding_columns(
            skewed, "key", ["row_id"], build_columns, before=before, after=after
        ),
        skewed.withColumns(build_columns(Window.partitionBy("key").orderBy("row_id"))),
    )


def test_sliding_columns_spread_hot_key_across_partitions(skewed):
    def build_columns(window):
        return {"following": F.lead("value").over(window)}

    result_df = with_sliding_columns(skewed, "key", ["row_id"], build_columns, after=1)
    tagged_df = result_df.withColumn("task", F.spark_partition_id())
    assert (
        largest_task_share(tagged_df.filter("key = 'house' AND following >= 0")) < 0.5
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_matches_plain_join_and_spreads_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 200)
    totals_df = (
        skewed.groupBy("key").agg(F.sum("value").alias("total")).filter("key <> '5'")
    )
    salted_df = salted_left_join(skewed, totals_df, ["key"], spread_by="row_id")
    assert_same_rows(
        salted_df, skewed.join(totals_df, "key", "left").select(*salted_df.columns)
    )
    hot_df = salted_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 'house' AND total > 0"
    )
    assert largest_task_share(hot_df) < 0.5


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        features.lead_labels,
        features.rolling_means,
        features.fill_missing_values,
        features.plan_history_features,
        features.stratified_folds,
        profiles.one_hot_encode_profiles,
    ],
)
def test_jobs_match_reference_sql_on_large_data_code_paths(
    spark, job, odd_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 9)
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, load_sql(job.__name__)))


def test_single_group_is_sorted_into_balanced_blocks(skewed):
    blocks_df = sort_into_blocks(skewed.filter("key = 'house'"), ["key", "row_id"])
    assert largest_task_share(blocks_df.withColumnRenamed(BLOCK_COL, "task")) < 0.3


def test_running_totals_match_plain_window(skewed):
    window = Window.partitionBy("key").orderBy(F.desc("row_id"))
    assert_same_rows(
        with_running_totals(skewed, ["key"], [F.desc("row_id")], ["value"]),
        skewed.withColumn("running_value", F.sum("value").over(window)),
    )


@pytest.mark.exclusive
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    sizes=st.lists(st.integers(1, 400), min_size=1, max_size=4),
    tiles=st.integers(1, 12),
)
def test_tiles_match_ntile(spark, sizes, tiles):
    records = [
        (group, item) for group, size in enumerate(sizes) for item in range(size)
    ]
    df = create_local_df(spark, records, "group int, item int")
    ntile = F.ntile(tiles).over(Window.partitionBy("group").orderBy("item"))
    assert_same_rows(
        with_tile(df, ["group"], ["item"], tiles, "tile"),
        df.withColumn("tile", ntile - 1),
    )
