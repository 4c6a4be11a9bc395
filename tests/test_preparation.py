"""Tests for imputation, encoding, feature engineering and splits on small, hand-checkable data."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbwatch.horizons import ONE_MONTH, TWO_MONTHS, Horizon
from ebbwatch.models.boosting import ChurnModel, TreeSettings
from ebbwatch.operators.encode import CategoryCodes
from ebbwatch.operators.features import get_feature_names, build_point_in_time_features
from ebbwatch.operators.impute import impute_raw_rows, impute_panel
from ebbwatch.operators.panel import KeyViolationError, require_unique_keys, to_panel
from ebbwatch.operators.quality import run_quality_checks
from ebbwatch.operators.windows import ROLLING_MEAN_WIDTHS, with_rolling_means
from ebbwatch.plans.features import preprocess_panel, read_panel, temporal_split
from ebbwatch.plans.profiles import train_with_profiles, wide_feature_table
from ebbwatch.schemas import (
    MONTHLY_SCHEMA,
    TABLE_SCHEMAS,
    SchemaError,
    sanitize_column_names,
)
from ebbwatch.sources.tables import read_table, create_local_df
from ebbwatch.stores.feature_table import FeatureTable
from tests import odd_tables
from tests.compare import assert_same_rows
from tests.odd_tables import month

PANEL = [
    ("A", month(0), 10.0, "Basic", 0),
    ("A", month(1), None, "Basic", 0),
    ("A", month(2), 30.0, "Basic", 0),
    ("A", month(3), 100.0, "Premium", 1),
    ("A", month(4), 50.0, None, 1),
    ("B", month(0), 40.0, "Standard", 0),
    ("B", month(1), None, "Premium", 0),
    ("B", month(3), 60.0, None, 1),
    ("C", month(0), 70.0, None, 0),
]


@pytest.fixture
def panel(spark):
    return create_local_df(spark, reversed(PANEL), MONTHLY_SCHEMA)


def collect_sorted_by_key(df):
    return df.orderBy("customer_id", "date").toArrow().to_pydict()


def test_builds_feature_table_from_small_panel(spark, panel, tmp_path):
    table = FeatureTable(spark, str(tmp_path)).build(panel)
    actual = collect_sorted_by_key(table.read())
    assert table.codes().ordinal == {
        "plan_type": ["Basic", "Premium", "Standard", "Unknown"]
    }
    assert actual["transaction_amount"] == [10, 20, 30, 100, 50, 40, None, 60, 70]
    assert actual["transaction_3m_avg"] == [10, 15, 20, 50, 60, 40, 40, 50, 70]
    assert actual["plan_type"] == [0, 0, 0, 1, 0, 2, 1, 1, 3]
    assert actual["plan_type_mode"] == [0] * 5 + [1] * 3 + [3]
    assert actual["plan_1_months"] == [1] * 5 + [2] * 3 + [0]
    assert actual["churn_1m"] == [0, 0, 1, 1, None, 0, 1, None, None]
    assert actual["churn_2m"] == [0, 1, 1, None, None, 1, None, None, None]
    assert actual["quarter"] == [1, 1, 1, 2, 2, 1, 1, 2, 1]
    assert len(get_feature_names(table.read())) == 14


def test_rebuild_overwrites_rows_and_category_codes(spark, panel, tmp_path):
    table = (
        FeatureTable(spark, str(tmp_path))
        .build(panel)
        .build(panel.where("customer_id = 'C'"))
    )
    assert collect_sorted_by_key(table.read())["plan_type"] == [0]
    assert table.codes().ordinal == {"plan_type": ["Unknown"]}


def test_keyed_amount_is_null_when_plan_is_missing(panel):
    df = impute_raw_rows(panel.withColumn("row_id", F.xxhash64("customer_id", "date")))
    assert collect_sorted_by_key(df)["keyed_amount"] == [
        10,
        20,
        30,
        100,
        None,
        40,
        None,
        None,
        None,
    ]


def test_raw_row_and_panel_imputation_agree(spark, odd_dir):
    df = read_panel(spark, odd_dir).withColumn(
        "row_id", F.xxhash64("customer_id", "date")
    )
    assert_same_rows(impute_raw_rows(df).drop("keyed_amount"), impute_panel(df))


def test_rolling_means_match_pandas(spark):
    amounts = [None, 3.5, 8.0, None, None, None, -2.0, 0.0, 41.25, 7.0, None, 1e9]
    rows = [
        ("A", month(index), amount, None, 0) for index, amount in enumerate(amounts)
    ]
    actual = collect_sorted_by_key(
        with_rolling_means(create_local_df(spark, rows, MONTHLY_SCHEMA))
    )
    for name, width in ROLLING_MEAN_WIDTHS.items():
        means = pd.Series(amounts).rolling(width, min_periods=1).mean()
        assert actual[name] == pytest.approx(
            [None if math.isnan(mean) else mean for mean in means]
        )


def test_point_in_time_features_ignore_future_rows(spark, odd_dir):
    panel = read_panel(spark, odd_dir)
    before_cutoff = F.col("date") < month(6)
    assert_same_rows(
        build_point_in_time_features(panel.where(before_cutoff)).drop(
            "churn_1m", "churn_2m"
        ),
        build_point_in_time_features(panel)
        .where(before_cutoff)
        .drop("churn_1m", "churn_2m"),
    )


def test_deduplication_keeps_latest_record_including_nulls(spark):
    rows = [
        (2, "A", month(0), math.nan, None, None),
        (1, "A", month(0), 5.0, "Basic", 1),
    ]
    panel = to_panel(create_local_df(spark, rows, TABLE_SCHEMAS["customer_months"]))
    assert panel.collect() == [("A", month(0), None, None, None)]


@pytest.mark.parametrize("key", [("A", month(0)), (None, month(0)), ("A", None)])
def test_rejects_null_and_duplicate_keys(spark, key):
    df = create_local_df(spark, [*PANEL, (*key, 1.0, "Basic", 0)], MONTHLY_SCHEMA)
    with pytest.raises(KeyViolationError):
        require_unique_keys(df)


def test_schema_error_names_missing_and_mistyped_columns(panel):
    with pytest.raises(
        SchemaError, match="row_id is missing; churn is string, expected int"
    ):
        run_quality_checks(panel.withColumn("churn", F.lit("no")))


def test_rejects_extra_column_colliding_with_output_column(panel):
    with pytest.raises(SchemaError, match="Probability"):
        sanitize_column_names(panel.withColumn("Probability", F.lit(0.5)))


def test_rejects_profile_column_colliding_with_monthly_column(spark, odd_dir, tmp_path):
    profiles = read_table(spark, odd_dir, "customer_profiles").withColumnRenamed(
        "seats", "Churn"
    )
    profiles.write.parquet(f"{tmp_path}/customer_profiles.parquet")
    with pytest.raises(SchemaError, match="Churn"):
        wide_feature_table(spark, str(tmp_path))


def test_uses_ordinal_encoding_for_four_categories_and_one_hot_for_five(
    spark, tmp_path
):
    records = [
        ("dcba"[n % 4], ["x", "X", "x ", "", "y"][n % 5], f"note {n}")
        for n in range(40)
    ]
    schema = "four string, five string, many string"
    train_df = create_local_df(spark, records, schema)
    CategoryCodes.fit(train_df, ["four", "five"]).save(spark, f"{tmp_path}/codes.json")

    new_df = create_local_df(
        spark, [("b", "x ", "n"), ("new", "new", "n"), (None, None, None)], schema
    )
    codes = CategoryCodes.load(spark, f"{tmp_path}/codes.json")
    encoded_df = codes.expand(codes.encode(new_df))
    one_hot_cols = ["five_0", "five_1_x", "five_2_x", "five_3_x", "five_4_y"]
    assert encoded_df.columns == ["four", "many", *one_hot_cols]
    assert encoded_df.collect() == [
        (1, "n", 0, 0, 0, 1, 0),
        (-1, "n", 0, 0, 0, 0, 0),
        (-1, None, 0, 0, 0, 0, 0),
    ]


def test_schema_error_names_column_with_oversized_vocabulary(panel):
    with pytest.raises(SchemaError, match="plan_type.*free text"):
        CategoryCodes.fit(panel, ["customer_id", "plan_type"], max_bytes=60)


def test_one_hot_encodes_all_1500_areas(spark, tmp_path):
    profiles = [
        (f"c{n}", None, None, None, f"area {n:04}", 1, "a note") for n in range(1_500)
    ]
    tables = odd_tables.build() | {"customer_profiles": profiles}
    data_dir = odd_tables.write(tmp_path / "data", tables)
    wide = wide_feature_table(spark, data_dir).toArrow().to_pandas()
    assert len(wide.filter(regex="^area_").columns) == 1_500 and "area" not in wide
    assert (wide.area_19_area_0019 == (wide.customer_id == "c19")).all()
    scored = train_with_profiles(
        spark, data_dir, str(tmp_path), TreeSettings(max_depth=1, trees=1)
    )
    assert scored.where("probability BETWEEN 0 AND 1").count() == scored.count() > 0
    assert (
        len(ChurnModel.load(spark, f"{tmp_path}/model_2M").codes.one_hot["area"])
        == 1_500
    )


def test_preprocess_panel_is_idempotent_and_writes_plain_parquet(
    spark, odd_dir, tmp_path
):
    expected = preprocess_panel(spark, odd_dir, str(tmp_path)).toArrow()
    preprocess_panel(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/prepared", recursiveFileLookup=True), expected
    )


def test_wide_table_generates_columns_for_arbitrary_plans_and_categories(
    spark, tmp_path
):
    tables = odd_tables.build(plans=("Core", "core", "Plus", "Pro Max", "Vista"))
    data_dir = odd_tables.write(tmp_path / "data", tables)
    wide = wide_feature_table(spark, data_dir, f"{tmp_path}/out").toPandas()
    profiles = (
        read_table(spark, data_dir, "customer_profiles")
        .toPandas()
        .set_index("customer_id")
    )

    plan_months = wide.filter(regex=r"^plan_\d.*_months$")
    assert len(wide) == read_panel(spark, data_dir).count()
    assert len(plan_months.columns) == 6 and "plan_2_pro_max_months" in plan_months
    assert plan_months.sum(axis=1).equals(
        wide.groupby("customer_id").date.transform("size")
    )
    area = wide.customer_id.map(profiles.area)
    assert (wide.filter(regex="^area_").sum(axis=1) == area.notna()).all()
    assert (
        wide.pay_method_4_cash == (wide.customer_id.map(profiles.pay_method) == "cash")
    ).all()
    assert wide.seats.equals(wide.customer_id.map(profiles.seats))
    assert set(wide.segment) == {-1, 0, 1, 2}


@pytest.mark.parametrize(
    ("horizon", "day", "split"),
    [
        (TWO_MONTHS, dt.date(2023, 9, 30), "train"),
        (TWO_MONTHS, dt.date(2023, 10, 1), "validation"),
        (TWO_MONTHS, dt.date(2023, 10, 31), "validation"),
        (TWO_MONTHS, dt.date(2023, 11, 1), "test"),
        (ONE_MONTH, dt.date(2023, 11, 1), "validation"),
        (ONE_MONTH, dt.date(2031, 1, 1), "test"),
        (Horizon(2, dt.date(2025, 1, 1)), dt.date(2024, 11, 1), "validation"),
        (ONE_MONTH, None, None),
    ],
)
def test_split_boundaries(spark, horizon, day, split):
    df = create_local_df(spark, [(day,)], "date date")
    assert df.select(horizon.split_name()).first() == (split,)


def test_split_cutoffs_can_be_derived_from_data(panel):
    assert Horizon.following(panel, 2).validation_start == month(2)


def test_splits_are_written_to_separate_partitions_without_churn_columns(
    spark, odd_dir, tmp_path
):
    splits_df = temporal_split(spark, odd_dir, str(tmp_path), steps=[1])
    validation_df = spark.read.parquet(
        f"{tmp_path}/splits/horizon=1/split_name=validation"
    )
    assert (
        validation_df.count()
        == splits_df.where("split_name = 'validation'").count()
        > 0
    )
    assert not {"churn", "churn_1m", "churn_2m"} & set(validation_df.columns)


def test_rejects_unknown_horizon_before_writing_output(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="got 3"):
        temporal_split(spark, odd_dir, str(tmp_path), steps=[2, 3])
    assert not list(tmp_path.iterdir())
