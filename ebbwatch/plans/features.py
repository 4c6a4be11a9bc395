"""Jobs that build the feature table and its splits, or run a single preprocessing step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.functions.months import calendar_features
from ebbwatch.horizons import SUPPORTED_STEPS, TWO_MONTHS, Horizon
from ebbwatch.models.tuning import assign_folds
from ebbwatch.operators.encode import vocabulary
from ebbwatch.operators.features import (
    get_feature_names,
    build_calendar_month_features,
    drop_other_horizon_labels,
    build_point_in_time_features,
    prepared,
)
from ebbwatch.operators.impute import impute_raw_rows
from ebbwatch.operators.panel import (
    drop_null_keys,
    to_panel,
    nullify_non_finite_amounts,
)
from ebbwatch.operators.plan_history import aggregate_plan_usage, with_plan_history
from ebbwatch.operators.windows import (
    LAG_AMOUNT_COLUMNS,
    MAX_ROLLING_WIDTH,
    customer_history_window,
    label_columns,
    recent_amounts,
    rolling_mean_columns,
    with_sliding_columns,
)
from ebbwatch.schemas import KEY_COLUMNS, sanitize_column_names
from ebbwatch.sources.tables import read_table, write_table
from ebbwatch.sources.workspace import checkpoint, unique_folder_path
from ebbwatch.stores.feature_table import FeatureTable

# Above this many plans, per-plan running totals cost more than sorting the rows by plan.
MAX_COUNTED_PLANS = 6


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly table, deduplicated to the latest row per customer and date."""
    return to_panel(
        sanitize_column_names(read_table(spark, data_dir, "customer_months"))
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profiles: DataFrame | None = None,
) -> FeatureTable:
    """Preprocess the monthly table and write it, with any ``profiles``, under ``features``."""
    output_dir = output_dir or unique_folder_path(spark, "prepared")
    table = FeatureTable(spark, f"{output_dir}/features")
    return table.build(read_panel(spark, data_dir), profiles=profiles)


def read_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel's point-in-time features, scaling the partition count to the table size."""
    raw_months = read_table(spark, data_dir, "customer_months")
    plans = vocabulary(raw_months, "plan_type", MAX_COUNTED_PLANS)
    return build_point_in_time_features(
        read_panel(spark, data_dir), raw_months.count(), plans
    )


def prepare_period_features(
    spark: SparkSession, data_dir: str, period_filter: Column
) -> DataFrame:
    """Compute features over full customer histories and checkpoint only one period's rows."""
    with prepared(read_panel(spark, data_dir)) as (features, _):
        return checkpoint(features.filter(period_filter))


def preprocess_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table and write it as plain Parquet, overwriting ``prepared``.

    It holds the two-month label, imputed values, plan codes, and calendar, spend and plan features.
    """
    output_dir = output_dir or unique_folder_path(spark, "prepared")
    with prepared(read_panel(spark, data_dir)) as (features, codes):
        output_df = write_table(
            drop_other_horizon_labels(features, TWO_MONTHS), f"{output_dir}/prepared"
        )
    codes.save(spark, f"{output_dir}/prepared_codes.json")
    return output_df


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Sequence[int] = SUPPORTED_STEPS,
) -> DataFrame:
    """Write each horizon's training, validation and test sets, and return the split assignments."""
    horizons = [Horizon(step) for step in steps]
    output_dir = output_dir or unique_folder_path(spark, "splits")
    split_assignments = F.inline(
        F.array(*map(_horizon_split_struct, dict.fromkeys(horizons)))
    )
    with prepared(read_panel(spark, data_dir)) as (features, codes):
        splits_df = features.select(
            *KEY_COLUMNS, *get_feature_names(features), split_assignments
        )
        output_df = write_table(
            splits_df, f"{output_dir}/splits", ["horizon", "split_name"]
        )
    codes.save(spark, f"{output_dir}/split_codes.json")
    return output_df.select("horizon", *KEY_COLUMNS, "split_name", "label", "is_usable")


def _horizon_split_struct(horizon: Horizon) -> Column:
    return F.struct(
        F.lit(horizon.steps).alias("horizon"),
        horizon.split_name().alias("split_name"),
        F.col(horizon.label).alias("label"),
        horizon.is_usable().alias("is_usable"),
    )


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Assign the two-month training rows to stratified, unshuffled cross-validation folds."""
    labelled_df = read_panel(spark, data_dir).withColumns(
        label_columns(customer_history_window())
    )
    train_df = TWO_MONTHS.training_rows(labelled_df).withColumnRenamed(
        TWO_MONTHS.label, "label"
    )
    return assign_folds(train_df.select(*KEY_COLUMNS, "label"), "label", folds)


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time feature table, using only data known as of each row's date."""
    return drop_other_horizon_labels(
        read_point_in_time_features(spark, data_dir), TWO_MONTHS
    )


def calendar_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labels and rolling means over calendar months instead of row offsets."""
    return build_calendar_month_features(read_table(spark, data_dir, "customer_months"))


def lead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw row with the churn flag one and two rows ahead, plus the latter's date."""

    def build_label_columns(history: WindowSpec) -> dict[str, Column]:
        label_date = F.lead("date", TWO_MONTHS.steps).over(history)
        return label_columns(history) | {"label_date_2m": label_date}

    df = drop_null_keys(_read_raw_rows(spark, data_dir)).select(
        "row_id", *KEY_COLUMNS, "churn"
    )
    return with_sliding_columns(
        df,
        "customer_id",
        ["date", "row_id"],
        build_label_columns,
        after=max(SUPPORTED_STEPS),
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's calendar features and mean spend over the last three to seven rows."""
    df = drop_null_keys(_read_raw_rows(spark, data_dir))
    lagged_df = with_sliding_columns(
        df.select("row_id", *KEY_COLUMNS, "transaction_amount"),
        "customer_id",
        ["date", "row_id"],
        recent_amounts,
        before=MAX_ROLLING_WIDTH - 1,
    )
    feature_cols = calendar_features() | rolling_mean_columns(LAG_AMOUNT_COLUMNS)
    return lagged_df.withColumns(feature_cols).drop(
        "transaction_amount", *LAG_AMOUNT_COLUMNS
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each raw row's missing amount and plan from the customer's other rows."""
    return impute_raw_rows(_read_raw_rows(spark, data_dir).drop("churn"))


def customer_plan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean spend, distinct dates and a most-frequent-plan flag per customer and plan."""
    return aggregate_plan_usage(_read_raw_rows(spark, data_dir))


def plan_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the plan code and the customer's most frequent plan and months per plan to raw rows."""
    return with_plan_history(
        _read_raw_rows(spark, data_dir).select("row_id", *KEY_COLUMNS, "plan_type")
    )


def _read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite_amounts(read_table(spark, data_dir, "customer_months"))
