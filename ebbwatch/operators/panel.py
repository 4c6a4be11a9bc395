"""Build and validate the panel (one row per customer and date) used by all features and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.months import month_index, month_start
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.schemas import KEY_COLUMNS


class KeyViolationError(ValueError):
    """Raised when a panel has a null or duplicate key."""


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest version, which must not be null.

    Uses an aggregate rather than a window, so duplicates are combined map-side and a hot key with
    many versions never overloads a single task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    version = (
        F.struct(*version_cols) if len(version_cols) > 1 else F.col(version_cols[0])
    )
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def nullify_non_finite_amounts(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    return df.withColumn(
        "transaction_amount", finite_or_null(F.col("transaction_amount"))
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id`` or ``date``."""
    return df.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())


def select_null_key_rows(df: DataFrame) -> DataFrame:
    """Return rows with a null ``customer_id`` or ``date``."""
    return df.filter(F.col("customer_id").isNull() | F.col("date").isNull())


def deduplicate_raw_rows(
    df: DataFrame, version_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest record for each customer and date, retaining the version columns."""
    return nullify_non_finite_amounts(
        keep_latest(drop_null_keys(df), KEY_COLUMNS, version_cols)
    )


def to_panel(df: DataFrame, version_cols: Sequence[str] = ("row_id",)) -> DataFrame:
    """Build a panel from raw records by removing duplicates and superseded versions."""
    return deduplicate_raw_rows(df, version_cols).drop(*version_cols)


def require_unique_keys(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise ``KeyViolationError`` on a null or duplicate (customer, date) key."""
    is_invalid = (
        F.col("customer_id").isNull() | F.col("date").isNull() | (F.col("count") > 1)
    )
    violation = df.groupBy(*KEY_COLUMNS).count().filter(is_invalid).first()
    if violation is not None:
        raise KeyViolationError(
            f"customer_id and date must be filled and unique, but {violation['count']} row(s) have "
            f"({violation.customer_id!r}, {violation.date})"
        )
    return df


def roll_up_transactions(
    df: DataFrame, customer_col: str, time_col: str, amount_col: str
) -> DataFrame:
    """Aggregate transactions to one row per customer and month, from first to last active month.

    Inactive months get a zero amount, and ``idle_months`` counts months since the last active one.
    """
    active_months_df = (
        df.filter(F.col(customer_col).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(
            F.col(customer_col).alias("customer"),
            month_start(F.to_date(time_col)).alias("month"),
        )
        .agg(
            F.sum(finite_or_null(F.col(amount_col))).alias("amount"),
            F.count("*").alias("orders"),
        )
    )
    next_active_month = F.lead("month").over(
        Window.partitionBy("customer").orderBy("month")
    )
    gap_months = F.coalesce(
        month_index(next_active_month) - month_index("month") - 1, F.lit(0)
    )
    is_active = F.col("idle_months") == 0
    return (
        active_months_df.withColumn("pause", gap_months)
        .withColumn("idle_months", F.explode(F.sequence(F.lit(0), "pause")))
        .select(
            F.col("customer").cast("string").alias("customer_id"),
            F.add_months("month", "idle_months").alias("date"),
            F.when(is_active, F.col("amount"))
            .otherwise(0.0)
            .alias("transaction_amount"),
            F.when(is_active, F.col("orders")).otherwise(0).alias("order_count"),
            "idle_months",
        )
    )
