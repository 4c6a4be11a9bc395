"""Streaming jobs that consume the raw monthly rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.horizons import TWO_MONTHS, Horizon
from ebbwatch.operators.panel import drop_null_keys, nullify_non_finite_amounts
from ebbwatch.operators.windows import (
    ROLLING_MEAN_WIDTHS,
    MAX_ROLLING_WIDTH,
    customer_history_window,
    with_rolling_means,
)
from ebbwatch.schemas import KEY_COLUMNS, MONTHLY_SCHEMA, TABLE_SCHEMAS
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.workspace import unique_folder_path
from ebbwatch.stores.keyed_table import TOMBSTONE_COL, KeyedTable
from ebbwatch.streaming.histories import select_history_snapshot, to_history_stream
from ebbwatch.streaming.job import HistoryJob
from ebbwatch.streaming.replay import replay_table


class RollingMeans(HistoryJob):
    """Maintains each customer's latest row and rolling spend means.

    Rows can be updated but never deleted, so a date that falls out of a customer's latest seven
    cannot affect the result again. Only those seven rows are kept in state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        means_ddl = ", ".join(f"{name} double" for name in ROLLING_MEAN_WIDTHS)
        self.customers = KeyedTable(
            spark,
            f"{folder}/customers",
            ["customer_id"],
            f"customer_id string, last_date date, transaction_amount double, plan_type string, "
            f"{means_ddl}",
        )

    def histories(self, stream_df: DataFrame) -> DataFrame:
        """Return a history stream of each customer's most recent rows."""
        return _stream_monthly_histories(
            stream_df, self.groups(), keep=MAX_ROLLING_WIDTH
        )

    def has_applied(self, token: str) -> bool:
        """Return whether the batch is already committed to the customers table."""
        return self.customers.log.has(token)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Upsert the latest row and rolling means of each customer in the batch."""
        latest_df = (
            select_history_snapshot(batch_df)
            .withColumn("next_date", F.lead("date").over(customer_history_window()))
            .transform(with_rolling_means)
            .filter(F.col("next_date").isNull())
        )
        self.customers.upsert(latest_df.withColumnRenamed("date", "last_date"), token)

    def result(self) -> DataFrame:
        """Return one row per customer."""
        return self.customers.read()


class MatureLabels(HistoryJob):
    """Emits a training example once its label arrives, and updates or deletes it on later changes."""

    def __init__(
        self, spark: SparkSession, folder: str, horizon: Horizon = TWO_MONTHS
    ) -> None:
        super().__init__(spark, folder)
        self.horizon = horizon
        self.examples = KeyedTable(
            spark,
            f"{folder}/examples",
            KEY_COLUMNS,
            f"{MONTHLY_SCHEMA.toDDL()}, label_date date, {horizon.label} int",
        )

    def histories(self, stream_df: DataFrame) -> DataFrame:
        """Return a history stream of all rows of each customer."""
        return _stream_monthly_histories(stream_df, self.groups())

    def has_applied(self, token: str) -> bool:
        """Return whether the batch is already committed to the examples table."""
        return self.examples.log.has(token)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Upsert only the examples with a new or changed row from their date to their label date."""
        history_window = customer_history_window()
        steps = self.horizon.steps
        labelled_df = batch_df.filter("is_current").withColumns(
            {
                "label_date": F.lead("date", steps).over(history_window),
                self.horizon.label: F.lead("churn", steps).over(history_window),
                "is_unchanged": F.every("was_current").over(
                    history_window.rowsBetween(0, steps)
                ),
            }
        )
        affected_df = labelled_df.filter(
            ~F.col("is_unchanged") & F.col("label_date").isNotNull()
        )
        is_unlabelled = ~self.horizon.is_labelled().eqNullSafe(True)
        self.examples.upsert(
            affected_df.withColumn(TOMBSTONE_COL, is_unlabelled), token
        )

    def result(self) -> DataFrame:
        """Return the examples that have a known, binary label."""
        return self.examples.read()


def _stream_monthly_histories(
    stream_df: DataFrame, num_groups: int, keep: int | None = None
) -> DataFrame:
    cleaned_df = nullify_non_finite_amounts(drop_null_keys(stream_df)).select(
        *TABLE_SCHEMAS["customer_months"].names
    )
    return to_history_stream(
        cleaned_df, F.unix_date("date"), F.col("row_id"), keep, num_groups
    )


def stream_rolling_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the monthly rows and return each customer's latest rolling means."""
    job = RollingMeans(spark, output_dir or unique_folder_path(spark, "rolling-stream"))
    job.size_for(read_table(spark, data_dir, "customer_months"))
    return job.catch_up(replay_table(spark, data_dir, "customer_months", job.folder))


def stream_mature_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the monthly rows and return the labelled training examples."""
    job = MatureLabels(spark, output_dir or unique_folder_path(spark, "label-stream"))
    job.size_for(read_table(spark, data_dir, "customer_months"))
    return job.catch_up(replay_table(spark, data_dir, "customer_months", job.folder))
