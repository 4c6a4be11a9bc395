"""Streaming jobs that consume the score log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.horizons import SUPPORTED_STEPS
from ebbwatch.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    with_precision_recall,
)
from ebbwatch.operators.panel import drop_null_keys
from ebbwatch.operators.scores import predicted_class, filter_valid_scores
from ebbwatch.schemas import KEY_COLUMNS, TABLE_SCHEMAS
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.workspace import unique_folder_path
from ebbwatch.stores.keyed_table import KeyedTable
from ebbwatch.stores.tally import CounterTable
from ebbwatch.streaming.histories import select_history_snapshot, to_history_stream
from ebbwatch.streaming.job import HistoryJob
from ebbwatch.streaming.replay import replay_table


class CustomerVerdicts(HistoryJob):
    """Maintains each customer's final prediction, which is positive if any month is flagged.

    A revised score can lower the risk or clear the flag.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.verdicts = KeyedTable(
            spark,
            f"{folder}/verdicts",
            ["customer_id", "horizon"],
            "horizon int, customer_id string, scored_dates bigint, flagged_dates bigint, "
            "first_flagged date, risk double, final_prediction int",
        )

    def histories(self, stream_df: DataFrame) -> DataFrame:
        """Return a history stream of the latest valid score per customer, date and horizon."""
        scores_df = filter_valid_scores(stream_df).select(
            *TABLE_SCHEMAS["score_log"].names
        )
        return to_history_stream(
            scores_df,
            _encode_date_and_horizon(),
            F.col("score_id"),
            groups=self.groups(),
        )

    def has_applied(self, token: str) -> bool:
        """Return whether the batch is already committed to the verdicts table."""
        return self.verdicts.log.has(token)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Recompute and upsert the final predictions of the batch's customers."""
        is_flagged = predicted_class() == 1
        predictions_df = (
            select_history_snapshot(batch_df)
            .groupBy(*self.verdicts.keys)
            .agg(
                F.count("*").alias("scored_dates"),
                F.count_if(is_flagged).alias("flagged_dates"),
                F.min(F.when(is_flagged, F.col("date"))).alias("first_flagged"),
                F.max("probability").alias("risk"),
                F.max(predicted_class()).alias("final_prediction"),
            )
        )
        self.verdicts.upsert(predictions_df, token)

    def result(self) -> DataFrame:
        """Return one row per horizon and scored customer."""
        return self.verdicts.read()


class LiveMetrics(HistoryJob):
    """Matches scores with outcomes from the change feed, regardless of arrival order.

    Both are modelled as churn events for a customer and date, where an outcome has horizon zero.
    Any event can be revised, so each batch retracts its customers' previous contribution to the
    confusion counts and adds their current one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = CounterTable(
            spark, f"{folder}/counts", "horizon int, date date", list(CONFUSION_CELLS)
        )

    @staticmethod
    def combine(score_log_df: DataFrame, month_updates_df: DataFrame) -> DataFrame:
        """Union the score log and the change feed into the event stream that this job reads."""
        scores_df = filter_valid_scores(score_log_df).select(
            *KEY_COLUMNS,
            "horizon",
            F.col("score_id").alias("version"),
            predicted_class().alias("churn"),
        )
        outcomes_df = drop_null_keys(month_updates_df).select(
            *KEY_COLUMNS,
            F.lit(0).alias("horizon"),
            F.col("update_id").alias("version"),
            F.when(~F.col("is_deleted"), F.col("churn")).alias("churn"),
        )
        return scores_df.unionByName(outcomes_df)

    def histories(self, stream_df: DataFrame) -> DataFrame:
        """Return a history stream of the latest event per customer, date and horizon."""
        return to_history_stream(
            stream_df,
            _encode_date_and_horizon(),
            F.col("version"),
            groups=self.groups(),
        )

    def has_applied(self, token: str) -> bool:
        """Return whether the batch is already committed to the counts table."""
        return self.counts.has(token)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Add the batch's deltas to the confusion counts."""
        self.counts.add(_confusion_count_deltas(batch_df), token)

    def result(self) -> DataFrame:
        """Return confusion counts, precision and recall per horizon and score date."""
        return with_precision_recall(self.counts.read())


def _encode_date_and_horizon() -> Column:
    return F.unix_date("date").cast("long") * (max(SUPPORTED_STEPS) + 1) + F.col(
        "horizon"
    )


def _confusion_count_deltas(events_df: DataFrame) -> DataFrame:
    """Return the confusion counts of scores against outcomes, after the batch minus before it."""
    is_outcome = F.col("horizon") == 0
    outcome_window = Window.partitionBy("customer_id", "outcome_date")

    def build_weighted_label(in_snapshot: Column, weight: int) -> Column:
        label = F.max(F.when(is_outcome & in_snapshot, F.col("churn"))).over(
            outcome_window
        )
        return F.struct(
            F.when(in_snapshot, label).alias("label"), F.lit(weight).alias("weight")
        )

    weighted_labels = F.array(
        build_weighted_label(F.col("was_current"), -1),
        build_weighted_label(F.col("is_current"), 1),
    )
    return (
        events_df.withColumn("outcome_date", F.add_months("date", "horizon"))
        .withColumn("judgements", weighted_labels)
        .filter(~is_outcome)
        .select(
            "horizon",
            "date",
            F.col("churn").alias("prediction"),
            F.inline("judgements"),
        )
        .groupBy("horizon", "date")
        .agg(*confusion_counts(F.col("weight")))
    )


def stream_customer_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the score log and return each customer's final prediction."""
    job = CustomerVerdicts(
        spark, output_dir or unique_folder_path(spark, "verdict-stream")
    )
    job.size_for(read_table(spark, data_dir, "score_log"))
    return job.catch_up(replay_table(spark, data_dir, "score_log", job.folder))


def stream_precision_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the score log and the change feed, and return the live metrics."""
    job = LiveMetrics(spark, output_dir or unique_folder_path(spark, "metrics-stream"))
    job.size_for(
        *(read_table(spark, data_dir, name) for name in ("score_log", "month_updates"))
    )
    score_log_df = replay_table(spark, data_dir, "score_log", job.folder)
    month_updates_df = replay_table(spark, data_dir, "month_updates", job.folder)
    return job.catch_up(LiveMetrics.combine(score_log_df, month_updates_df))
