"""Streaming jobs that consume the change feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.horizons import TWO_MONTHS
from ebbwatch.models.stored_trees import StoredTrees
from ebbwatch.operators.encode import CategoryCodes, fit_plan_ordinal_codes
from ebbwatch.operators.features import engineer_features
from ebbwatch.operators.impute import impute_panel
from ebbwatch.operators.panel import drop_null_keys, nullify_non_finite_amounts
from ebbwatch.operators.scores import predicted_class
from ebbwatch.plans.features import read_panel
from ebbwatch.schemas import MONTHLY_SCHEMA
from ebbwatch.sources import files
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.workspace import unique_folder_path
from ebbwatch.stores.append_table import AppendTable
from ebbwatch.stores.keyed_table import TOMBSTONE_COL, KeyedTable, scope_to_keys
from ebbwatch.stores.monthly_table import MonthlyTable
from ebbwatch.stores.tally import CounterTable
from ebbwatch.streaming.histories import select_history_snapshot, to_history_stream
from ebbwatch.streaming.job import HistoryJob, StreamJob, create_stream_reader
from ebbwatch.streaming.replay import replay_table

LATENESS_THRESHOLD = dt.timedelta(hours=1)

_MIN_UPDATE_ID = -(2**63)


class UpdateMerger(StreamJob):
    """Merges updates into the monthly table, at a cost proportional to the batch size."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.monthly = MonthlyTable(spark, f"{folder}/monthly")

    def seed(self, panel_df: DataFrame) -> None:
        """Load ``panel_df`` as the initial snapshot, unless the table already exists."""
        if not self.monthly.rows.exists():
            self.monthly.load(panel_df)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Merge the batch into the monthly table."""
        self.monthly.merge(batch_df, token)

    def result(self) -> DataFrame:
        """Return the monthly table, including the last update applied to each row."""
        return self.monthly.rows.read()


class CustomerScorer(HistoryJob):
    """Rescores the latest row of each updated customer using a stored model."""

    def __init__(self, spark: SparkSession, folder: str, trees: StoredTrees) -> None:
        super().__init__(spark, folder)
        self.trees = trees
        self.risks = KeyedTable(
            spark,
            f"{folder}/risks",
            ["customer_id"],
            "customer_id string, last_date date, probability double, prediction int",
        )
        self._seed = AppendTable(spark, f"{folder}/seed", MONTHLY_SCHEMA.toDDL())
        self._codes_path = f"{folder}/codes.json"

    def seed(self, panel_df: DataFrame) -> None:
        """Store ``panel_df`` as the seed and fit the plan codes on it, unless already seeded."""
        if not files.exists(self.spark, self._codes_path):
            self._seed.replace(panel_df)
            fit_plan_ordinal_codes(impute_panel(self._seed.read())).save(
                self.spark, self._codes_path
            )

    def histories(self, stream_df: DataFrame) -> DataFrame:
        """Union the seed and the updates into a history stream; updates override seed rows."""
        updates_df = drop_null_keys(stream_df).select(
            *MONTHLY_SCHEMA.names, "update_id", "is_deleted"
        )
        if not files.exists(self.spark, self._codes_path):
            raise FileNotFoundError(f"the job in {self.folder} has not been seeded")
        seed_path = f"{self._seed.folder}/{self._seed.segments()[0].name}"
        seed_df = (
            create_stream_reader(self.spark).schema(MONTHLY_SCHEMA).parquet(seed_path)
        )
        combined_df = nullify_non_finite_amounts(
            updates_df.unionByName(seed_df, allowMissingColumns=True)
        )
        version = F.coalesce("update_id", F.lit(_MIN_UPDATE_ID))
        return to_history_stream(
            combined_df, F.unix_date("date"), version, groups=self.groups()
        )

    def has_applied(self, token: str) -> bool:
        """Return whether the batch is already committed to the risks table."""
        return self.risks.log.has(token)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Rescore the batch's updated customers and delete those with no remaining rows.

        Each fully deleted customer keeps one deleted row as a placeholder, so that rescoring and
        deletion share a single pass.
        """
        customer_window = Window.partitionBy("customer_id")
        date = F.col("date")
        is_live_row = ~F.col("is_deleted").eqNullSafe(True)
        is_customer_deleted = F.col("last_date").isNull()
        summary_cols = {
            "updates": F.count("update_id").over(customer_window),
            "last_date": F.max(F.when(is_live_row, date)).over(customer_window),
            "last_entry": F.max(date).over(customer_window),
        }
        panel_df = (
            select_history_snapshot(batch_df)
            .withColumns(summary_cols)
            .filter(F.col("updates") > 0)
            .filter(is_live_row | (is_customer_deleted & (date == F.col("last_entry"))))
            .select(*MONTHLY_SCHEMA.names, "last_date")
        )
        plan_codes = CategoryCodes.load(self.spark, self._codes_path)
        features_df = engineer_features(impute_panel(panel_df), plan_codes)
        probability = F.when(
            ~is_customer_deleted, self.trees.probability(features_df.drop("last_date"))
        )
        rescored_df = (
            features_df.filter(is_customer_deleted | (date == F.col("last_date")))
            .select("customer_id", "last_date", probability.alias("probability"))
            .withColumns(
                {"prediction": predicted_class(), TOMBSTONE_COL: is_customer_deleted}
            )
        )
        self.risks.upsert(rescored_df, token)

    def result(self) -> DataFrame:
        """Return the current risk of each updated customer that still has rows."""
        return self.risks.read()


class FeedHealth(StreamJob):
    """Tracks volume, duplicates, deletions, missing values and late updates per change date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._flags = {
            "updates": F.lit(True),
            "deletions": F.col("is_deleted"),
            "missing_keys": F.col("customer_id").isNull() | F.col("date").isNull(),
            "missing_amounts": ~F.col("is_deleted")
            & finite_or_null(F.col("transaction_amount")).isNull(),
            "late_updates": F.col("arrived_at") - F.col("changed_at")
            > LATENESS_THRESHOLD,
        }
        count_cols = ["deliveries", *self._flags]
        column_defs = [
            "change_day date",
            "update_id bigint",
            *(f"{name} bigint" for name in count_cols),
        ]
        self.seen = AppendTable(spark, f"{folder}/seen", ", ".join(column_defs))
        self.days = CounterTable(spark, f"{folder}/days", "change_day date", count_cols)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Count all deliveries, but count flags only for updates not seen in an earlier batch.

        Duplicates share a change date, so the duplicate lookup is limited to the batch's dates.
        """
        dated_df = batch_df.withColumn("change_day", F.col("changed_at").cast("date"))
        updates_df = dated_df.groupBy("update_id", "change_day").agg(
            F.count("*").alias("deliveries"),
            *(
                F.max(flag.cast("int")).alias(name)
                for name, flag in self._flags.items()
            ),
        )
        seen_df = (
            self.seen.read()
            .transform(scope_to_keys(dated_df.select("change_day").distinct()))
            .filter(F.col("updates") == 1)
            .select("update_id", "change_day", F.lit(True).alias("is_known"))
        )
        increments_df = updates_df.join(
            seen_df, ["update_id", "change_day"], "left"
        ).withColumns(
            {
                name: F.when(F.col("is_known"), 0).otherwise(F.col(name))
                for name in self._flags
            }
        )
        self.days.add(self.seen.changes(self.seen.append(increments_df, token)), token)

    def result(self) -> DataFrame:
        """Return the health metrics, one row per change date."""
        return self.days.read()


def stream_merge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored panel and return the resulting table."""
    job = UpdateMerger(spark, output_dir or unique_folder_path(spark, "merge-stream"))
    job.seed(read_panel(spark, data_dir))
    return job.catch_up(replay_table(spark, data_dir, "month_updates", job.folder))


def stream_score_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and return the two-month churn risk of each updated customer."""
    trees = StoredTrees.load(
        read_table(spark, data_dir, "tree_nodes"), TWO_MONTHS.steps
    )
    job = CustomerScorer(
        spark, output_dir or unique_folder_path(spark, "risk-stream"), trees
    )
    job.size_for(
        *(
            read_table(spark, data_dir, name)
            for name in ("customer_months", "month_updates")
        )
    )
    job.seed(read_panel(spark, data_dir))
    return job.catch_up(replay_table(spark, data_dir, "month_updates", job.folder))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and return its daily health metrics."""
    job = FeedHealth(spark, output_dir or unique_folder_path(spark, "health-stream"))
    return job.catch_up(replay_table(spark, data_dir, "month_updates", job.folder))
