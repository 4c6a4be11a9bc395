"""The materialized feature table, which model jobs read instead of recomputing features."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.encode import CategoryCodes
from ebbwatch.operators.features import engineer_features, prepared
from ebbwatch.operators.impute import impute_panel
from ebbwatch.schemas import KEY_COLUMNS, text_columns
from ebbwatch.stores.append_table import HIGH_COMPRESSION_LEVEL
from ebbwatch.stores.keyed_table import TOMBSTONE_COL, KeyedTable
from ebbwatch.stores.monthly_table import MonthlyTable


class FeatureTable:
    """Features and labels for all horizons, keyed by customer and date, plus the plan encodings.

    Extra panel columns are passed through unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compression_level: int = HIGH_COMPRESSION_LEVEL,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rows = KeyedTable(
            spark,
            f"{folder}/rows",
            KEY_COLUMNS,
            wide=True,
            compression_level=compression_level,
        )
        self._codes_path = f"{folder}/codes.json"

    def build(
        self,
        panel_df: DataFrame,
        named_plans: bool = False,
        profiles: DataFrame | None = None,
    ) -> "FeatureTable":
        """Fit the plan encodings on ``panel_df`` and overwrite the table with its features.

        ``profiles`` is joined while the features are still partitioned by customer, to avoid
        shuffling them again. Its columns are a training snapshot: ``refresh`` does not rejoin them.
        """
        with prepared(panel_df, named_plans) as (features_df, codes):
            if profiles is not None:
                features_df = features_df.join(profiles, "customer_id", "left")
            self.rows.replace(features_df)
        codes.save(self.spark, self._codes_path)
        return self

    def refresh(self, monthly_table: MonthlyTable, commit: int) -> None:
        """Recompute features for the customers changed in ``commit``, using the saved encodings.

        One change can affect the labels, imputed values, means and counts on any of a customer's
        rows, so all of them are replaced. Other customers are neither recomputed nor rewritten.
        """
        changed_scope = monthly_table.customers_changed_in(commit)
        features_df = engineer_features(
            impute_panel(monthly_table.panel(changed_scope)), self.codes()
        )
        tombstones_df = monthly_table.keys_deleted_in(commit).withColumn(
            TOMBSTONE_COL, F.lit(True)
        )
        upserts_df = features_df.withColumn(TOMBSTONE_COL, F.lit(False))
        self.rows.upsert(
            upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Read the current feature rows."""
        return self.rows.read()

    def codes(self) -> CategoryCodes:
        """Load the plan encodings fitted when the table was built."""
        return CategoryCodes.load(self.spark, self._codes_path)

    def codes_for_training(
        self, non_feature_columns: Collection[str] = ()
    ) -> CategoryCodes:
        """Return the saved plan encodings plus newly fitted ones for all other string features."""
        plan_codes = self.codes()
        features_df = self.read()
        categorical_columns = text_columns(
            features_df,
            exclude=[*KEY_COLUMNS, *plan_codes.one_hot, *non_feature_columns],
        )
        return plan_codes | CategoryCodes.fit(features_df, categorical_columns)
