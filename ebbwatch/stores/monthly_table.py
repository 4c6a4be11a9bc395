"""The materialized customer-month panel, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.panel import (
    keep_latest,
    select_null_key_rows,
    deduplicate_raw_rows,
)
from ebbwatch.schemas import KEY_COLUMNS, TABLE_SCHEMAS, SchemaError
from ebbwatch.session import run_parallel_steps
from ebbwatch.stores.append_table import COMMIT_COL
from ebbwatch.stores.keyed_table import (
    REPLACED_ROW_COL,
    TOMBSTONE_COL,
    KeyedTable,
    Scope,
    scope_to_keys,
)


class MonthlyTable:
    """One row per customer and date, with the ``last_update_id`` that wrote it, if any.

    The highest update ID for a key takes precedence, regardless of arrival order or duplicate
    delivery. Deletes are kept as tombstones, so an older, late-arriving update cannot restore a
    row. The schema comes from the first write, so extra columns need not be declared.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rows = KeyedTable(
            spark, f"{folder}/rows", KEY_COLUMNS, version="last_update_id"
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["update_id"])

    def load(self, panel_df: DataFrame) -> None:
        """Initialize the table from a panel snapshot."""
        self.rows.replace(
            panel_df.withColumn("last_update_id", F.lit(None).cast("bigint"))
        )

    def merge(self, updates_df: DataFrame, token: str | None = None) -> int:
        """Apply updates, quarantining those with null keys, and return the commit number.

        Each update replaces the full row, so stored columns it omits become null. Columns missing
        from the table's schema raise ``SchemaError``, since their values would be lost.
        """
        if self.rows.exists():
            known_columns = {
                *self.rows.read().columns,
                *TABLE_SCHEMAS["month_updates"].names,
            }
            if unknown_columns := sorted(set(updates_df.columns) - known_columns):
                raise SchemaError(
                    f"the stored monthly table has no columns {unknown_columns}"
                )
        null_key_df = keep_latest(
            select_null_key_rows(updates_df), ["update_id"], ["arrived_at"]
        )
        latest_df = deduplicate_raw_rows(
            updates_df.drop("changed_at", "arrived_at"), ["update_id"]
        )
        column_renames = {"update_id": "last_update_id", "is_deleted": TOMBSTONE_COL}
        commit, _ = run_parallel_steps(
            updates_df.sparkSession,
            lambda: self.rows.upsert(
                latest_df.withColumnsRenamed(column_renames), token
            ),
            lambda: self.quarantine.upsert(null_key_df, token),
        )
        return commit

    def panel(self, scope: Scope | None = None) -> DataFrame:
        """Read the current panel."""
        return self.rows.read(scope).drop("last_update_id")

    def customers_changed_in(self, commit: int) -> Scope:
        """Return a scope that filters to the customers changed in ``commit``."""
        return self.rows.customers_changed_in(commit)

    def keys_deleted_in(self, commit: int) -> DataFrame:
        """Return all currently deleted keys of the customers with a tombstone in ``commit``."""
        deletion_scope = scope_to_keys(
            self.rows.changes(commit).filter(F.col(TOMBSTONE_COL)).select("customer_id")
        )
        return (
            self.rows.latest(deletion_scope)
            .filter(F.col(TOMBSTONE_COL))
            .select(*KEY_COLUMNS)
        )

    def with_origin(self, commit: int) -> DataFrame:
        """Return the panel as of ``commit``, with ``origin`` 'kept', 'updated' or 'inserted'."""
        origin = (
            F.when(F.col(COMMIT_COL) != commit, "kept")
            .when(F.col(REPLACED_ROW_COL), "updated")
            .otherwise("inserted")
        )
        snapshot_df = self.rows.latest(as_of=commit).filter(~F.col(TOMBSTONE_COL))
        return snapshot_df.select(*self.panel().columns, origin.alias("origin"))
