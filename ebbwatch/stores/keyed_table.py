"""Merge-on-read upserts and deletes on plain Parquet, without rewriting the table.

Changed rows are appended, and readers deduplicate to the latest row for each key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.stores.append_table import COMMIT_COL, HIGH_COMPRESSION_LEVEL, AppendTable

TOMBSTONE_COL = "_tombstone"
REPLACED_ROW_COL = "_replaced_a_row"
MAX_PUSHDOWN_KEYS = 200
# Outdated rows are broadcast as a bitmap, one bit per row. Larger tables use a full shuffle.
MAX_MARKED_ROWS = 1_000_000_000

type Scope = Callable[[DataFrame], DataFrame]


def scope_to_keys(keys: DataFrame) -> Scope:
    """Build a scope that filters a read to the values in the single column of ``keys``.

    Small key sets use an ``isin`` filter for Parquet predicate pushdown; larger ones a semi-join.
    """
    (key_column,) = keys.columns
    key_values = [value for (value,) in keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return lambda df: df.join(keys.distinct(), key_column, "left_semi").select(
            *df.columns
        )
    key_filter = F.col(key_column).isin(set(key_values))
    return lambda df: df.filter(key_filter)


class KeyedTable:
    """A table stored in ``folder`` with primary key ``keys``; ``log`` is its change log.

    The row with the highest ``version`` takes precedence regardless of commit order, so changes may
    arrive out of order. Without a version column, the latest commit takes precedence. Declaring a
    ``schema`` allows reading an empty table. For a ``wide`` table, full reads and compactions
    shuffle only the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str | None = None,
        version: str | None = None,
        wide: bool = False,
        compression_level: int = HIGH_COMPRESSION_LEVEL,
    ) -> None:
        self.keys = list(keys)
        self._wide = wide
        self._precedence = [version, COMMIT_COL] if version else [COMMIT_COL]
        log_schema = f"{schema}, {TOMBSTONE_COL} boolean" if schema else None
        self.log = AppendTable(
            spark, folder, log_schema, self._condense, compression_level
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.log.segments())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write is committed."""
        self.log.replace(self._as_stored(df))

    def upsert(self, df: DataFrame, token: str | None = None) -> int:
        """Upsert ``df`` at most once per ``token`` and return the commit number.

        Keys must be unique within ``df``. Rows where ``TOMBSTONE_COL`` is true delete their key.
        """
        return self.log.append(self._as_stored(df), token)

    def changes(self, commit: int) -> DataFrame:
        """Read the rows written by ``commit``, including tombstones."""
        return self.log.changes(commit)

    def customers_changed_in(self, commit: int) -> Scope:
        """Return a scope that filters to the customers changed in ``commit``."""
        return scope_to_keys(self.changes(commit).select("customer_id"))

    def latest(self, scope: Scope | None = None, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key, including tombstones.

        The result includes ``TOMBSTONE_COL``, ``COMMIT_COL`` and ``REPLACED_ROW_COL``.
        """
        segments = self.log.segments(as_of)
        df = self.log.scan(segments)
        if scope is not None:
            df = scope(df)
        if len(segments) <= 1:
            return df.withColumn(REPLACED_ROW_COL, F.lit(False))
        if "customer_id" in self.keys:
            # Partition by customer so downstream per-customer operations can reuse this shuffle.
            df = df.repartition("customer_id")
        return self._resolve(df)

    def read(self, scope: Scope | None = None, as_of: int | None = None) -> DataFrame:
        """Read the table, optionally filtered by a key ``scope`` or as of an earlier commit."""
        segments = self.log.segments(as_of)
        if (
            scope is None
            and len(segments) > 1
            and self._stays_in_place(self.log.scan(segments))
        ):
            latest_df = self._without_outdated(self.log.scan(segments))
        else:
            latest_df = self.latest(scope, as_of)
        return latest_df.filter(~F.col(TOMBSTONE_COL)).drop(
            TOMBSTONE_COL, COMMIT_COL, REPLACED_ROW_COL
        )

    def compact(self) -> None:
        """Compact the log to the latest row for each key, so reads need no deduplication."""
        self.log.compact()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Add the tombstone flag if missing and sort by key, so key lookups can skip most pages."""
        if TOMBSTONE_COL not in df.columns:
            df = df.withColumn(TOMBSTONE_COL, F.lit(False))
        return df.sortWithinPartitions(*self.keys)

    def _condense(self, df: DataFrame) -> DataFrame:
        if self._stays_in_place(df):
            return self._without_outdated(df)
        return self._resolve(df).drop(REPLACED_ROW_COL)

    def _stays_in_place(self, log_df: DataFrame) -> bool:
        return self._wide and log_df.count() <= MAX_MARKED_ROWS

    def _without_outdated(self, log_df: DataFrame) -> DataFrame:
        """Deduplicate by ranking only the keys, then dropping outdated rows by file position."""
        row_index = F.col("_row")
        page_keys = ["_file", "_page"]
        position_columns = {
            "_file": F.xxhash64("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
        bitmap_index_columns = {
            "_page": F.shiftright(row_index, 12),
            "_word": (F.shiftright(row_index, 6) % 64).cast("int"),
            "_bit": (row_index % 64).cast("int"),
        }
        indexed_df = log_df.withColumns(position_columns)
        latest_first_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self._precedence)
        )
        bitmap_words = F.transform(
            F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("_words")[i]
        )
        outdated_bitmaps_df = (
            indexed_df.select(*self.keys, *self._precedence, *position_columns)
            .repartition(self.keys[0])
            .withColumn("_rank", F.row_number().over(latest_first_window))
            .filter(F.col("_rank") > 1)
            .withColumns(bitmap_index_columns)
            .groupBy(*page_keys, "_word")
            .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
            .groupBy(*page_keys)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                    "_words"
                )
            )
            .select(*page_keys, bitmap_words.alias("_outdated"))
        )
        is_outdated = F.getbit(F.get("_outdated", "_word"), "_bit").eqNullSafe(1)
        joined_df = indexed_df.withColumns(bitmap_index_columns).join(
            F.broadcast(outdated_bitmaps_df), page_keys, "left"
        )
        return joined_df.filter(~is_outdated).select(*log_df.columns)

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row for each key. A segment holds at most one row per key."""
        latest_first_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self._precedence)
        )
        ranked_df = df.withColumns(
            {
                "_rank": F.row_number().over(latest_first_window),
                REPLACED_ROW_COL: ~F.lead(TOMBSTONE_COL, default=True).over(
                    latest_first_window
                ),
            }
        )
        return ranked_df.filter(F.col("_rank") == 1).drop("_rank")
