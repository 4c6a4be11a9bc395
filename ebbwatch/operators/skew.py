"""Data skew handling for hot keys that hold a large share of the rows, such as a house account."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.schemas import text_columns

KEY_BUCKETS = 16_384
HOT_FACTOR = 4
MIN_HOT_ROWS = 2_000
MAX_SLICE_ROWS = 2_000_000
BROADCAST_BYTES = 32 * 1024 * 1024

_SALT_COL = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of a key column that have too many rows for one task.

    ``slices`` maps each hot key's hash to the number of slices, of at most ``slice_rows`` rows,
    to split it into. ``slice_rows`` is capped at ``MAX_SLICE_ROWS`` regardless of table size.
    """

    key: str
    slice_rows: int
    slices: dict[int, int]

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by counting rows per hash bucket, then per key in oversized buckets."""
        bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
        bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
        large_bucket = F.when(
            F.col("count") > MIN_HOT_ROWS, F.struct("bucket", "count")
        )
        total_rows, candidates = bucket_counts.agg(
            F.sum("count"), F.collect_list(large_bucket)
        ).first()
        skew_threshold = HOT_FACTOR * (total_rows or 0) // KEY_BUCKETS
        slice_rows = max(MIN_HOT_ROWS, min(MAX_SLICE_ROWS, skew_threshold))
        if not (
            hot_buckets := [
                bucket_id for bucket_id, size in candidates if size > slice_rows
            ]
        ):
            return cls(key, slice_rows, {})
        key_counts = (
            rows.filter(bucket.isin(hot_buckets)).groupBy(F.xxhash64(key)).count()
        )
        hot_key_counts = key_counts.filter(F.col("count") > slice_rows).collect()
        return cls(
            key,
            slice_rows,
            {
                key_hash: math.ceil(size / slice_rows)
                for key_hash, size in hot_key_counts
            },
        )

    def is_hot(self) -> Column:
        """Return whether the row's key is a hot key."""
        return F.xxhash64(self.key).isin(list(self.slices))

    def slice_count(self) -> Column:
        """Return the number of slices for the row's key, or 1 if it is not a hot key."""
        if not self.slices:
            return F.lit(1)
        slices_by_hash = F.map_from_arrays(
            F.lit(list(self.slices)), F.lit(list(self.slices.values()))
        )
        return F.when(self.is_hot(), slices_by_hash[F.xxhash64(self.key)]).otherwise(1)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, salting hot values of the first join key to spread them across tasks.

    ``lookup`` must be unique on ``join_keys``. Rows of a hot key are salted with a hash of
    ``spread_by``, and its lookup rows are replicated once per salt value. The join is null-safe.
    """
    num_salts = HotKeys.find(rows, join_keys[0]).slice_count()
    salted_df = rows.withColumn(_SALT_COL, F.pmod(F.hash(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    lookup_aliases = {name: f"_lookup_{name}" for name in (*join_keys, _SALT_COL)}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in lookup_aliases.items()
    ]
    joined_df = salted_df.join(
        replicated_lookup.withColumnsRenamed(lookup_aliases), join_conditions, "left"
    )
    return joined_df.drop(_SALT_COL, *lookup_aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a table of scalar columns and return whether it is small enough to broadcast."""
    row_bytes = F.lit(16 * len(rows.columns))
    for name in text_columns(rows):
        row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
