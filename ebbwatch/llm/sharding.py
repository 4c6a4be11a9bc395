"""Shard a corpus using a fixed number of virtual slots.

Each record's id hashes to a permanent slot, and a small, versioned map assigns slots to shards.
Rebalancing updates that map, so only the records in reassigned slots have to move.
"""

import re
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.ranking import POSITION_COL, with_position
from ebbwatch.sources import files
from ebbwatch.sources.workspace import checkpoint

NUM_VIRTUAL_SLOTS = 4096


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text, if any, plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def virtual_slot(num_slots: int) -> Column:
    """Return a record's slot. Hashing the id spreads any source or duplicate group evenly."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(num_slots)).cast(
        "int"
    )


def compute_slot_sizes(docs: DataFrame, num_slots: int) -> np.ndarray:
    """Return the bytes per slot, summed map-side so each task emits at most ``num_slots`` rows."""
    totals = np.zeros(num_slots, np.int64)
    for slot, size in (
        docs.groupBy(virtual_slot(num_slots)).agg(F.sum(record_size())).collect()
    ):
        totals[slot] = size
    return totals


@dataclass(frozen=True)
class ShardMap:
    """A versioned assignment of slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "ShardMap | None":
        """Load ``version``, or by default the latest version (None if the folder has none)."""
        if version is None:
            matches = (
                re.fullmatch(r"v(\d+)\.json", name)
                for name in files.list_names(spark, folder)
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        return (
            None
            if version is None
            else cls(**files.read_json(spark, _path(folder, version)))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version alongside earlier ones. An existing version is never overwritten."""
        if files.exists(spark, path := _path(folder, self.version)):
            raise FileExistsError(f"{folder} already has a version {self.version}")
        files.write_json(spark, path, asdict(self))

    def shard(self) -> Column:
        """Return the shard that a record is assigned to."""
        shard_lookup = F.from_json(F.lit(str(self.shard_of_slot)), "array<int>")
        return shard_lookup[virtual_slot(len(self.shard_of_slot))]

    def rebalanced(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float
    ) -> "ShardMap":
        """Return the next version, greedily rebalanced to move few slots.

        Slots of removed shards are reassigned to the smallest shards. Slots then move from the
        largest shards to the smallest, until sizes differ by at most ``tolerance`` times the mean
        or no move improves the balance.
        """
        assignment = np.array(self.shard_of_slot)
        shard_bytes = np.bincount(assignment, slot_bytes, minlength=num_shards)[
            :num_shards
        ]
        for slot in sorted(
            np.flatnonzero(assignment >= num_shards), key=lambda i: -slot_bytes[i]
        ):
            assignment[slot] = (
                shard_bytes.argmin() if slot_bytes[slot] else slot % num_shards
            )
            shard_bytes[assignment[slot]] += slot_bytes[slot]
        while (
            slot := _find_best_slot_to_move(
                assignment, slot_bytes, shard_bytes, tolerance
            )
        ) is not None:
            smallest_shard = shard_bytes.argmin()
            shard_bytes[assignment[slot]] -= slot_bytes[slot]
            shard_bytes[smallest_shard] += slot_bytes[slot]
            assignment[slot] = smallest_shard
        return ShardMap(self.version + 1, num_shards, assignment.tolist())


def plan_shards(
    docs: DataFrame,
    num_shards: int,
    folder: str,
    num_slots: int = NUM_VIRTUAL_SLOTS,
    tolerance: float = 0.001,
) -> ShardMap:
    """Balance ``docs`` by size across ``num_shards`` shards and save the map in ``folder``.

    If the folder already has a map, it is rebalanced and keeps its slot count. A new version is
    saved only if something changed. Set ``num_slots`` to a few hundred per shard.
    """
    spark = docs.sparkSession
    stored = ShardMap.load(spark, folder)
    num_slots = len(stored.shard_of_slot) if stored else num_slots
    if not 1 <= num_shards <= num_slots:
        raise ValueError(
            f"{num_slots} slots can be dealt to 1 to {num_slots} shards, not to {num_shards}"
        )
    current = stored or ShardMap(
        0, num_shards, [slot % num_shards for slot in range(num_slots)]
    )
    planned = current.rebalanced(
        compute_slot_sizes(docs, num_slots), num_shards, tolerance
    )
    if stored and (stored.shards, stored.shard_of_slot) == (
        num_shards,
        planned.shard_of_slot,
    ):
        return stored
    planned.save(spark, folder)
    return planned


def build_shard_manifest(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Build a manifest with one row per record.

    Columns: ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``.

    Positions are consecutive from 0 within each shard, ordered by slot and id. Text is never
    shuffled or split, and null text is treated as empty. Rows with a null or duplicate id share a
    slot and each get a position. Other columns are ignored, and empty input returns no rows.
    """
    records = docs.select(
        "doc_id",
        record_size().alias("size"),
        _text_checksum().alias("text_crc32"),
        virtual_slot(len(shard_map.shard_of_slot)).alias("virtual_slot"),
        shard_map.shard().alias("shard"),
    )
    ranked = with_position(
        checkpoint(records), ["shard"], ["virtual_slot", "doc_id", "text_crc32"]
    )
    return ranked.select(*records.columns, F.col(POSITION_COL).alias("position"))


def write_shards(docs: DataFrame, shard_map: ShardMap, folder: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows in manifest order.

    Each shard is written by multiple tasks. An existing ``shard`` column in ``docs`` is replaced.
    """
    sort_keys = (
        "shard",
        virtual_slot(len(shard_map.shard_of_slot)),
        "doc_id",
        _text_checksum(),
    )
    partitioned = docs.withColumn("shard", shard_map.shard()).repartitionByRange(
        *sort_keys
    )
    partitioned.sortWithinPartitions(*sort_keys).write.partitionBy("shard").parquet(
        folder
    )


def find_moved_records(
    docs: DataFrame, old_map: ShardMap, new_map: ShardMap
) -> DataFrame:
    """Return the rows whose shard differs between two maps. A rebalance copies only these."""
    return docs.filter(old_map.shard() != new_map.shard())


def _text_checksum() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def _path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}.json"


def _find_best_slot_to_move(
    assignment: np.ndarray,
    slot_bytes: np.ndarray,
    shard_bytes: np.ndarray,
    tolerance: float,
) -> int | None:
    """Return the slot whose move to the smallest shard most reduces the sum of squared sizes.

    Returns None if the shards are already within ``tolerance`` or no move helps.
    """
    if np.ptp(shard_bytes) <= tolerance * shard_bytes.mean():
        return None
    gains = slot_bytes * (shard_bytes[assignment] - shard_bytes.min() - slot_bytes)
    return int(gains.argmax()) if gains.max() > 0 else None
