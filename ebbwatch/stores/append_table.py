"""A Parquet table with exactly-once batch appends.

Spark's append mode duplicates rows when a batch is retried. Here each commit is written to its own
segment folder and becomes visible only once the manifest lists it. An interrupted write therefore
has no effect, and neither commits nor reads need to list the table directory. Multiple readers are
supported, but only a single writer.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.sources import files
from ebbwatch.sources.tables import create_local_df

COMMIT_COL = "_commit"
MAX_SEGMENTS = 16
# A stream only replays its last batch, so older idempotency tokens can be dropped.
MAX_RETAINED_TOKENS = 100
# Zstandard compression levels. The fast level trades somewhat larger files for quicker writes.
HIGH_COMPRESSION_LEVEL = 3
FAST_COMPRESSION_LEVEL = 1


class Segment(NamedTuple):
    """A table folder holding the data for commits ``first`` through ``last``."""

    first: int
    last: int
    name: str


class AppendTable:
    """An append table stored in ``folder``. Each row records its commit number in ``COMMIT_COL``.

    Declaring a ``schema`` allows reading an empty table; otherwise the first write sets the schema.
    Small segments are compacted periodically, with ``condense`` applied to the rows being rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint(
            "rebalance"
        ),
        compression_level: int = HIGH_COMPRESSION_LEVEL,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._schema = (
            StructType.fromDDL(f"{schema}, {COMMIT_COL} bigint") if schema else None
        )
        self._condense = condense
        self._options = {"parquet.compression.codec.zstd.level": compression_level}
        self._record_path = f"{folder}/_live.json"

    def append(self, rows: DataFrame, token: str | None = None) -> int:
        """Append ``rows`` and return the commit number.

        If the idempotency ``token`` is already committed, skip the write and return its commit.
        """
        if (commit := self._record()["tokens"].get(token)) is None:
            self._merge_small_segments()
            commit = self._next_commit()
            versioned_df = self._stamp(rows, commit, self._stored_schema())
            self._commit(versioned_df, commit, commit, "append", token)
        return commit

    def replace(self, rows: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``rows``, at most once per ``token``.

        Readers see the old rows until the write is committed.
        """
        if token not in self._record()["tokens"]:
            commit = self._next_commit()
            self._commit(
                self._stamp(rows, commit, self._schema), 0, commit, "replace", token
            )

    def has(self, token: str) -> bool:
        """Return whether a write with ``token`` has been committed."""
        return token in self._record()["tokens"]

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.segments()).drop(COMMIT_COL)

    def changes(self, commit: int) -> DataFrame:
        """Read the rows written by ``commit``."""
        matching_segments = [
            segment
            for segment in self.segments()
            if segment.first <= commit <= segment.last
        ]
        return self.scan(matching_segments).filter(F.col(COMMIT_COL) == commit)

    def segments(self, as_of: int | None = None) -> list[Segment]:
        """Return the active segments covering all commits up to ``as_of``, oldest first."""
        active_segments = [Segment(*entry) for entry in self._record()["segments"]]
        if as_of is None:
            return active_segments
        if any(segment.first <= as_of < segment.last for segment in active_segments):
            raise ValueError(
                f"commit {as_of} of {self.folder} has been merged with later ones"
            )
        return [segment for segment in active_segments if segment.last <= as_of]

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the rows in ``segments``, including ``COMMIT_COL``."""
        if (schema := self._stored_schema()) is None:
            raise FileNotFoundError(f"no table at {self.folder}")
        if not segments:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._path, segments))

    def compact(self) -> None:
        """Compact all commits into a single segment."""
        active_segments = self.segments()
        if len(active_segments) > 1:
            self._merge(active_segments)

    def obsolete_folders(self) -> list[str]:
        """List overwritten, compacted and uncommitted segment folders.

        They are safe to delete once the writer has finished successfully.
        """
        active_names = {segment.name for segment in self.segments()}
        unreferenced_names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name not in active_names
        )
        return [
            f"{self.folder}/{name}"
            for name in unreferenced_names
            if name.startswith("commits_")
        ]

    def _record(self) -> dict[str, Any]:
        if files.exists(self.spark, self._record_path):
            return files.read_json(self.spark, self._record_path)
        return {"segments": [], "tokens": {}, "schema": None}

    def _stored_schema(self) -> StructType | None:
        if self._schema is not None:
            return self._schema
        schema_json = self._record()["schema"]
        return StructType.fromJson(schema_json) if schema_json else None

    def _path(self, segment: Segment) -> str:
        return f"{self.folder}/{segment.name}"

    def _next_commit(self) -> int:
        active_segments = self.segments()
        return active_segments[-1].last + 1 if active_segments else 0

    def _merge_small_segments(self) -> None:
        """Compact the newest segments, skipping older ones larger than all their successors combined."""
        active_segments = self.segments()
        if len(active_segments) < MAX_SEGMENTS:
            return
        sizes = [
            files.size_in_bytes(self.spark, self._path(segment))
            for segment in active_segments
        ]
        start = 0
        while start < len(active_segments) - 2 and sizes[start] > sum(
            sizes[start + 1 :]
        ):
            start += 1
        self._merge(active_segments[start:])

    def _merge(self, segments: Sequence[Segment]) -> None:
        compacted_df = self._condense(self.scan(segments))
        self._commit(compacted_df, segments[0].first, segments[-1].last, "merge")

    def _stamp(
        self, rows: DataFrame, commit: int, schema: StructType | None
    ) -> DataFrame:
        versioned_df = rows.withColumn(COMMIT_COL, F.lit(commit).cast("bigint"))
        return versioned_df if schema is None else versioned_df.to(schema)

    def _commit(
        self,
        rows: DataFrame,
        first_commit: int,
        last_commit: int,
        action: str,
        token: str | None = None,
    ) -> None:
        """Write a segment, then update the manifest to replace those from ``first_commit`` onward."""
        name = f"commits_{first_commit:08d}_{last_commit:08d}_{uuid.uuid4().hex[:8]}_{action}"
        segment, manifest = Segment(first_commit, last_commit, name), self._record()
        rows.write.options(**self._options).parquet(
            self._path(segment), compression="zstd"
        )
        tokens = manifest["tokens"] | ({} if token is None else {token: last_commit})
        manifest = {
            "segments": [
                *(
                    entry
                    for entry in manifest["segments"]
                    if Segment(*entry).last < first_commit
                ),
                segment,
            ],
            "tokens": dict(list(tokens.items())[-MAX_RETAINED_TOKENS:]),
            "schema": rows.schema.toNullable().jsonValue(),
        }
        files.write_json(self.spark, self._record_path, manifest)
