"""Base classes for streaming jobs: checkpointed queries that apply each batch exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ebbwatch.schemas import TABLE_SCHEMAS
from ebbwatch.session import overriding
from ebbwatch.sources import files
from ebbwatch.streaming.histories import DEFAULT_GROUPS

FILES_PER_BATCH = 1_000
# By default Spark ignores files a week older than the newest one, which could skip moved files.
MAX_FILE_AGE = "36500d"
ROWS_PER_GROUP = 4_000
MIN_GROUPS = 256

# Spark's default state store copies all its keys in every batch, and keeps them on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` from a stream.

    After a restart, Spark redelivers the unfinished batch. The batch keeps the same idempotency
    token, which each table uses to detect whether it has already committed it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Apply one batch to the stored tables. Reapplying the same token is a no-op."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if unset, until drained."""
        checkpoint_dir = f"{self.folder}/progress"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = files.read_json(self.spark, f"{checkpoint_dir}/metadata")["id"]
            self._receive(batch_df, f"{query_id}-{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _receive(self, batch_df: DataFrame, token: str) -> None:
        self.apply(batch_df, token)


class HistoryJob(StreamJob):
    """A stateful job whose batches contain the full history of each changed customer.

    State is updated as a side effect of evaluating a batch, so ``apply`` must consume the whole
    batch, ideally only once.
    """

    @abstractmethod
    def histories(self, stream_df: DataFrame) -> DataFrame:
        """Apply ``to_history_stream`` to the stream, using this job's number of ``groups``."""

    @abstractmethod
    def has_applied(self, token: str) -> bool:
        """Return whether the batch with ``token`` is already committed to the stored tables."""

    def size_for(self, *dfs: DataFrame) -> None:
        """Set the number of state groups from the total row count of ``dfs``, if not yet set."""
        row_count = sum(df.count() for df in dfs)
        self.groups(max(MIN_GROUPS, row_count // ROWS_PER_GROUP))

    def groups(self, num_groups: int = DEFAULT_GROUPS) -> int:
        """Return the number of state groups. The first call sets it permanently."""
        path = f"{self.folder}/groups.json"
        if not files.exists(self.spark, path):
            files.write_json(self.spark, path, num_groups)
        return files.read_json(self.spark, path)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, keeping the histories in a RocksDB state store."""
        with overriding(self.spark, STATE_STORE_SETTINGS):
            return super().start(self.histories(stream_df), interval)

    def _receive(self, batch_df: DataFrame, token: str) -> None:
        if self.has_applied(token):
            # Evaluate a redelivered batch to update the state, even though the tables skip it.
            batch_df.count()
        else:
            self.apply(batch_df, token)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and caps the files per batch."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(input_dir)
    )
