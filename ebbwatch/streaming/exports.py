"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.export_lines import (
    accepted_rows,
    file_ledger,
    rejected_lines,
    without_headers,
)
from ebbwatch.plans.ingest import restore_archive
from ebbwatch.schemas import MONTHLY_SCHEMA
from ebbwatch.session import run_parallel_steps
from ebbwatch.sources.exports import (
    odd_headers,
    scan_exports,
    store_exports,
    with_line_numbers,
)
from ebbwatch.sources.workspace import unique_folder_path
from ebbwatch.stores.append_table import AppendTable
from ebbwatch.streaming.job import FILES_PER_BATCH, StreamJob, create_stream_reader
from ebbwatch.streaming.replay import replay_files_per_batch

_LINE_LOCATION_SCHEMA = "file_name string, line_no bigint"


class ExportLoader(StreamJob):
    """Appends the lines of each new file in ``input_dir`` to ``accepted`` or ``quarantine``.

    Also records per-file line counts in ``ledger`` and unexpected headers in ``odd_headers``.
    """

    def __init__(self, spark: SparkSession, folder: str, input_dir: str) -> None:
        super().__init__(spark, folder)
        self.inbox = input_dir
        self._batch_folder = unique_folder_path(spark, "export-batch")
        self.odd_headers = AppendTable(
            spark, f"{folder}/odd_headers", "file_name string, line_text string"
        )
        self.accepted = AppendTable(
            spark,
            f"{folder}/accepted",
            f"{_LINE_LOCATION_SCHEMA}, {MONTHLY_SCHEMA.toDDL()}",
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{_LINE_LOCATION_SCHEMA}, line_text string, reason string",
        )
        # An export's part files may span batches, so each batch appends its own ledger entry.
        self.ledger = AppendTable(
            spark,
            f"{folder}/ledger",
            "file_name string, accepted_lines bigint, rejected_lines bigint, "
            "first_date date, last_date date",
        )

    def watch(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the job's input stream: the lines of incoming export files."""
        return scan_exports(
            create_stream_reader(self.spark, files_per_batch), self.inbox
        )

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Write the lines of the batch's files first, then record the files in the ledger."""
        staged = store_exports(batch_df, self.inbox, self._batch_folder)
        lines_df = without_headers(with_line_numbers(staged))
        run_parallel_steps(
            self.spark,
            lambda: self.accepted.append(accepted_rows(lines_df), token),
            lambda: self.quarantine.append(rejected_lines(lines_df), token),
            lambda: self.odd_headers.append(odd_headers(staged), token),
        )
        self.ledger.append(file_ledger(lines_df), token)

    def result(self) -> DataFrame:
        """Return the accepted and rejected line counts and the date range of each file."""
        return (
            self.ledger.read()
            .groupBy("file_name")
            .agg(
                F.sum("accepted_lines").alias("accepted_lines"),
                F.sum("rejected_lines").alias("rejected_lines"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )


def stream_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archived exports through the loader and return its ledger."""
    folder = output_dir or unique_folder_path(spark, "export-stream")
    loader = ExportLoader(
        spark, folder, restore_archive(spark, data_dir, folder, renew=False)
    )
    return loader.catch_up(loader.watch(replay_files_per_batch(spark, loader.inbox)))
