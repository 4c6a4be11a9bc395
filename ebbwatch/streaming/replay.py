"""Replay a stored table as a multi-batch stream, to rebuild a job's tables from an archived feed.

The file source tracks files by path. Between runs, new files may be added to a table of any size
and will be picked up, but files that were already processed must not be rewritten.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources import files
from ebbwatch.sources.tables import read_table, table_path
from ebbwatch.stores.append_table import AppendTable
from ebbwatch.streaming.job import FILES_PER_BATCH, create_stream_reader

REPLAY_BATCHES = 3


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, job_folder: str
) -> DataFrame:
    """Stream the table ``table_name`` with all its columns.

    If it initially has too few files for several batches, their rows are read from a copy that is
    split into more files.
    """
    source_df = read_table(spark, data_dir, table_name)
    source_path = table_path(data_dir, table_name)
    replay_dir = f"{job_folder}/replayed_{table_name}"
    files_df = files.list_data_files(spark, source_path)
    _require_unchanged_files(
        AppendTable(spark, f"{replay_dir}/files", "path string, stamp bigint"), files_df
    )
    if not files.exists(spark, manifest_path := f"{replay_dir}/copied.json"):
        needs_split = files_df.count() < REPLAY_BATCHES
        files.write_json(
            spark,
            manifest_path,
            _split_into_files(source_df, replay_dir) if needs_split else None,
        )

    def read_stream(path: str) -> DataFrame:
        return (
            create_stream_reader(spark, replay_files_per_batch(spark, path))
            .schema(source_df.schema)
            .parquet(path)
        )

    if (manifest := files.read_json(spark, manifest_path)) is None:
        return read_stream(source_path)
    copy_df = read_stream(f"{replay_dir}/{manifest['name']}")
    if not files.is_folder(spark, source_path):
        return copy_df
    return copy_df.union(
        read_stream(source_path).filter(
            ~F.col("_metadata.file_path").isin(manifest["originals"])
        )
    )


def replay_files_per_batch(spark: SparkSession, input_dir: str) -> int:
    """Return the number of files to read per batch when replaying ``input_dir``."""
    return max(
        1,
        min(
            FILES_PER_BATCH, round(files.count_files(spark, input_dir) / REPLAY_BATCHES)
        ),
    )


def _require_unchanged_files(seen_files: AppendTable, files_df: DataFrame) -> None:
    previous_df = seen_files.read().withColumnRenamed("stamp", "earlier")
    if (
        modified_file := files_df.join(previous_df, "path")
        .filter("stamp <> earlier")
        .first()
    ):
        raise ValueError(f"{modified_file.path} has changed since it was replayed")
    seen_files.replace(files_df)


def _split_into_files(df: DataFrame, folder: str) -> dict:
    """Copy a one- or two-file table into more files under ``folder`` and return its manifest."""
    copy_name = f"copy-{uuid.uuid4().hex}"
    source_row_counts = dict(df.groupBy("_metadata.file_path").count().collect())
    rows_per_file = math.ceil(sum(source_row_counts.values()) / REPLAY_BATCHES)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/{copy_name}")
    return {"name": copy_name, "originals": list(source_row_counts)}
