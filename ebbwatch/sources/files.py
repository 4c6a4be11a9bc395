"""File listing and JSON helpers for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Return the number of files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``path`` and a metadata hash, ``stamp``, for change detection."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.select(
        "path", F.xxhash64("path", "length", "modificationTime").alias("stamp")
    )


def fingerprint_files(spark: SparkSession, path: str) -> list[int]:
    """Fingerprint the files under ``path`` by name, size and mtime, without reading them."""
    return list(
        list_data_files(spark, path).agg(F.count("*"), F.bit_xor("stamp")).first()
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file, creating its parent folder. Dates are serialized as strings.

    A temporary file is renamed into place, so readers never see a partial write.
    """
    content = json.dumps(document, default=str) + "\n"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, hadoop_path, rename_options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
