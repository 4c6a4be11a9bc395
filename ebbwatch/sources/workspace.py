"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.session import overriding
from ebbwatch.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory, but only in local mode.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ebbwatch-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/ebbwatch/{prefix}-{uuid.uuid4().hex}"


def get_or_create_staged_copy(
    spark: SparkSession,
    source: str,
    folder: str,
    write_copy: Callable[[str], None],
    *,
    renew: bool,
) -> str:
    """Return the path of a staged copy of ``source``, creating it with ``write_copy`` if needed.

    A copy left in ``folder`` by an earlier run is reused. If the source has changed since, a new
    copy is staged when ``renew`` is true; otherwise ``ValueError`` is raised.
    """
    manifest_path = f"{folder}/current.json"
    fingerprint = files.fingerprint_files(spark, source)
    if files.exists(spark, manifest_path):
        manifest = files.read_json(spark, manifest_path)
        if manifest["source"] == fingerprint:
            return f"{folder}/{manifest['copy']}"
        if not renew:
            raise ValueError(f"{source} has changed since it was copied to {folder}")
    copy_name = uuid.uuid4().hex
    write_copy(f"{folder}/{copy_name}")
    files.write_json(spark, manifest_path, {"source": fingerprint, "copy": copy_name})
    return f"{folder}/{copy_name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, freezing the partitioning and truncating lineage.

    Shuffle files upstream of a checkpoint are never needed again, so eager cleanup is enabled.
    Spark reads that setting when a DataFrame is created, hence the extra projection.
    """
    get_shared_folder(rows.sparkSession)
    with overriding(rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        projected_df = rows.select("*")
    return projected_df.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
