"""Tests for streaming jobs, including recovery from failures in the middle of a micro-batch."""

import itertools
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.models.stored_trees import StoredTrees
from ebbwatch.plans.features import read_panel
from ebbwatch.schemas import TABLE_SCHEMAS
from ebbwatch.sources.tables import read_table, create_local_df
from ebbwatch.sql_files import load_sql
from ebbwatch.stores import append_table
from ebbwatch.stores.append_table import AppendTable
from ebbwatch.streaming.changes import (
    CustomerScorer,
    FeedHealth,
    UpdateMerger,
    stream_feed_health,
)
from ebbwatch.streaming.exports import ExportLoader, stream_export_files
from ebbwatch.streaming.job import read_table_stream
from ebbwatch.streaming.months import MatureLabels, RollingMeans
from ebbwatch.streaming.replay import replay_table
from ebbwatch.streaming.scores import CustomerVerdicts, LiveMetrics
from tests import odd_tables
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import month


@pytest.fixture
def finish_despite_stops(monkeypatch, odd_dir):
    """Return a helper that runs a job with injected failures and verifies its result.

    The job fails once after writing to each table in its last micro-batch and is restarted
    until it completes. Its result must match the reference SQL query.
    """
    monkeypatch.setattr(append_table, "MAX_SEGMENTS", 2)
    failed_table_dirs = set()

    def inject_failure_after(write):
        def write_then_fail(table, rows, token=None):
            commit = write(table, rows, token)
            if token and token.endswith("-2") and table.folder not in failed_table_dirs:
                failed_table_dirs.add(table.folder)
                raise OSError("stopped for the test")
            return commit

        return write_then_fail

    monkeypatch.setattr(AppendTable, "append", inject_failure_after(AppendTable.append))
    monkeypatch.setattr(
        AppendTable, "replace", inject_failure_after(AppendTable.replace)
    )

    def run_and_verify(job, stream_df, query_name):
        for restart_count in itertools.count():
            try:
                result_df = job.catch_up(stream_df)
            except StreamingQueryException as error:
                assert "stopped for the test" in str(error)
            else:
                assert restart_count > 0
                assert_same_rows(result_df, run_sql(odd_dir, load_sql(query_name)))
                return

    return run_and_verify


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (RollingMeans, "customer_months", "stream_rolling_means"),
        (MatureLabels, "customer_months", "stream_mature_labels"),
        (FeedHealth, "month_updates", "stream_feed_health"),
        (CustomerVerdicts, "score_log", "stream_customer_verdicts"),
    ],
)
def test_single_stream_job_recovers(
    spark, odd_dir, tmp_path, finish_despite_stops, job, table, statement
):
    stream_df = replay_table(spark, odd_dir, table, str(tmp_path))
    finish_despite_stops(job(spark, str(tmp_path)), stream_df, statement)


def test_update_merger_recovers_and_seed_is_idempotent(
    spark, odd_dir, tmp_path, finish_despite_stops
):
    job = UpdateMerger(spark, str(tmp_path))
    job.seed(read_panel(spark, odd_dir))
    stream_df = replay_table(spark, odd_dir, "month_updates", job.folder)
    finish_despite_stops(job, stream_df, "stream_merge_updates")
    merged = job.result().toArrow()
    job.seed(read_panel(spark, odd_dir))
    assert_same_rows(job.result(), merged)


def test_customer_scorer_recovers(spark, odd_dir, tmp_path, finish_despite_stops):
    trees = StoredTrees.load(read_table(spark, odd_dir, "tree_nodes"), horizon=2)
    job = CustomerScorer(spark, str(tmp_path), trees)
    job.seed(read_panel(spark, odd_dir))
    stream_df = replay_table(spark, odd_dir, "month_updates", job.folder)
    finish_despite_stops(job, stream_df, "stream_score_customers")


def test_live_metrics_job_recovers(spark, odd_dir, tmp_path, finish_despite_stops):
    job = LiveMetrics(spark, str(tmp_path))
    streams = (
        replay_table(spark, odd_dir, table, job.folder)
        for table in ("score_log", "month_updates")
    )
    finish_despite_stops(job, LiveMetrics.combine(*streams), "stream_precision_recall")


@pytest.mark.parametrize("job", [stream_feed_health, stream_export_files])
def test_replay_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, load_sql(job.__name__))
    )


def test_replay_rejects_modified_source_table(spark, tmp_path):
    data_dir = odd_tables.write(tmp_path / "data", odd_tables.build())
    replay_table(spark, data_dir, "score_log", f"{tmp_path}/job")
    odd_tables.write(tmp_path / "data", odd_tables.build(seed=8))
    with pytest.raises(ValueError, match="has changed"):
        replay_table(spark, data_dir, "score_log", f"{tmp_path}/job")


@pytest.mark.parametrize("file_count", [1, 3])
def test_replay_picks_up_appended_files(spark, odd_dir, tmp_path, file_count):
    updates_df = read_table(spark, odd_dir, "month_updates")
    for condition in ("update_id < 150", "update_id >= 150"):
        writer = updates_df.filter(condition).repartition(file_count).write
        writer.parquet(f"{tmp_path}/month_updates.parquet", mode="append")
        health_df = stream_feed_health(spark, str(tmp_path), f"{tmp_path}/job")
    assert_same_rows(health_df, run_sql(odd_dir, load_sql("stream_feed_health")))
    assert bool(list(tmp_path.glob("job/replayed_*/copy-*"))) == (file_count == 1)


def backdate_file(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def test_resumed_csv_stream_ingests_backdated_file(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = ExportLoader(spark, f"{tmp_path}/job", str(input_dir))
    for file_name in ("new.csv", "old.csv"):
        (input_dir / file_name).write_text(
            f"{odd_tables.HEADER}\na,2023-01-01,1,Core,0\n"
        )
        if file_name == "old.csv":
            backdate_file(input_dir / file_name)
        ingestion_log_df = job.catch_up(job.watch())
    assert sorted(row[:2] for row in ingestion_log_df.collect()) == [
        ("new.csv", 1),
        ("old.csv", 1),
    ]


def test_resumed_parquet_stream_ingests_backdated_files(spark, odd_dir, tmp_path):
    updates_df = read_table(spark, odd_dir, "month_updates")
    input_dir = f"{tmp_path}/inbox"
    job = FeedHealth(spark, f"{tmp_path}/job")
    updates_df.filter("update_id < 150").write.parquet(input_dir)
    job.catch_up(read_table_stream(spark, input_dir, "month_updates"))
    existing_files = set(Path(input_dir).iterdir())
    updates_df.filter("update_id >= 150").write.parquet(input_dir, mode="append")
    for path in set(Path(input_dir).iterdir()) - existing_files:
        backdate_file(path)
    health_df = job.catch_up(read_table_stream(spark, input_dir, "month_updates"))
    assert_same_rows(health_df, run_sql(odd_dir, load_sql("stream_feed_health")))


def ingest_records(spark, job, table, records):
    """Write the records to a new file in the job's input directory, then run the job."""
    input_dir = f"{job.folder}/inbox"
    create_local_df(spark, records, TABLE_SCHEMAS[table]).coalesce(1).write.parquet(
        input_dir, mode="append"
    )
    return job.catch_up(read_table_stream(spark, input_dir, table))


@pytest.mark.exclusive
@pytest.mark.parametrize("job_type", [RollingMeans, MatureLabels])
def test_batch_reads_state_only_for_affected_customers(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    batch_row_counts = []

    def apply_without_scans(batch, token):
        batch_row_counts.append(batch.count())
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(AppendTable, "scan")
            job_type.apply(job, batch, token)

    job.apply = apply_without_scans
    for row_id, customer_ids in enumerate(
        [range(300), range(250), range(300, 3_000), range(250)]
    ):
        records = [(row_id, f"c{i}", month(0), 1.0, "Core", 0) for i in customer_ids]
        ingest_records(spark, job, "customer_months", records)
    assert batch_row_counts == [300, 2 * 250, 2_700, 2 * 250]


def test_final_prediction_uses_latest_score_regardless_of_arrival_order(
    spark, tmp_path
):
    job = CustomerVerdicts(spark, str(tmp_path))
    predictions = [
        ingest_records(
            spark, job, "score_log", [(score_id, 2, "a", month(10), probability)]
        ).first()
        for score_id, probability in [(2, 0.9), (3, 0.2), (1, 0.8)]
    ]
    assert [(row.risk, row.final_prediction) for row in predictions] == [
        (0.9, 1),
        (0.2, 0),
        (0.2, 0),
    ]


def test_late_and_corrected_rows_update_and_retract_labels(spark, tmp_path):
    job = MatureLabels(spark, str(tmp_path))

    def ingest_and_get_labels(*updates):
        records = [
            (row_id, "a", month(offset), 1.0, "Core", churn)
            for row_id, offset, churn in updates
        ]
        examples = ingest_records(spark, job, "customer_months", records).collect()
        return {row.date.month: row.churn_2m for row in examples}

    assert ingest_and_get_labels((1, 0, 0), (2, 1, 0), (3, 3, 1)) == {1: 1}
    assert ingest_and_get_labels((4, 2, 0)) == {1: 0, 2: 1}
    assert ingest_and_get_labels((5, 3, None)) == {1: 0}
