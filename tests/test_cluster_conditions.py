"""What a cluster may do to a job: lose executors, and run it under other settings."""

import pytest

from ebbwatch.plans import evaluation, features, retention, scoring
from ebbwatch.sources.tables import write_table
from ebbwatch.sql_files import load_sql
from ebbwatch.streaming import changes
from tests.compare import assert_same_rows, run_sql

NON_DEFAULT_SETTINGS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def simulate_executor_loss(spark):
    """Forget every cached block and shuffle output, as if all executors had been replaced."""
    env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        env.blockManager().master().removeRdd(rdd_id, True)
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())


@pytest.fixture
def other_settings(spark):
    before = {name: spark.conf.get(name, None) for name in NON_DEFAULT_SETTINGS}
    for name, value in NON_DEFAULT_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job",
    [
        features.stratified_folds,
        features.plan_history_features,
        scoring.explain_stored_scores,
        evaluation.ranking_quality,
        retention.spend_before_churn,
    ],
)
def test_results_survive_losses_after_every_checkpoint(
    spark, odd_dir, monkeypatch, job
):
    frame_type = type(spark.range(0))
    checkpoint = frame_type.checkpoint

    def checkpoint_then_lose(rows):
        kept = checkpoint(rows)
        simulate_executor_loss(spark)
        return kept

    monkeypatch.setattr(frame_type, "checkpoint", checkpoint_then_lose)
    result = job(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_same_rows(result, run_sql(odd_dir, load_sql(job.__name__)))


@pytest.mark.usefixtures("other_settings")
@pytest.mark.parametrize(
    "job",
    [
        features.stratified_folds,
        changes.stream_feed_health,
    ],
)
def test_results_do_not_depend_on_session_settings(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, load_sql(job.__name__)))


@pytest.mark.usefixtures("other_settings")
def test_a_replaced_table_keeps_no_earlier_partition(spark, tmp_path):
    for count in (3, 1):
        rows = spark.range(count).selectExpr("id", "id AS part")
        stored = write_table(rows, f"{tmp_path}/table", ["part"])
    assert stored.collect() == [(0, 0)]
