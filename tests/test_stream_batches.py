"""Tests for the cost of processing one micro-batch of customer histories in streaming jobs."""

import datetime as dt
import re

import pytest

from ebbwatch.models.stored_trees import StoredTrees
from ebbwatch.schemas import MONTHLY_SCHEMA, TABLE_SCHEMAS
from ebbwatch.sources.tables import create_local_df
from ebbwatch.streaming.changes import CustomerScorer
from ebbwatch.streaming.job import read_table_stream
from ebbwatch.streaming.months import RollingMeans
from ebbwatch.streaming.scores import CustomerVerdicts, LiveMetrics
from tests.odd_tables import month

FLAGS_SCHEMA = "was_current boolean, is_current boolean"


@pytest.fixture
def steps_written(monkeypatch, capsys):
    """Return a helper that spies on a table's write method and records its input plan operators."""

    def spy_on(table, method_name):
        operators = []
        original_write = getattr(table, method_name)

        def explain_then_write(df, token):
            df.explain("formatted")
            operators.extend(
                re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
            )
            return original_write(df, token)

        monkeypatch.setattr(table, method_name, explain_then_write)
        return operators

    return spy_on


def test_rescores_and_deletes_customers_in_one_shuffle(spark, tmp_path, steps_written):
    nodes = create_local_df(
        spark, [(2, 1, 0, None, None, False, 0.0)], TABLE_SCHEMAS["tree_nodes"]
    )
    job = CustomerScorer(spark, str(tmp_path), StoredTrees.load(nodes, horizon=2))
    job.seed(
        create_local_df(spark, [("seeded", month(0), 1.0, "Core", 0)], MONTHLY_SCHEMA)
    )
    schema = (
        f"{MONTHLY_SCHEMA.toDDL()}, update_id long, is_deleted boolean, {FLAGS_SCHEMA}"
    )

    def make_batch(*entries):
        rows = [
            (key, month(i), 1.0, "Core", 0, *cdc, False, True)
            for key, i, *cdc in entries
        ]
        return create_local_df(spark, rows, schema)

    job.apply(make_batch(("gone", 0, 1, False), ("seeded", 0, None, None)), "first")
    assert job.result().collect() == [("gone", month(0), 0.5, 0)]
    operators = steps_written(job.risks, "upsert")
    deletions = ("gone", 0, 2, True), ("gone", 1, 3, True), ("shortened", 1, 4, True)
    job.apply(make_batch(("shortened", 0, None, None), *deletions), "second")
    assert job.result().collect() == [("shortened", month(0), 0.5, 0)]
    assert job.risks.changes(1).count() == 2
    assert operators.count("Exchange") == 1


def test_computes_latest_row_and_rolling_means_in_one_window(
    spark, tmp_path, steps_written
):
    job = RollingMeans(spark, str(tmp_path))
    rows = [("a", month(i), 2.0 * i, "Core", 0, False, True) for i in range(4)]
    operators = steps_written(job.customers, "upsert")
    job.apply(
        create_local_df(spark, rows, f"{MONTHLY_SCHEMA.toDDL()}, {FLAGS_SCHEMA}"),
        "first",
    )
    assert job.result().collect() == [
        ("a", month(3), 6.0, "Core", 4.0, 3.0, 3.0, 3.0, 3.0)
    ]
    assert operators.count("Window") == 1


def test_retracts_and_reevaluates_predictions_in_one_window(
    spark, tmp_path, steps_written
):
    job = LiveMetrics(spark, str(tmp_path))
    schema = f"customer_id string, date date, horizon int, churn int, {FLAGS_SCHEMA}"
    score = ("a", month(0), 2, 1)
    retained = ("a", month(2), 0, 0)
    churned = ("a", month(2), 0, 1)
    job.apply(
        create_local_df(
            spark, [(*score, False, True), (*retained, False, True)], schema
        ),
        "first",
    )
    assert job.counts.read().collect() == [(2, month(0), 0, 1, 0, 0)]
    operators = steps_written(job.counts, "add")
    revised = [(*score, True, True), (*retained, True, False), (*churned, False, True)]
    job.apply(create_local_df(spark, revised, schema), "second")
    assert job.counts.read().collect() == [(2, month(0), 1, 0, 0, 0)]
    assert operators.count("Window") == 1


def test_stateful_micro_batch_is_evaluated_once_without_caching(spark, tmp_path):
    cached_flags, input_dir = [], f"{tmp_path}/inbox"

    class SpyJob(CustomerVerdicts):
        def apply(self, batch, token):
            cached_flags.append(batch.is_cached)
            super().apply(batch, token)

    score_exprs = (
        "id AS score_id",
        "'a' AS customer_id",
        "date'2023-01-01' AS date",
        "2 AS horizon",
    )
    spark.range(1).selectExpr(*score_exprs, "0.75D AS probability").write.parquet(
        input_dir
    )
    job = SpyJob(spark, f"{tmp_path}/job")
    query = job.start(read_table_stream(spark, input_dir, "score_log"))
    query.awaitTermination()
    assert job.result().collect() == [(2, "a", 1, 1, dt.date(2023, 1, 1), 0.75, 1)]
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert cached_flags == [False]
