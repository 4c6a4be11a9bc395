"""End-to-end tests for the churn job and its CLI: outputs, restarts and changed inputs."""

import json
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbwatch import cli
from ebbwatch.models.boosting import TreeSettings
from ebbwatch.operators.metrics import evaluate, compute_ranking_metrics
from ebbwatch.sql_files import load_sql
from tests import odd_tables
from tests.compare import run_sql

SMALL_TREE_SETTINGS = TreeSettings(max_depth=2, trees=2)
STAGES = ["features", "model_2M", "metrics_2M", "predictions_2M"]


def get_run_ids(job):
    return [job.stages.record(stage).get("run_id") for stage in STAGES]


def prepared_test_rows(data_dir):
    query = f"SELECT * FROM ({load_sql('preprocess_panel')}) WHERE date >= '2023-11-01'"
    return run_sql(data_dir, query)


def assert_final_predictions(predictions_df):
    pdf = predictions_df.toPandas()
    max_prediction = pdf.groupby("customer_id").prediction.transform("max")
    assert (pdf.final_prediction == max_prediction).all()


def assert_predictions_follow_churn(predictions_df):
    positive_rates = dict(
        predictions_df.groupBy("churn").agg(F.avg("prediction")).collect()
    )
    assert positive_rates[1] >= 0.35 and positive_rates[0] <= 0.15


@pytest.mark.usefixtures("spark")
def test_cli_runs_on_single_csv_file_with_extra_columns(tmp_path):
    lines = [f"{odd_tables.HEADER},region,avg. seats"] + [
        f"c{n},2025-{month:02}-01,{'' if month == 2 else 50},Core,{n % 2},{'ab'[n % 2]},{n % 5}"
        for n in range(60)
        for month in range(1, 9)
    ]
    (tmp_path / "months.csv").write_text("\n".join(lines))
    options = "--format csv --learning-rates 0.3 --max-depths 1 --trees 1"
    path_args = ["--input", f"{tmp_path}/months.csv", "--output", f"{tmp_path}/out"]
    cli.main([*path_args, *options.split(), "--folds", "2"])

    metrics = json.loads((tmp_path / "out" / "metrics_2M.json").read_text())
    assert metrics == {"2M": {"precision": 1.0, "recall": 1.0}}
    predictions = pd.concat(
        map(pd.read_csv, (tmp_path / "out" / "predictions_2M").glob("*.csv"))
    )
    assert len(predictions) == 120 and set(predictions.date) == {
        "2025-07-01",
        "2025-08-01",
    }
    assert (predictions.prediction == (predictions.region == "b")).all()


@pytest.mark.parametrize(
    ("options", "message"), [("--horizons 2 3", "3"), ("--folds 1", "folds")]
)
def test_cli_rejects_invalid_arguments_before_writing_output(
    tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit):
        cli.main(["--input", "unread", "--output", f"{tmp_path}/out", *options.split()])
    assert message in capsys.readouterr().err.splitlines()[-1]
    assert not list(tmp_path.iterdir())
