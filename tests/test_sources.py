"""Tests for CSV files, published outputs and the shared working directory."""

import datetime as dt
import gzip
import json
from types import SimpleNamespace

import pytest
from ebbwatch.plans.evaluation import precision_recall
from ebbwatch.sources import files
from ebbwatch.sources.workspace import unique_folder_path, get_shared_folder
from tests.odd_tables import HEADER


def test_metrics_files_are_keyed_by_horizon_and_overwritten(
    spark, odd_dir, empty_dir, tmp_path
):
    precision_recall(spark, empty_dir, str(tmp_path))
    for row in precision_recall(spark, odd_dir, str(tmp_path)).collect():
        written = json.loads((tmp_path / f"metrics_{row.horizon}M.json").read_text())
        assert written == {
            f"{row.horizon}M": {"precision": row.precision, "recall": row.recall}
        }


def test_overwriting_json_leaves_no_temp_files(spark, tmp_path):
    for version in (1, 2):
        files.write_json(
            spark, f"{tmp_path}/new folder/state.json", {"version": version}
        )
    assert files.read_json(spark, f"{tmp_path}/new folder/state.json") == {"version": 2}
    assert {path.name for path in tmp_path.glob("*/*")} <= {
        "state.json",
        ".state.json.crc",
    }


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = unique_folder_path(spark, "job")
    second = unique_folder_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
