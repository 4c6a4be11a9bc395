"""Tests for the CLI that runs any job by name."""

import pytest

from ebbwatch import jobs
from ebbwatch.sql_files import load_sql
from tests.compare import assert_same_rows, run_sql


def test_job_accepts_numeric_options_and_writes_result(spark, odd_dir, tmp_path):
    jobs.main(
        ["top_k_at_risk", "--data", odd_dir, "--output", str(tmp_path), "--k", "3"]
    )
    expected = run_sql(
        odd_dir, f"FROM ({load_sql('top_k_at_risk')}) WHERE risk_rank <= 3"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


@pytest.mark.usefixtures("spark")
def test_job_writes_extra_outputs_next_to_result(odd_dir, tmp_path):
    jobs.main(["precision_recall", "--data", odd_dir, "--output", str(tmp_path)])
    output_names = {path.name for path in tmp_path.glob("[!.]*")}
    assert output_names == {"result", "metrics_1M.json", "metrics_2M.json"}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        jobs.main(["--help"])
    assert {job.__name__ for job in jobs.JOBS} <= set(capsys.readouterr().out.split())
