"""The command line lists jobs and runs one into Parquet."""

from __future__ import annotations

from conftest import data_dir
from staylens.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names() and "top_lga_demographics" in printed


def test_run_writes_the_result(spark, scratch_dir):
    out = f"{scratch_dir}/census_profile"
    assert main(["run", "census_profile", "--tables", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 132
