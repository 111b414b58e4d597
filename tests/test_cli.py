"""The command line lists the jobs and runs one into an output folder."""

import tempfile

from reviewlens import cli
from tests.support import data_dir


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(cli.jobs()) >= 50
    assert any(line.startswith("top_products_per_month:") for line in listed)


def test_runs_a_job_into_a_folder(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    assert cli.main(["monthly_review_volume", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(f"{out}/result").count() > 0
