"""The command-line entry runs a job and writes its result."""

import os

from conftest import sf_dir
from loomspark.__main__ import main
from loomspark.jobs import JOBS
from loomspark.plans import tables


def test_every_job_is_listed():
    assert len(JOBS) == 57 and all(callable(f) for f in JOBS.values())


def test_cli_writes_result(spark, scratch):
    out = os.path.join(scratch, "latest_accounts")
    assert main(["latest_accounts", sf_dir("0.001"), out]) == 0
    got = spark.read.parquet(out)
    want = tables.latest_accounts(spark, sf_dir("0.001"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
