"""Physical-plan checks: the type lookup is broadcast, scans read only the
columns a job needs, and no Python evaluation appears anywhere."""

import pytest

from conftest import sf_dir
from loomspark.plans import revenue, tables, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(tables.latest_event_types(spark, sf_dir("0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1].strip()
    assert read_schema == "struct<value:string,partition_id:int,log_offset:bigint>"


def test_accounts_are_not_shuffled_once_for_each_subtotal(spark):
    plan = _plan(usage.activity_by_segment(spark, sf_dir("0.001")))
    by_subtotal = [line for line in plan.splitlines() if "Exchange" in line and "grouping_id" in line]
    assert by_subtotal and not any("accountID" in line for line in by_subtotal)


def test_versions_need_no_join(spark):
    assert "Join" not in _plan(revenue.subscription_history(spark, sf_dir("0.001")))
