"""Each job that has reference SQL returns exactly the SQL's rows (DuckDB over
the same Parquet tables), on a regular scale and on the small table copy with
nulls, repeated rows and repeated keys."""

import os

import pytest

from conftest import assert_same_rows, data_root
from loomspark.plans import ( revenue,
                             tables)


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_history_of_subscriptions_with_many_records(spark, monkeypatch, rows):
    monkeypatch.setattr(revenue, "ROWS_PER_TASK", rows)
    tables_dir = os.path.join(data_root(), "sf0.01")
    assert_same_rows(revenue.subscription_history(spark, tables_dir), revenue.SUBSCRIPTION_HISTORY_SQL, tables_dir)
