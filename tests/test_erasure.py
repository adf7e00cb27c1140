"""Erasing accounts from a lake table; the rows are made up for the test."""

from loomspark.plans.lake import write_without
from loomspark.session import checkpoint_root


def test_erased_rows_are_in_no_file(spark, tmp_path):
    checkpoint_root(spark)
    rows = [(1, 10, 1990), (1, 11, 1990), (2, 12, 1990), (3, 13, 1991), (None, 14, 1992), (2, 15, None), (1, 16, None)]
    lake = spark.createDataFrame(rows, "id int, version int, year int")
    erased = spark.createDataFrame([(1,), (3,), (99,)], "id int")
    proof = write_without(lake, str(tmp_path / "once"), ["year"], "id", erased)
    assert {tuple(r) for r in proof.collect()} == {(1990, 2, 1), (1991, 1, 0), (1992, 0, 1), (None, 1, 1)}
    left = spark.read.schema(lake.schema).parquet(str(tmp_path / "once"))
    assert {r.version for r in left.collect()} == {12, 14, 15}
    again = write_without(left, str(tmp_path / "twice"), ["year"], "id", erased)
    assert {tuple(r) for r in again.collect()} == {(1990, 0, 1), (1992, 0, 1), (None, 0, 1)}


def test_a_table_can_become_empty(spark, tmp_path):
    checkpoint_root(spark)
    lake = spark.createDataFrame([(1, 1990)], "id int, year int")
    proof = write_without(lake, str(tmp_path / "none"), ["year"], "id", lake.select("id"))
    assert [tuple(r) for r in proof.collect()] == [(1990, 1, 0)]
