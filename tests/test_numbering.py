"""Numbering over many partitions, and hot keys without a cap."""

import pytest
from pyspark.sql import functions as F
from loomspark.operators.ordering import number_within


def test_numbers_are_exact_with_extra_columns(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"),
        F.col("id"), F.xxhash64("id").alias("extra"), F.lit("text").alias("more"))
    got = number_within(rows, ["k"], ["id"]).groupBy("k").agg(
        F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.min("seq").alias("low"),
        F.max("seq").alias("high"), F.corr("seq", "id").alias("order"))
    assert got.where("n <> d or low <> 1 or high <> n or order < 0.999").count() == 0


@pytest.mark.parametrize("rows_per_task", [None, 1, 5, 1000])
def test_small_and_large_groups_are_numbered_alike(spark, rows_per_task):
    keys = ["large"] * 40 + ["small"] * 5 + ["one"] + [None] * 3
    rows = spark.createDataFrame([(k, -i) for i, k in enumerate(keys)], "k string, o long")
    got = number_within(rows, ["k"], ["o"], rows_per_task=rows_per_task).orderBy("k", "seq").collect()
    assert [(r.k, r.seq, r.o) for r in got] == [
        *(("large", i + 1, i - 39) for i in range(40)), ("one", 1, -45), *(("small", i + 1, i - 44) for i in range(5))]
