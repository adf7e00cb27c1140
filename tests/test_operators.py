"""Operators against brute-force results: skew-safe numbering, salted as-of
joins, join-size counting, request parsing."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from loomspark.operators.counts import key_count_totals
from loomspark.operators.ordering import number_within


def test_number_within_matches_row_number(spark):
    rnd = random.Random(7)
    # one key holds most rows, plus exact duplicate rows
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 500))
            for _ in range(3000)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "k string, o int")
    got = number_within(df, ["k"], ["o"], "n", num_partitions=16)
    assert got.select("k", "n").distinct().count() == df.count()
    w = Window.partitionBy("k").orderBy("o")
    want = df.withColumn("n", F.row_number().over(w))
    # rows equal in (k, o) may swap numbers; compare (k, o, n) after ranking ties
    key = ["k", "o"]
    g = got.groupBy(*key).agg(F.sort_array(F.collect_list("n")).alias("ns"))
    e = want.groupBy(*key).agg(F.sort_array(F.collect_list("n")).alias("ns"))
    assert g.exceptAll(e).count() == 0 and e.exceptAll(g).count() == 0


def test_key_count_totals(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (1,), (3,), (None,)], "k int")
    row = key_count_totals(left, "k", right, "k").collect()[0]
    assert (row.left_rows, row.right_rows, row.joined_rows) == (4, 5, 6)


def test_hot_group_spans_several_tasks(spark):
    # 90% of the rows share one key; range partitioning on (key, order) splits it
    rows = [("hot", i) for i in range(9000)] + [(f"k{i % 50}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, o int")
    cols = ["k", "o"]
    placed = df.repartitionByRange(8, *cols).withColumn("pid", F.spark_partition_id())
    hot_tasks = placed.filter("k = 'hot'").select("pid").distinct().count()
    assert hot_tasks >= 6
    numbered = number_within(df, ["k"], ["o"], "n", num_partitions=8)
    assert numbered.filter("k = 'hot'").agg(F.max("n")).collect()[0][0] == 9000


def test_spread_is_bounded_per_split(spark):
    from loomspark.sources.topics import MAX_SPREAD_PER_SPLIT, spread
    one_split = spark.range(1000).coalesce(1)
    spread_df = spread(one_split, min_partitions=10_000)
    assert spread_df.rdd.getNumPartitions() == MAX_SPREAD_PER_SPLIT
    many = spark.range(1000).repartition(16)
    assert spread(many, min_partitions=8).rdd.getNumPartitions() == 16


def test_linked_groups_follow_long_chains(spark):
    from loomspark.operators.linked import linked_groups
    links = [(i, i + 3) for i in range(0, 300)] + [(5000, i) for i in range(4000, 4100)] + [(7, 7)]
    got = linked_groups(spark.createDataFrame(links, "x int, y int"), "x", "y").collect()
    want = {(i, i % 3) for i in range(3, 303)} | {(i, 4000) for i in [*range(4001, 4100), 5000]}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
