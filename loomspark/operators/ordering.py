"""Numbering rows 1, 2, 3 ... within groups, in a given order, without
putting a whole group in one task.

A ``row_number()`` window sends every row of a group to one task, which
stalls on a group holding a large share of the data.  Here rows are instead
range-partitioned on (group, order) -- a large group spans many partitions --
and sorted within each partition.  Each row gets its position inside its
partition; a small table of per-(group, partition) counts is prefix-summed
to give each partition's starting number within the group; a join adds it.

The per-(group, partition) table has at most (#groups + #partitions) rows
and each group's prefix sum runs over at most #partitions rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomspark.session import checkpoint_root

_ROW_BITS = 33   # monotonically_increasing_id keeps the row index in its low 33 bits


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                  out_col: str = "seq", num_partitions: int | None = None,
                  materialize: bool = True, rows_per_task: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group by ``order``.

    Rows equal in every group and order column get distinct consecutive
    numbers in an unspecified order among themselves.  Rows with a null group
    are left out.  With ``materialize``
    the input is first checkpointed to the session's checkpoint folder: range
    partitioning samples its whole input in a separate pass, and this keeps
    that pass (and any retry) from recomputing an expensive upstream plan.

    The placed rows are checkpointed in any case.  They are read twice, for the
    counts and for the numbers, and range partitioning may choose other
    boundaries each time it runs.

    With ``rows_per_task``, groups of at most so many rows go to one task each,
    which takes a single shuffle, and only larger ones are spread as above.  Rows
    equal in every group and order column may then swap numbers each time the
    result is computed, so it suits input where such rows are copies.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*groups, *order]
    checkpoint_root(spark)
    if materialize:
        df = df.checkpoint(eager=True)
    if rows_per_task:
        large = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task) \
            .select(*groups).checkpoint()
        spread = None if large.isEmpty() else number_within(
            df.join(large, [*groups], "left_semi"), groups, order, out_col, n, materialize=False)
        whole = df if spread is None else df.join(large, [*groups], "left_anti")
        for group in groups:
            whole = whole.where(F.col(group).isNotNull())
        number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        whole = whole.withColumn(out_col, number.cast("long"))
        return whole if spread is None else whole.unionByName(spread)
    placed = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
              .checkpoint(eager=True))
    spans = placed.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_row").alias("_first"))
    w = (Window.partitionBy(*groups).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    keyed = placed.join(spans.select(*groups, "_pid", "_first", "_before"),
                        [*groups, "_pid"], "inner")
    return keyed.withColumn(out_col, F.col("_before") + F.col("_row") - F.col("_first") + 1) \
        .drop("_pid", "_row", "_first", "_before")
