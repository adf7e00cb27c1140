"""Counting: per-key totals, running-count changelogs and join sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.operators.ordering import number_within


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; keys without rows have no row.  Partial aggregation
    runs map-side, so a hot key costs one row per task in the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  out_col: str = "count") -> DataFrame:
    """Changelog of a per-key count: each row carries its key's count right after it."""
    return number_within(df, keys, order, out_col)


def key_count_totals(left: DataFrame, left_key: str, right: DataFrame,
                     right_key: str) -> DataFrame:
    """One row: ``left_rows``, ``right_rows`` and ``joined_rows``, the size of
    ``left JOIN right ON left_key = right_key``, without building the pairs.

    Both sides are counted per key in one grouped pass over their union; the
    join size is the sum over non-null keys of the product of the counts.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = left.select(F.col(left_key).alias("_k"), one.alias("_l"), zero.alias("_r")) \
        .unionByName(right.select(F.col(right_key).alias("_k"), zero.alias("_l"), one.alias("_r")))
    per_key = sides.groupBy("_k").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    joined = F.when(F.col("_k").isNotNull(), F.col("_l") * F.col("_r")).otherwise(zero)
    return per_key.agg(F.coalesce(F.sum("_l"), zero).alias("left_rows"),
                       F.coalesce(F.sum("_r"), zero).alias("right_rows"),
                       F.coalesce(F.sum(joined), zero).alias("joined_rows"))
