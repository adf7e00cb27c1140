"""Shards that all hold the corpus's own mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.operators.ordering import number_within


def stratified_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                      stratum_col: str = "source", seed: int = 0) -> DataFrame:
    """Deal rows into ``shards`` shards that each match the mixture of strata.

    Rows of a stratum are put in a seeded random order and ranked; the rank as a
    fraction of the stratum's size is the row's place in the whole.  Rows sorted by
    place interleave the strata in proportion, and equal cuts give the shards.  Row
    counts of shards differ by one at most.  A stratum's count in a shard differs from its
    share by at most two, plus twice the mean number of its rows among as many rows as
    there are strata.

    Returns all columns with ``shard`` (0 up), ``slot`` (0 up without gaps in each
    shard).  Null strata form one stratum; null ids and repeated rows are dealt like any
    other row.  An empty table gives an empty result.  Ranking spreads a stratum over
    many tasks, however large it is.
    """
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(
        *(F.col(f"`{c}`").alias(a) for c, a in names.items()),
        F.xxhash64(F.lit(seed), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")),
                   F.col(stratum_col).isNull()).alias("_stratum"),
        F.xxhash64(F.lit(seed), id_col).alias("_draw"))
    ranked = number_within(rows, ["_stratum"], ["_draw"], "_rank")
    sizes = ranked.groupBy("_stratum").agg(F.count("*").alias("_size"))
    placed = ranked.join(sizes, "_stratum").withColumn(
        # Strata of equal size begin at different points, or their rows would come in bursts.
        "_place", (F.col("_rank") - (F.pmod("_stratum", F.lit(997)) + 0.5) / 997) / F.col("_size"))
    row = number_within(placed.withColumn("_all", F.lit(0)), ["_all"],
                        ["_place", "_stratum"], "_turn")
    total = row.agg(F.count("*")).first()[0]
    at = F.col("_turn") - 1
    shard = F.expr(f"(_turn - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return row.withColumn("_shard", shard).select(
        *(F.col(a).alias(c) for c, a in names.items()),
        F.col("_shard").cast("int").alias("shard"), (at - first).alias("slot"))
