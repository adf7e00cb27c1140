"""Groups of ids that links connect, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.session import checkpoint_root


def _contracted(links: DataFrame) -> DataFrame:
    """One pass over links ``id, up``: every id moves to the smallest one around it.

    First the larger neighbours of each id are linked to its smallest neighbour, then the
    smaller ones.  Links stay as many at most, and chains shorten by a constant factor.
    """
    both = links.unionByName(links.select(F.col("up").alias("id"), F.col("id").alias("up")))
    lowest = lambda rows: rows.groupBy("id").agg(F.min("up").alias("low"))
    larger = both.where("up > id").join(lowest(both), "id") \
        .select(F.col("up").alias("id"), F.least("id", "low").alias("up")).distinct()
    found = lowest(larger)
    smaller = larger.join(found, "id").where("up > low").select(F.col("up").alias("id"), F.col("low").alias("up"))
    return smaller.unionByName(found.select("id", F.col("low").alias("up"))).distinct()


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, group_id`` for every id that is linked, directly or not, with a smaller one.

    ``group_id`` is the smallest id of the group.  Passes repeat until no link changes,
    each written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("up")) \
        .distinct().checkpoint()
    state, before = None, ()
    while state != before:
        links, before = _contracted(links).checkpoint(), state
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "up").cast("decimal(38,0)"))).first())
    return links.select("id", F.col("up").alias("group_id"))
