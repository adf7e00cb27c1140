"""Connected components of a link table, by union-find inside each partition
and pointer jumping between partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.session import checkpoint_root


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's links; emits each id with its root."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch["id"].tolist(), batch["up"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    ids = list(parent)
    yield pd.DataFrame({"id": ids, "up": [root(x) for x in ids]}, dtype="int64")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every id that a link joins to a smaller one;
    ``component`` is the smallest id reachable over the links.

    Ids without links, and the smallest id of each component, have no row.
    Each pass merges all links of an id inside one partition, then moves every
    link to its target's own target, so long chains halve.  No task holds a
    component: a partition holds only its share of the links.
    """
    checkpoint_root(links.sparkSession)
    up = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("up")).where("id > up")
    while True:
        forest = up.repartition("id").mapInPandas(_forests, "id long, up long").where("id > up") \
            .distinct().checkpoint()
        nearest = forest.groupBy(F.col("id").alias("up")).agg(F.min("up").alias("next"))
        up = forest.join(nearest, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"),
            F.col("next").isNotNull().alias("moved")).checkpoint()
        state = up.groupBy("id").agg(F.count("*").alias("n"), F.max("moved").alias("moved")) \
            .agg(F.max("n").alias("n"), F.max("moved").alias("moved")).first()
        if not state.moved and (state.n or 0) <= 1:
            return up.select("id", F.col("up").alias("component"))
        up = up.select("id", "up")
