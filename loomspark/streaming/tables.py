"""Keyed tables kept current while records stream in.

A streaming aggregation holds, per key, the latest record by an arrival
order (``max_by`` over an order struct) in the checkpointed state store;
state never expires.  After every micro-batch the changed rows are published
as a layer (see ``streaming.layers``: per-batch changes plus a periodic full
snapshot, each published once, so a restart never duplicates).  The readable
table is available after each batch; ``read_table_state`` reads the same
table from the stream's state store instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomspark.streaming.layers import DEFAULT_COMPACT_EVERY, publish_layer, read_layers


def maintain_table(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str], table_path: str, checkpoint: str, *,
                   available_now: bool = True,
                   compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start a query keeping ``table_path`` equal to the latest row per key."""
    payload = [c for c in columns if c not in keys]
    agg = stream.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
    rows = agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_layer(batch, table_path, batch_id, keys, columns, compact_every)

    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table(spark: SparkSession, table_path: str, keys: Sequence[str],
               columns: Sequence[str]) -> DataFrame:
    """The maintained table as of the last published batch: one row per key."""
    table = read_layers(spark, table_path, keys, columns)
    if table is None:
        raise FileNotFoundError(f"no batch of {table_path} has been published yet")
    return table


def read_table_state(spark: SparkSession, checkpoint: str, keys: Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """The maintained table read straight from the stream's state store.

    Uses the state data source over the query's checkpoint (the last
    committed batch), the counterpart of a queryable key-value store: no
    published folders are read.  The aggregate's state holds the latest
    record first, then its arrival order.
    """
    state = spark.read.format("statestore").load(checkpoint)
    value_fields = state.schema["value"].dataType.fieldNames()
    latest = F.col("value").getField(value_fields[0])
    out = {c: F.col("key").getField(c) for c in keys}
    out.update({c: latest.getField(c) for c in columns if c not in keys})
    return state.select(*[out[c].alias(c) for c in columns])
