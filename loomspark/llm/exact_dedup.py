"""Exact duplicates by sorting content.

Spark samples splitters and range-partitions the normalised texts, sorts each
partition externally, and each row is compared in full with its neighbour.  The
sampled key is a short prefix, a hash and the id, so splitters stay small however
long texts are, and a text with very many copies spans as many tasks as it needs.
At most two runs of equal texts per partition can go on in the next one; a small
table of those joins them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomspark.session import checkpoint_root

PREFIX = 24
_RUNS = ("doc_id long, text_sha256 string, part int, first_id long, last_id long, size long, "
         "head boolean, tail boolean, edge boolean")


def normalised(text_col: str) -> Column:
    """The text with A-Z in lower case; null as empty."""
    text = F.coalesce(text_col, F.lit(""))
    # lower() is much faster than translate(), and the same on text of ASCII alone.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pc.ascii_lower(batch["body"])], ["doc_id", "body"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emits each id with the run of equal neighbours it stands in."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("part", pa.int32()),
                        ("first_id", pa.int64()), ("last_id", pa.int64()), ("size", pa.int64()),
                        ("head", pa.bool_()), ("tail", pa.bool_()), ("edge", pa.bool_())])
    text, ids, part, edge, done = None, [], 0, True, []

    def close_run(edge: bool) -> None:
        key = sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        n = len(ids)
        done.extend((doc, key, part, ids[0], ids[-1], n, i == 0, i == n - 1, edge)
                    for i, doc in enumerate(ids))

    for batch in (rows.slice(i, 1000) for rows in batches for i in range(0, rows.num_rows, 1000)):
        for doc, body, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "body", "part"))):
            if body != text:
                if ids:
                    close_run(edge)
                    edge = False
                text, ids = body, []
            ids.append(doc)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)],
                                             schema=schema)
            done.clear()
    if ids:
        close_run(True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)],
                                         schema=schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Find texts that are identical after lower-casing A-Z, and the row to keep.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    ``keep`` is ``smallest`` or ``largest``: which id of a group stays.  Exactly one row
    of each group is kept, also where rows repeat an id.  A null text counts as empty; a
    null id stays only where its group has no other.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    spark = docs.sparkSession
    checkpoint_root(spark)
    largest = keep == "largest"
    no_id = F.lit(-2**63 if largest else 2**63 - 1)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("body")) \
        .mapInArrow(_lowered, "doc_id long, body string")
    order = [F.substring("body", 1, PREFIX), F.xxhash64("body")]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = rows.repartitionByRange(n, *order, "doc_id") \
        .sortWithinPartitions(*order, "body", "doc_id") \
        .select("doc_id", "body", F.spark_partition_id().alias("part")) \
        .mapInArrow(_compared, _RUNS).checkpoint()

    # At most two rows per partition.
    ends = runs.where("edge and head").select("text_sha256", "part", "first_id", "last_id", "size")
    group = Window.partitionBy("text_sha256")
    best = F.max(F.struct("last_id", "part")) if largest else F.min(F.struct("first_id", "part"))
    joined = ends.select("text_sha256", "part", best.over(group).alias("best"),
                         F.sum("size").over(group).alias("total"))
    end = "last_id" if largest else "first_id"
    keep_id = F.coalesce(F.col("best").getField(end), F.col(end))
    stands = F.col("tail" if largest else "head") & \
        (F.col("best").isNull() | (F.col("best.part") == F.col("part")))
    return runs.join(joined, ["text_sha256", "part"], "left").select(
        F.nullif("doc_id", no_id).alias("doc_id"),
        F.nullif(keep_id, no_id).alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        stands.alias("kept"), "text_sha256")
