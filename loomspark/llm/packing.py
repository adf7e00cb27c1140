"""Packing token streams into windows that follow the corpus's source mixture.

Every source is a queue of its documents' tokens, cut into small quanta.  A deficit
round-robin serves the queue that is furthest behind its share.  A queue falls behind by
one quantum in even steps from the beginning to the end of the whole, so each quantum's turn
is known without a counter: quanta are sorted by the time they fall due over the cluster, and
a running sum of their lengths gives each token its place.  Each source's
steps begin at an offset of its own, so that small sources do not all fall due together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomspark.llm.tokens import WordEncoder
from loomspark.session import checkpoint_root, new_run_dir

QUANTUM = 256
_SLICE_BYTES = 4_000_000   # of text encoded at once; bounds the temporary arrays
_ENCODED = "doc_id long, queue string, ids binary, length long, part int, row long, start long"
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def _slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts hold about as many bytes as are encoded at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, side="right")))
        yield rows.slice(start, end - start)
        start = end


def _encoder(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sent, row = WordEncoder(path), {}, 0
        end = np.array([end_id], encoder.dtype).tobytes()
        for rows in batches:
            for batch in _slices(rows):
                ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
                lengths, starts = [len(x) // len(end) for x in ids], []
                for queue, n in zip(batch["queue"].to_pylist(), lengths):
                    starts.append(sent.get(queue, 0))
                    sent[queue] = starts[-1] + n
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"], "queue": batch["queue"],
                    "ids": pa.array(ids, pa.binary()), "length": pa.array(lengths, pa.int64()),
                    "part": batch["part"],
                    "row": pa.array(np.arange(row, row + len(ids))),
                    "start": pa.array(starts, pa.int64())})
                row += len(ids)
    return encode


class Sequences:
    """The sequences that a number of tokens fills."""

    def __init__(self, total: int, window: int):
        self.window = window
        # The last tokens fill sequences of falling powers of two, without padding.
        self.ends = [total // window * window]
        for bit in reversed(range(window.bit_length())):
            if total % window >> bit & 1:
                self.ends.append(self.ends[-1] + (1 << bit))

    def sequence(self, at: int) -> tuple[int, int, int]:
        """Number, begin and end of the sequence that holds a position."""
        if at < self.ends[0]:
            k = at // self.window
            return k, k * self.window, (k + 1) * self.window
        i = int(np.searchsorted(self.ends, at, side="right"))
        return self.ends[0] // self.window + i - 1, self.ends[i - 1], self.ends[i]

    def pieces(self, placed: list[dict[str, int]]) -> list[tuple[int, int, int, int]]:
        """Cuts a document whose parts (``offset, at, n``) are placed: offset in the
        document, length, sequence and offset there."""
        spans: list[list[int]] = []      # position in all, offset in the document, length
        for part in placed:
            if spans and spans[-1][0] + spans[-1][2] == part["at"]:
                spans[-1][2] += part["n"]
            else:
                spans.append([part["at"], part["offset"], part["n"]])
        out = []
        for at, offset, left in spans:
            while left:
                number, begin, end = self.sequence(at)
                n = min(left, end - at)
                out.append((offset, n, number, at - begin))
                at, offset, left = at + n, offset + n, left - n
        return out


def _placer(before: dict[int, int]):
    """Running sum of the lengths, from what the slices before hold."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for rows in batches:
            if rows.num_rows:
                at = before[rows["slice"][0].as_py()] if at is None else at
                ends = at + np.cumsum(rows["n"].to_numpy())
                yield pa.RecordBatch.from_pydict({
                    "part": rows["part"], "row": rows["row"], "offset": rows["offset"],
                    "at": pa.array(ends - rows["n"].to_numpy()), "n": rows["n"]})
                at = int(ends[-1])
    return place


def _cutter(sequences: Sequences):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(0, rows.num_rows, 500):
                batch = rows.slice(i, 500)
                row, out, parts = [], [], []
                columns = (batch[c].to_pylist() for c in ("ids", "length", "placed"))
                for k, (ids, length, placed) in enumerate(zip(*columns)):
                    ids = np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4")
                    for piece in sequences.pieces(placed):
                        row.append(k)
                        out.append((*piece, length))
                        parts.append(ids[piece[0]:piece[0] + piece[1]].tobytes())
                start, length, sequence, offset, tokens = zip(*out)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(row)),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids": pa.array(parts, pa.binary()), "doc_tokens": pa.array(tokens, pa.int64()),
                    "sequence_id": pa.array(sequence, pa.int64()),
                    "offset": pa.array(offset, pa.int64())})
    return cut


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
         quantum: int = QUANTUM, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every machine has; ``end_id``
    closes each document.  From one due time to another, every source has its proportion
    of the tokens within one quantum, however many sources there are.  All but the last few
    sequences are full, and those have lengths that are powers of two, so nothing is padded.

    Returns one row per piece of a document: ``doc_id, start`` (its document's ids
    before it), ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset``.  Null and empty texts give the end id alone; null sources
    form one queue; null ids and repeated rows are packed like any other; an empty table
    gives an empty result.
    """
    if window % quantum:
        raise ValueError("the window must be a multiple of the quantum")
    spark = docs.sparkSession
    checkpoint_root(spark)
    # A null source differs from every text.
    queue = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    encoded = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.col(text_col).alias("text"), queue.alias("queue"),
                          F.spark_partition_id().alias("part")) \
        .mapInArrow(_encoder(tokenizer, end_id), _ENCODED).checkpoint()
    sums = encoded.groupBy("queue", "part").agg(
        F.sum("length").alias("tokens"))
    whole = Window.partitionBy("queue")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size: it is sent to all tasks only while small.
    path = new_run_dir(spark, "packing")
    sums.select("queue", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"),
                F.sum("tokens").over(whole).alias("total")).write.parquet(path)
    rows = encoded.select("queue", "part", "row", "start", "length") \
        .join(spark.read.parquet(path), ["queue", "part"]) \
        .select("queue", "part", "row", "total", (F.col("start") + F.col("base")).alias("a"),
                (F.col("start") + F.col("base") + F.col("length")).alias("b"))
    step = F.lit(quantum).cast("long")
    begin, end = F.col("j") * step, F.least((F.col("j") + 1) * step, "total")
    offset = (F.pmod(F.xxhash64("queue"), F.lit(2**20)) + 0.5) / 2**20
    ordered = rows.withColumn("j", F.explode(F.sequence(F.floor(F.col("a") / step), F.floor((F.col("b") - 1) / step)))) \
        .select("queue", "part", "row", ((begin + offset * (end - begin)) / F.col("total")).alias("due"),
                F.greatest("a", begin).alias("from"), F.greatest("a", begin) - F.col("a"),
                F.least("b", end) - F.greatest("a", begin)) \
        .toDF("queue", "part", "row", "due", "from", "offset", "n").orderBy("due", "queue", "from") \
        .select("part", "row", "offset", "n", F.spark_partition_id().alias("slice")).checkpoint()
    slices, total = {}, 0
    for r in ordered.groupBy("slice").agg(F.sum("n").alias("n")).orderBy("slice").collect():
        slices[r.slice], total = total, total + r.n
    placed = ordered.mapInArrow(_placer(slices), "part int, row long, offset long, at long, n long") \
        .groupBy("part", "row").agg(F.array_sort(F.collect_list(F.struct("offset", "at", "n"))).alias("placed"))
    return encoded.select("doc_id", "ids", "length", "part", "row").join(placed, ["part", "row"]) \
        .select("doc_id", "ids", "length", "placed").mapInArrow(_cutter(Sequences(total, window)), _PIECES)
