"""Byte-level language model scores by prediction with partial matching (PPM), beside a
word-frequency score of the same texts.

The model is a trie of byte contexts.  A byte seen after the longest known context is
predicted there; otherwise the context pays an escape, estimated from how many different
bytes followed it, and the next shorter context decides among the bytes not excluded by
the longer one.  A shorter context counts a byte once for each longer context that it
stands in (update exclusion).  All byte strings of the training texts count, however rare.
The trie is a table for each length of string, spread over the cluster; a text's strings
are joined with them, so no machine holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomspark.llm.text import slices, word_hashes
from loomspark.session import checkpoint_root, new_run_dir

ORDER = 5                     # longest context, in bytes
END = b"\xff"                 # closes a text, and stands before its first byte
_BLOCK_BYTES = 32_000_000     # texts whose words and strings are looked up together
_SLICE_BYTES = 2_000_000      # texts taken apart at once; bounds the temporary arrays


def _strings(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the lowered texts and their ends: it and the ``order`` bytes before
    it as one number, the byte itself lowest; and the number of bytes of each text.

    Texts are read as words with one space between them.
    """
    words = [b" ".join(t.split()) + END for t in texts]
    data = np.frombuffer(b"".join(END * order + w for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) for w in words])
    code = data.copy()
    for i in range(1, order + 1):
        code[i:] |= data[:-i] << np.uint64(8 * i)
    inside = np.ones(len(code), bool)
    first = np.cumsum(sizes + order) - sizes
    for i in range(1, order + 1):
        inside[first - i] = False
    return code[inside], sizes


def _counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each is learned.  A key may come twice, once with 0."""
    known, n = np.unique(keys[learned], return_counts=True)
    other = np.unique(keys[~learned])
    return np.concatenate([known, other]), np.concatenate([n, np.zeros(len(other), np.int64)])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts in order, and the sums of their counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _written(table: DataFrame, path: str) -> DataFrame:
    """The table, read back from compressed files; checkpoints take several times the room."""
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def string_chances(strings: DataFrame, order: int = ORDER) -> DataFrame:
    """Probability of the last byte of each string after the ``order`` bytes before it.

    ``strings`` has distinct strings as numbers (``code``, the last byte lowest) and how
    often each was learned (``n``, also 0).  Returns ``code, chance``.
    """
    path = new_run_dir(strings.sparkSession, "byte-strings")
    levels = [_written(strings.select("code", F.col("n").alias("times")), f"{path}/{order}")]
    for k in range(order, 0, -1):
        shorter = F.col("code").bitwiseAND(F.lit(2 ** (8 * k) - 1)).alias("code")
        levels.append(_written(levels[-1].groupBy(shorter).agg(
            F.sum((F.col("times") > 0).cast("long")).alias("times")), f"{path}/{k - 1}"))
    chances = None
    for k, level in enumerate(reversed(levels)):
        if k:
            low = F.col("code").bitwiseAND(F.lit(2 ** (8 * k) - 1))
            level = level.withColumn("low", low).join(
                chances.select(F.col("code").alias("low"), F.col("chance").alias("below")), "low")
        else:
            level = level.withColumn("below", F.lit(1 / 256))
        # At most 256 strings share a context, whatever the texts.
        context = Window.partitionBy(F.shiftrightunsigned("code", 8))
        known = F.col("times") > 0
        level = level.select(
            "code", "times", "below", F.sum("times").over(context).alias("sum"),
            F.sum(known.cast("long")).over(context).alias("seen"),
            F.sum(F.when(known, F.col("below")).otherwise(0.0)).over(context).alias("excluded"))
        escape = F.col("seen") / (F.col("sum") + F.col("seen")) / F.greatest(1 - F.col("excluded"), F.lit(1e-12))
        chances = level.select("code", F.when(known, F.col("times") / (F.col("sum") + F.col("seen")))
                               .when(F.col("seen") > 0, escape * F.col("below"))
                               .otherwise(F.col("below")).alias("chance"))
    return chances


def _by_key(blocks: DataFrame, keys: str, counts: str, path: str) -> DataFrame:
    """Every distinct key of all blocks with its count ``n`` and the blocks that it stands in,
    so that the answers find their way back without another shuffle of all questions."""
    pairs = blocks.select("block", F.explode(F.arrays_zip(keys, counts)).alias("pair"))
    return _written(pairs.groupBy(F.col(f"pair.{keys}").alias("key")).agg(
        F.sum(f"pair.{counts}").alias("n"), F.collect_list("block").alias("blocks")), path)


class _Block:
    """Texts on their way to the models: the rows as compressed bytes, for they are shuffled,
    and the distinct words and strings with their counts in the texts to learn from."""

    def __init__(self, schema: pa.Schema, order: int):
        self.order, self.size, self.ends = order, 0, 0
        self.words: list[tuple[np.ndarray, np.ndarray]] = []
        self.strings: list[tuple[np.ndarray, np.ndarray]] = []
        self._packed = pa.BufferOutputStream()
        self._rows = pa.ipc.new_stream(self._packed, schema, options=pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", compression_level=5)))

    def add(self, rows: pa.RecordBatch) -> None:
        self._rows.write_batch(rows)
        self.size += rows["text"].nbytes
        training = ~rows["held_out"].to_numpy(zero_copy_only=False)
        self.ends += int(training.sum())
        for first, texts in slices(rows["text"].to_pylist(), _SLICE_BYTES):
            learned = training[first:first + len(texts)]
            words, at = word_hashes(texts)
            self.words.append(_counted(words, np.repeat(learned, np.diff(at))))
            codes, sizes = _strings(texts, self.order)
            self.strings.append(_counted(codes, np.repeat(learned, sizes)))

    def record(self, number: int) -> pa.RecordBatch:
        self._rows.close()
        one = lambda column: pa.array([column], pa.list_(pa.int64()))
        (words, n), (codes, times) = _merged(self.words), _merged(self.strings)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()),
            "rows": pa.array([self._packed.getvalue().to_pybytes()], pa.binary()),
            "ends": pa.array([self.ends], pa.int64()),
            "word": one(words.view(np.int64)), "n": one(n),
            "code": one(codes.view(np.int64)), "times": one(times)})


def _indexer(order: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = None, 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                number = number or batch["part"][0].as_py() * 2**20
                block = block or _Block(batch.schema, order)
                block.add(batch.slice(i, 500))
                if block.size >= _BLOCK_BYTES:
                    yield block.record(number)
                    block, number = None, number + 1
        if block:
            yield block.record(number)
    return pack


def _scorer(tokens: int, distinct: int, ends: int, order: int):
    scale = np.log10(tokens + 0.1 * (distinct + 1))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        is_word, key, value = (right[c].to_numpy() for c in ("is_word", "key", "value"))
        key = key.view(np.uint64)
        words, logs = pd.Index(key[is_word]), np.log10(value[is_word] + 0.1)
        known = value[is_word] > 0
        strings, chances = pd.Index(key[~is_word]), np.log10(value[~is_word])
        docs, parts = [], []
        for rows in pa.ipc.open_stream(left["rows"][0].as_py()):
            docs.append(rows.select(["doc_id", "held_out"]))
            for _, texts in slices(rows["text"].to_pylist(), _SLICE_BYTES):
                hashes, at = word_hashes(texts)
                at, n = words.get_indexer(hashes), np.diff(at)
                text = np.repeat(np.arange(len(n)), n)
                codes, sizes = _strings(texts, order)
                parts.append((n, np.bincount(text, known[at], len(n)), np.bincount(text, logs[at], len(n)),
                              np.add.reduceat(chances[strings.get_indexer(codes)], np.cumsum(sizes) - sizes)))
        docs = pa.Table.from_batches(docs)
        n, n_known, base, scores = map(np.concatenate, zip(*parts))
        return pa.table({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"],
            "n_tokens": pa.array(n + 1, pa.int64()),
            "n_known": pa.array(n_known.astype(np.int64) + (ends > 0)),
            "train_tokens": pa.array(np.full(len(n), tokens, np.int64)),
            "base_score": pa.array(base + np.log10(ends + 0.1) - (n + 1) * scale),
            "score": pa.array(scores)})
    return score


def language_scores(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text",
                    order: int = ORDER) -> DataFrame:
    """Score whole texts by models learned from the rows where ``held_out`` is false.

    Tokens are the lower-case words and one end per text.  Returns one row per input row:
    ``doc_id, held_out, n_tokens, n_known`` (tokens that occur in training),
    ``train_tokens, base_score`` (log10 probability by word frequency, each count plus
    0.1) and ``score`` (log10 probability by the byte model).  Null, empty and blank texts
    consist of their end.  A null ``held_out`` counts as true.  Null ids and repeated rows
    are scored like any other; other columns are ignored; an empty table gives an empty
    result.  Words are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    path = new_run_dir(spark, "language-scores")
    rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        _indexer(order), "block long, rows binary, ends long, word array<long>, n array<long>, "
        "code array<long>, times array<long>") \
        .write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    words = _by_key(blocks, "word", "n", f"{path}/words")
    strings = _by_key(blocks, "code", "times", f"{path}/strings")
    chances = string_chances(strings.select(F.col("key").alias("code"), "n"), order)
    ends = blocks.agg(F.sum("ends")).first()[0] or 0
    known = words.where("n > 0").agg(F.count("*").alias("distinct"), F.sum("n").alias("sum")).first()
    scorer = _scorer((known["sum"] or 0) + ends, known["distinct"] + (ends > 0), ends, order)
    found = words.select(F.explode("blocks").alias("block"), F.lit(True).alias("is_word"), "key",
                         F.col("n").cast("double").alias("value")).union(
        strings.join(chances.withColumnRenamed("code", "key"), "key").select(
            F.explode("blocks"), F.lit(False), "key", "chance"))
    return blocks.select("block", "rows").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        scorer, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")
