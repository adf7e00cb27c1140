"""Alignment of two tokenizers over whole texts, and how often their tokens meet.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the text
is cut into groups, and all tokens inside a group are linked with each other.  The common
ends are found by a galloping intersection: each end of the shorter list is looked for in
the longer one, first in doubling steps from the last hit on and then by halving.  The
indices of two neighbouring hits slice both lists into the tokens of one group.

A single space between two other characters ends a token in both, so texts are cut there
first, and each distinct stretch is encoded and aligned once per worker process.  Links
are counted over the corpus as a table of id pairs spread over the cluster; blocks of texts
are joined with it for their scores.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loomspark.session import checkpoint_root, new_run_dir

_KEPT_STRETCHES = 700_000     # remembered per process
_BLOCK_BYTES = 8_000_000      # texts that are scored together
_STRETCH = re.compile(r"(?<=\S) (?=\S)")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def common_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Index pairs of the values that two strictly ascending lists share."""
    if len(a) > len(b):
        return [(i, j) for j, i in common_ends(b, a)]
    found, low, last = [], 0, len(b)
    for i, end in enumerate(a):
        step = 1
        while low + step < last and b[low + step] < end:
            step *= 2
        low = bisect_left(b, end, low + step // 2, min(low + step + 1, last))
        if low == last:
            break
        if b[low] == end:
            found.append((i, low))
    return found


def _unicode_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns stretches of text that begin with a space, and remembers them by number."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # a task has one core
        self._a = Tokenizer.from_file(byte_tokenizer)
        self._a.encode_special_tokens = True
        value = _unicode_bytes()
        self._a_bytes = {i: bytes(map(value.__getitem__, t)) if all(c in value for c in t) else t.encode()
                         for t, i in self._a.get_vocab(with_added_tokens=True).items()}
        self._b = SentencePieceProcessor(model_file=piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the model has pieces that span words")
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []          # null where a tokenizer changes the text
        self.counts = array("q")                    # tokens of both, groups and links of each
        self.pairs, self.times, self.first = array("q"), array("q"), array("q", [0])

    def _learn(self, parts: list[str]) -> None:
        texts = [" " + p for p in parts]
        b_all = self._b.encode(parts, num_threads=1)
        for text, part, found, b in zip(texts, parts, self._a.encode_batch_fast(texts, add_special_tokens=False), b_all):
            a, data = found.ids, text.encode("utf-8", "surrogatepass")
            a_bytes, b_bytes = [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
            self.number[part] = len(self.groups)
            if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
                self.groups.append(None)
                self.counts.extend((0, 0, 0, 0))
                self.first.append(len(self.pairs))
                continue
            shown, links, pairs, i, j = [], 0, {}, 0, 0
            for x, y in common_ends(list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))):
                if x == i and y == j:       # most groups are one token of each
                    shown.append(f"{a[i]}|{b[j]}")
                    links += 1
                    pair = a[i] << 32 | b[j]
                    pairs[pair] = pairs.get(pair, 0) + 1
                else:
                    own, other = a[i:x + 1], b[j:y + 1]
                    shown.append(f"{','.join(map(str, own))}|{','.join(map(str, other))}")
                    links += len(own) * len(other)
                    # In a long group the same ids often repeat.
                    few = len(own) * len(other) <= 64
                    other = [(m, 1) for m in other] if few else Counter(other).items()
                    for k, n in ((k, 1) for k in own) if few else Counter(own).items():
                        for m, times in other:
                            pair = k << 32 | m
                            pairs[pair] = pairs.get(pair, 0) + n * times
                i, j = x + 1, y + 1
            self.groups.append(";".join(shown))
            self.counts.extend((len(a), len(b), len(shown), links))
            self.pairs.extend(pairs)
            self.times.extend(pairs.values())
            self.first.append(len(self.pairs))

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The stretches of each text without their first space; none for an empty text."""
        if len(self.groups) > _KEPT_STRETCHES:
            self._forget()
        found = [_STRETCH.split(t) if t else [] for t in texts]
        self._learn(list(set().union(*found) - self.number.keys()))
        return found


@cache
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """The aligner of two files, with its stretches kept from one task of a worker to the next."""
    return Aligner(byte_tokenizer, piece_model)


def _summed(row: np.ndarray, key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adds up what stands under one row and key; sorted by both."""
    order = np.lexsort((key, row))
    row, key, times = row[order], key[order], times[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])][:len(row)])
    return row[first], key[first], np.add.reduceat(times, first) if len(first) else times


def _links(known: Aligner, texts: list[str | None], with_groups: bool) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Columns of each text, and row, id pair and occurrences of its links."""
    split = known.split(texts)
    sizes = np.array([len(s) for s in split])
    at = np.fromiter((known.number[p] for s in split for p in s), np.int64, sizes.sum())
    shown = [[known.groups[known.number[p]] for p in s] for s in split]
    good = np.array([None not in s for s in shown])
    shown = [";".join(s) if ok and s else "" for s, ok in zip(shown, good)]
    row = np.repeat(np.arange(len(texts)), sizes)
    at, row = at[good[row]], row[good[row]]
    per = np.frombuffer(known.counts, np.int64).reshape(-1, 4) if known.counts else np.empty((0, 4), np.int64)
    columns = {name: np.bincount(row, per[at, i], len(texts)).astype(np.int64) for i, name in enumerate(_COUNTS)}
    columns["groups_sha256"] = [sha256(s.encode()).hexdigest() if s else "" for s in shown]
    if with_groups:
        columns["groups"] = shown
    row, at, times = _summed(row, at, np.ones(len(at), np.int64))
    first = np.frombuffer(known.first, np.int64)
    n = first[at + 1] - first[at]
    inside = np.arange(n.sum()) + np.repeat(first[at] - (np.cumsum(n) - n), n)
    pairs, each = (np.frombuffer(x, np.int64) if x else np.empty(0, np.int64) for x in (known.pairs, known.times))
    return columns, *_summed(np.repeat(row, n), pairs[inside], np.repeat(times, n) * each[inside])


def _linker(byte_tokenizer: str, piece_model: str, with_groups: bool):
    """Packs blocks of texts: rows and their links as compressed bytes, and each id pair
    with the number of the block's texts that hold it linked."""
    def packed(table: pa.Table) -> bytes:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        return out.getvalue().to_pybytes()

    def block(parts: list[tuple], part: int, number: int) -> pa.RecordBatch:
        before = np.cumsum([0, *(len(p[0]["doc_id"]) for p in parts)])
        row = np.concatenate([p[1] + n for p, n in zip(parts, before)])
        pairs, at = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
        docs = pa.concat_tables([pa.table(p[0]) for p in parts])
        links = pa.table({"row": row.astype(np.int32), "pair": at.astype(np.int32),
                          "times": np.concatenate([p[3] for p in parts])})
        one = lambda column: pa.array([column], pa.list_(pa.int64()))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([part * 2**20 + number], pa.int64()), "rows": pa.array([packed(docs)], pa.binary()),
            "links": pa.array([packed(links)], pa.binary()),
            "pair": one(pairs), "docs": one(np.bincount(at, minlength=len(pairs)))})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, size, number, part = aligner(byte_tokenizer, piece_model), [], 0, 0, 0
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                rows = batch.slice(i, 200)
                part = rows["part"][0].as_py()
                columns, *links = _links(known, rows["text"].to_pylist(), with_groups)
                parts.append(({"doc_id": rows["doc_id"]} | columns, *links))
                size += rows["text"].nbytes
                if size >= _BLOCK_BYTES:
                    yield block(parts, part, number)
                    parts, size, number = [], 0, number + 1
        if parts:
            yield block(parts, part, number)
    return link


def _scored(left: pa.Table, right: pa.Table) -> pa.Table:
    docs, links = (pa.ipc.open_stream(left[c][0].as_py()).read_all() for c in ("rows", "links"))
    order = np.argsort(right["pair"].to_numpy())
    held, best = right["held"].to_numpy()[order], right["best"].to_numpy()[order]
    row, pair, times = (links[c].to_numpy() for c in ("row", "pair", "times"))
    total = lambda each: pa.array(np.bincount(row, times * each[pair], len(docs)).astype(np.int64))
    columns = {c: docs[c] for c in docs.column_names}
    return pa.table(columns | {"n_best": total(best), "count_sum": total(held)})


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
                     text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """Align a byte-level tokenizer (A) with a piece model (B) over every whole text.

    Both read the text after one space.  Files are looked up on every machine.  Returns one
    row per input row: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links`` (token pairs
    within a group), ``groups_sha256`` (digest of the groups), ``n_best`` (links whose id
    pair is linked in more texts than any other of its A id, ties included) and
    ``count_sum`` (over links, the number of texts that hold the pair linked).
    ``with_groups`` adds the ``groups`` themselves as text: ids of A, ``|``, ids of B, with
    commas between ids and semicolons between groups.

    Null and empty texts, and texts that a tokenizer changes, have no tokens, zeros and an
    empty digest.  Null ids and repeated rows count like any other; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_run_dir(spark, "alignment")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                F.spark_partition_id().alias("part")) \
        .mapInArrow(_linker(byte_tokenizer, piece_model, with_groups),
                    "block long, rows binary, links binary, pair array<long>, docs array<long>") \
        .write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    pairs = spark.read.parquet(path).select("block", F.inline(F.arrays_zip("pair", "docs")))
    a_id = F.shiftright("pair", 32).alias("a")
    held = pairs.groupBy("pair").agg(F.sum("docs").alias("held")).checkpoint()
    most = held.groupBy(a_id).agg(F.max("held").alias("most"))
    marked = held.withColumn("a", a_id).join(most, "a") \
        .select("pair", "held", (F.col("held") == F.col("most")).cast("long").alias("best"))
    shown = ", groups string" if with_groups else ""
    return blocks.select("block", "rows", "links").groupBy("block") \
        .cogroup(pairs.select("block", "pair").join(marked, "pair").groupBy("block")) \
        .applyInArrow(_scored, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
                      + f", groups_sha256 string{shown}, n_best long, count_sum long")
