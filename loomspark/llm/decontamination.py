"""Passages of benchmark items in documents, found by winnowing.

A text's fingerprint is the lowest hash among the short word sequences (grams) of each
span as long as the shortest window to be found.  It depends on the span alone, so two
texts that share a span share its fingerprint, and no shared window is missed.

1. Fingerprints of documents are joined with those of the benchmark.
2. Around each hit, the document's windows that hold the gram are joined with the windows
   of the items, which extends a hit to all words that both texts share.

Windows of ten words share grams of five.  Where the benchmark has items of fewer words,
each such item is one window, and shorter spans or grams are added for its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.llm.text import mix, slices, word_hashes
from loomspark.session import new_run_dir

WINDOW = 10
GRAM = 5
_NO_ID = -2**63         # stands for a null id inside the operator
# Words consist of digits, letters and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_PLACES = np.random.default_rng(13).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """Hashed words of several texts in one array."""

    def __init__(self, texts: list[bytes]):
        self.hashes, self.at = word_hashes(texts, _BETWEEN)
        self.counts = np.diff(self.at)
        self._left = np.repeat(self.at[1:], self.counts) - np.arange(len(self.hashes))

    def holds(self, size: int | np.ndarray) -> np.ndarray:
        """Whether so many words of one text begin at each place."""
        return self._left >= size

    def grams(self, size: int) -> np.ndarray:
        """Hash of the words that begin at each place; noise where the text ends before."""
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = np.full(len(self.hashes), size, np.uint64)
        for i in range(size):
            total += padded[i:i + len(total)] * _PLACES[i]
        return mix(total)

    def fingerprints(self, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a span's lowest gram changes, and its hash."""
        grams = np.concatenate([self.grams(gram), np.zeros(span, np.uint64)])
        lowest = grams[:len(self.hashes)].copy()
        for i in range(1, span - gram + 1):
            np.minimum(lowest, grams[i:i + len(lowest)], out=lowest)
        new = np.r_[True, lowest[1:] != lowest[:-1]][:len(lowest)]
        new[self.at[:-1][self.counts > 0]] = True
        found = np.flatnonzero(new & self.holds(span))
        return found, lowest[found]

    def lists(self, places: np.ndarray, values: np.ndarray) -> pa.ListArray:
        """The values as one list per text, by their ascending places."""
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, self.at), pa.int32()),
                                        pa.array(values.astype(np.int64, copy=False)))


def spans(sizes: list[int], gram: int = GRAM) -> dict[int, int]:
    """For each length of gram, the shortest window among those that it serves."""
    found = {n: n for n in sizes if n < gram}
    if long := [n for n in sizes if n >= gram]:
        found[gram] = min(long)
    return found


def _all_fingerprints(words: Words, sizes: list[int]) -> pa.ListArray:
    found = [words.fingerprints(gram, span) for gram, span in spans(sizes).items()]
    places, prints = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(places, kind="stable")
    return words.lists(places[order], prints[order].view(np.int64))


def _printer(sizes: list[int]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"].to_pylist()):
                words, rows = Words(texts), batch.slice(first, len(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "version": rows["version"],
                    "n_words": pa.array(words.counts.astype(np.int64)),
                    "prints": _all_fingerprints(words, sizes)})
    return scan


def _item_windows(window: int):
    """Every window of each item with its length; an item of fewer words is one window."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"].to_pylist()):
                words = Words(texts)
                size = np.repeat(np.minimum(words.counts, window), words.counts)
                places = np.flatnonzero(words.holds(size))
                hashes = np.zeros(len(size), np.uint64)
                for n in set(size.tolist()):
                    hashes[size == n] = words.grams(n)[size == n]
                item = np.repeat(np.arange(len(texts)), words.counts)[places]
                yield pa.RecordBatch.from_pydict({
                    "item_id": batch["item_id"].slice(first, len(texts)).take(pa.array(item)),
                    "size": pa.array(size[places].astype(np.int32)),
                    "window": pa.array(hashes[places].view(np.int64))})
    return scan


def _extender(sizes: list[int]):
    """Windows of each document around the grams that it shares with the benchmark."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch["shared"].to_pylist()
            for first, texts in slices(batch["text"].to_pylist()):
                words, rows = Words(texts), batch.slice(first, len(texts))
                prints = np.unique(np.array([h for x in shared[first:first + len(texts)] for h in x], np.int64))
                grams = {n: np.isin(words.grams(n).view(np.int64), prints) & words.holds(n) for n in spans(sizes)}
                places, size, hashes = [], [], []
                for n in sizes:
                    hit = grams[min(n, GRAM)]
                    near = hit.copy()
                    for i in range(1, n - min(n, GRAM) + 1):
                        near[:-i] |= hit[i:]
                    found = np.flatnonzero(near & words.holds(n))
                    places.append(found)
                    size.append(np.full(len(found), n))
                    hashes.append(words.grams(n)[found])
                places, size, hashes = map(np.concatenate, (places, size, hashes))
                order = np.argsort(places, kind="stable")
                places, size, hashes = places[order], size[order], hashes[order].view(np.int64)
                own = places - np.repeat(words.at[:-1], words.counts)[places]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "version": rows["version"], "place": words.lists(places, own),
                    "size": words.lists(places, size), "window": words.lists(places, hashes)})
    return scan


# Words that lie in any of the sorted spans.
_COVERED = """aggregate(array_sort(collect_set(struct(place, place + size as end))),
    struct(0L as n, -1L as upto),
    (sum, s) -> struct(sum.n + greatest(0L, s.end - greatest(s.place, sum.upto)) as n, greatest(sum.upto, s.end) as upto),
    sum -> sum.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Find every passage of ``window`` words or more that documents share with items.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
    An item of fewer words than a window counts where it occurs whole.  Returns one row per
    input row: ``doc_id, n_words, n_hit`` (words inside shared passages) and ``items``, the
    sorted ids (as text) of the items that share one.

    Null, empty and blank texts have no words, in documents and in items.  Rows that repeat
    an id are looked at one by one.  An item without an id marks words but is not listed.
    Other columns are ignored; an empty table gives an empty result, and with an empty
    benchmark nothing is shared.  Words and windows are compared by 64-bit hashes.
    """
    path = new_run_dir(docs.sparkSession, "contamination")
    spark = docs.sparkSession
    # Tables that are written have a known size: Spark sends them to all tasks only while small.
    benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_item_windows(window), "item_id string, size int, window long") \
        .distinct().write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect()) or [window]
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                        F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    texts.mapInArrow(_printer(sizes), "doc_id long, version long, n_words long, prints array<long>") \
        .write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    items = benchmark.select(F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("version"),
                             F.col(text_col).alias("text"))
    items.mapInArrow(_printer(sizes), "doc_id long, version long, n_words long, prints array<long>") \
        .select(F.explode("prints").alias("print")).distinct().write.parquet(f"{path}/prints")

    documents.select("doc_id", "version", F.explode("prints").alias("print")) \
        .join(spark.read.parquet(f"{path}/prints"), "print") \
        .groupBy("doc_id", "version").agg(F.collect_set("print").alias("shared")).write.parquet(f"{path}/shared")
    around = texts.join(spark.read.parquet(f"{path}/shared"), ["doc_id", "version"]) \
        .mapInArrow(_extender(sizes), "doc_id long, version long, place array<long>, size array<long>, "
                                      "window array<long>") \
        .select("doc_id", "version", F.inline(F.arrays_zip("place", "size", "window")))
    around.join(windows.select("window").distinct(), "window", "left_semi").write.parquet(f"{path}/passages")
    passages = spark.read.parquet(f"{path}/passages")
    hits = passages.groupBy("doc_id", "version").agg(F.expr(_COVERED).alias("n_hit"))
    named = passages.select("doc_id", "version", "window").distinct().join(windows, "window") \
        .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return documents.join(hits.join(named, ["doc_id", "version"]), ["doc_id", "version"], "left").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
