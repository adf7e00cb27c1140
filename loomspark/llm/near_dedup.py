"""Near-duplicate groups by SuperMinHash signatures, banding, verification on
full shingle sets and union-find.

1. Each text becomes a set of distinct five-word shingles.  Texts with equal sets
   form a class, and only its smallest id goes on.
2. Signatures are cut into 32 bands of 4 ranks.  Two sets of similarity 0.75 share
   no band with probability 5e-6.
3. Rows with one band key are sorted by id over as many tasks as it takes, and each
   is paired with the one before it.  Only rows that share a key go on, and only
   their texts are kept.  Pairs are compared on full sets.
4. What these links leave apart is searched exactly: in each band key whose rows
   still lie in several groups, the rows outside its largest group meet all its
   rows, in blocks.  Two rows alone in a key were a pair already.  Full sets travel
   with the rows: sketches discard unlike pairs inside the task, the rest are compared
   there, and only links that join two groups come out.

So neither copies nor near misses turn into all pairs, and a hot band key never
lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.llm.components import connected_components
from loomspark.llm.signatures import band_keys, signatures, sketches
from loomspark.llm.text import shingle_sets, slices
from loomspark.session import checkpoint_root

BLOCK_ROWS = 2048      # rows of one band key compared in one step, on average at most
BLOCK_SHINGLES = 4_000_000   # and the shingles they hold
NO_ID = -2**63         # stands for a null id inside the operator
# Sketches of 128 ranks estimate a similarity of 0.75 below this with probability 1e-6.
SKETCH_FLOOR = 0.56


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            ranks = signatures(sets)
            some = np.array([len(s) > 0 for s in sets])
            keys, marks = band_keys(ranks), sketches(ranks)
            yield pd.DataFrame({
                "doc_id": ids[first:first + len(texts)],
                "n_shingles": [len(s) for s in sets],
                "set_key": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": [k if ok else None for k, ok in zip(keys, some)],
                "sketch": [m.tobytes() if ok else None for m, ok in zip(marks, some)]})


def _crowded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose band key another row has too, each with the id before it in that key.

    Input is sorted by key.  The first and the last row always stay, as their keys may go
    on in other partitions.
    """
    last, shares = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = pd.concat([last, batch.assign(before=NO_ID)])
        key, doc, before = (rows[c].to_numpy(copy=True) for c in ("key", "doc_id", "before"))
        same = key[1:] == key[:-1]
        new = same & (doc[1:] != doc[:-1])
        before[1:][new] = doc[:-1][new]
        rows["before"] = before
        kept = np.append(shares, same)
        yield rows[:-1][kept[:-1] | same]
        last, shares = rows.tail(1), kept[-1]
    if last is not None:
        yield last


def _verifier(percent: int):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A text often stands in many pairs; its set is built once per batch.
            at, texts = pd.factorize(pd.concat([batch["text_a"], batch["text_b"]]))
            sets = [s for _, part in slices(texts) for s in shingle_sets(part)]
            kept = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(at[:len(batch)], at[len(batch):])):
                x, y = sets[x], sets[y]
                small, large = sorted((len(x), len(y)))
                if 100 * small >= percent * large:
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    kept[i] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.loc[kept, ["a", "b"]]
    return verify


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInPandas(_verifier(percent), "a long, b long")


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, texts in slices(batch["text"]):
            found = [s.tobytes() for s in shingle_sets(texts)]
            yield pd.DataFrame({"set_key": [blake2b(s, digest_size=16).digest() for s in found],
                                "shingles": found})


def _joining(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between rows of one block that lie in different groups.

    Each row marked ``rest`` meets all others.  Groups merge as links are found, so
    there are fewer links than rows.
    """
    rest = rows["rest"].to_numpy()
    everyone, seekers = np.flatnonzero(~rest), np.flatnonzero(rest)
    marks = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    doc, (group, _) = rows["doc_id"].to_numpy(), pd.factorize(rows["component"])
    size = rows["shingles"].str.len().to_numpy() // 8
    end = np.cumsum(size)
    places, found = None, []
    for i in seekers:
        others = everyone[group[everyone] != group[i]]
        alike = (100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i]))
        others = others[alike]
        others = others[(marks[others] == marks[i]).mean(axis=1) >= SKETCH_FLOOR]
        if not len(others):
            continue
        if places is None:
            hashes = np.frombuffer(b"".join(rows["shingles"]), np.uint64)
            places, known = pd.factorize(hashes)
            mine = np.zeros(len(known), bool)
        own = places[end[i] - size[i]:end[i]]
        mine[own] = True
        both = np.array([np.count_nonzero(mine[places[end[j] - size[j]:end[j]]]) for j in others])
        mine[own] = False
        for j in others[100 * both >= percent * (size[others] + size[i] - both)]:
            if group[j] != group[i]:
                found.append((doc[i], doc[j]))
                group[group == group[j]] = group[i]
    return found


def _across(percent: int):
    """Searches blocks for links.  Input is sorted by block, and the rows of the block
    that a batch ends in wait for the next batch."""
    cut = ["key", "row_block", "rest_block"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, block in rows.groupby(cut, sort=False)
                 for link in _joining(block, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            if not len(batch):
                continue
            ends = (batch[cut] == batch[cut].iloc[-1]).all(axis=1)
            if waiting and (not ends.all() or (waiting[-1][cut].iloc[-1] != batch[cut].iloc[-1]).any()):
                yield links(pd.concat([*waiting, batch[~ends]]))
                waiting = []
            elif not waiting:
                yield links(batch[~ends])
            waiting.append(batch[ends])
        if waiting:
            yield links(pd.concat(waiting))
    return search


def _left_apart(crowded: DataFrame, classes: DataFrame, groups: DataFrame, texts: DataFrame,
                percent: int) -> DataFrame:
    """Links between rows that share a band key and lie in different groups.

    Where a key has two rows and they were neighbours, they have been compared already.
    """
    known = crowded.join(classes.select("class", "n_shingles"), "class") \
        .join(groups, crowded.doc_id == groups.id, "left") \
        .select("key", "class", "doc_id", "n_shingles", "before",
                F.coalesce("component", "doc_id").alias("component"))
    counted = known.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
        F.count("before").alias("compared"))
    blocks = lambda n, shingles: F.ceil(
        F.greatest(n / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")
    spread = counted.groupBy("key").agg(
        F.sum("n").alias("rows"), F.sum("shingles").alias("all"), F.sum("compared").alias("compared"),
        F.max(F.struct("n", "component", "shingles")).alias("largest")) \
        .where("rows > largest.n AND NOT (rows = 2 AND compared = 1)") \
        .select("key", F.col("largest.component").alias("main"),
                blocks(F.col("rows"), F.col("all")).alias("row_blocks"),
                blocks(F.col("rows") - F.col("largest.n"),
                       F.col("all") - F.col("largest.shingles")).alias("rest_blocks"))
    rows = known.join(spread, "key").checkpoint()
    wanted = rows.select("doc_id").distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").select("text") \
        .mapInPandas(_sets, "set_key binary, shingles binary") \
        .groupBy("set_key").agg(F.any_value("shingles").alias("shingles"))
    full = rows.join(sets.join(classes.select("set_key", "sketch", "class"), "set_key"), "class")
    spot = F.xxhash64("doc_id")
    is_rest = F.col("component") != F.col("main")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda rest, row, other: F.struct(
        F.lit(rest).alias("rest"), row.cast("int").alias("row_block"),
        other.cast("int").alias("rest_block"))
    every = F.transform(upto("rest_blocks"), lambda b: place(False, F.pmod(spot, "row_blocks"), b))
    seeking = F.transform(upto("row_blocks"), lambda b: place(True, b, F.pmod(spot, "rest_blocks")))
    cut = ["key", "row_block", "rest_block"]
    return full.select("key", "doc_id", "component", "sketch", "shingles", F.inline(
            F.when(is_rest, F.concat(every, seeking)).otherwise(every))) \
        .repartition(*cut).sortWithinPartitions(*cut) \
        .mapInPandas(_across(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of at least ``percent`` %.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the row
    that stands for its group.  Null, empty and blank texts have no shingles and are
    linked with nothing.  Rows without an id are never linked: their component is null
    and they are kept.  Rows that repeat an id share its component and mark.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col(text_col).alias("text"))
    signed = texts.mapInPandas(
        _signed, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary") \
        .checkpoint()
    # Equal sets have equal bands and sketches.
    classes = signed.where((F.col("n_shingles") > 0) & (F.col("doc_id") != NO_ID)) \
        .groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")) \
        .withColumn("class", F.monotonically_increasing_id()).checkpoint()
    banded = classes.select(F.explode("bands").alias("key"), F.col("first_id").alias("doc_id"), "class")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    crowded = banded.repartitionByRange(n, "key", "doc_id").sortWithinPartitions("key", "doc_id") \
        .mapInPandas(_crowded, "key long, doc_id long, class long, before long") \
        .withColumn("before", F.nullif("before", F.lit(NO_ID))).checkpoint()
    near = crowded.where("before IS NOT NULL") \
        .select(F.col("before").alias("a"), F.col("doc_id").alias("b")).distinct()
    # All comparisons are between texts that share a band key with another.
    texts = texts.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    links = verified(near, texts, percent).checkpoint()
    groups = connected_components(links)
    more = _left_apart(crowded, classes, groups, texts, percent)
    # Each id linked to its group's smallest stands for all links found before.
    known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.unionByName(more))
    named = classes.join(groups, classes.first_id == groups.id, "left") \
        .select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    doc = F.nullif("doc_id", F.lit(NO_ID))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(doc)
    return out.select(doc.alias("doc_id"), "n_shingles",
                      F.when(doc.isNotNull(), component).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
