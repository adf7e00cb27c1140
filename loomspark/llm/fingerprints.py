"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every five-word shingle is hashed once.  The top bits of the hash name one of 128 bins
and the rest is its rank; a bin keeps its lowest rank.  An empty bin copies a filled one,
looked for at places that depend on the empty bin alone, so that two texts borrow alike
(optimal densification).  A fingerprint keeps the lowest four bits of every bin as one
hexadecimal digit, and likeness is corrected for digits that agree by chance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.operators.ordering import number_within
from loomspark.session import checkpoint_root

BINS = 128
_SHINGLE_WORDS = 5
_RANK_BITS = 57                 # of 64 hash bits; the seven above name the bin
_NO_RANK = 2**_RANK_BITS - 1    # the highest rank stands for an empty bin
_EMPTY = [(b << _RANK_BITS) + _NO_RANK for b in range(-BINS // 2, BINS // 2)]
_TRIES = 8
_CHANCE = 1 / 16
_NO_ID = -2**63


def with_fingerprint(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the fingerprint of a text column; equal texts have equal fingerprints.

    Null, empty and blank texts share one fingerprint; a text of fewer than five words
    counts as one shingle.
    """
    # Each step is a column of its own, so that it is computed once per row.
    words, hashes, digits = (f"_{out_col}_{x}" for x in ("words", "hashes", "digits"))
    text = F.trim(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(" \t\n\r\x0b\x0c"))
    df = df.withColumn(words, F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    firsts = F.slice(words, 1, F.greatest(F.size(words) - (_SHINGLE_WORDS - 1), F.lit(1)))
    shingles = F.transform(firsts, lambda w, i: F.xxhash64(
        w, *(F.get(words, i + k) for k in range(1, _SHINGLE_WORDS))))
    # With one empty mark per bin, the first hash of each bin is its lowest rank or the mark.
    df = df.withColumn(hashes, F.sort_array(F.concat(shingles, F.lit(_EMPTY))))
    bin_of = lambda x: F.shiftright(x, _RANK_BITS)
    lowest = F.filter(hashes, lambda x, i: ~bin_of(x).eqNullSafe(bin_of(F.get(hashes, i - 1))))
    df = df.withColumn(digits, F.transform(lowest, lambda x: F.when(
        x.bitwiseAND(F.lit(_NO_RANK)) != _NO_RANK, F.hex(x.bitwiseAND(F.lit(15).cast("long"))))))
    place = lambda b, turn: F.pmod(F.xxhash64(b, F.lit(turn)), F.lit(BINS)).cast("int")
    # After the last try, the first filled bin from a further place on, in a circle.
    onward = lambda b: F.substring(F.array_join(F.slice(
        F.concat(digits, digits), place(b, _TRIES) + 1, F.lit(BINS)), ""), 1, 1)
    dense = F.transform(digits, lambda x, b: F.coalesce(
        x, *(F.get(digits, place(b, turn)) for turn in range(_TRIES)), onward(b)))
    return df.withColumn(out_col, F.array_join(dense, "")).drop(words, hashes, digits)


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    def different(start: int) -> Column:
        """How many of 16 digits differ: each leaves its lowest bit set where any bit differs."""
        x, y = (F.conv(F.substring(c, start, 16), 16, -10).cast("long") for c in (a, b))
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    same = 1 - reduce(Column.__add__, map(different, range(1, BINS, 16))) / BINS
    return F.greatest(F.lit(0.0), (same - _CHANCE) / (1 - _CHANCE))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy of it, and compare them.

    In the copy, the last quarter of the code points gives way to as many (or all) from
    the beginning of the next document by id; the last one's next is the first.  Returns
    one row per input row: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null texts count as empty.  Rows that
    repeat id and text count as one document when the next is looked up; a null id comes
    before all others.  Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                       F.xxhash64(text).alias("version"), text.alias("text"))
    listed = rows.select("doc_id", "version", F.length("text").alias("n")).distinct() \
        .withColumn("all", F.lit(0))
    turns = number_within(listed, ["all"], ["doc_id", "version"], "turn").drop("all").checkpoint()
    total = turns.count()
    following = turns.select(F.col("doc_id").alias("next_id"), F.col("version").alias("next_version"),
                             F.expr(f"(turn + {total - 2}) % {max(total, 1)} + 1").alias("turn"))
    order = turns.join(following, "turn").drop("turn").checkpoint()

    start = rows.withColumnsRenamed({"doc_id": "next_id", "version": "next_version"})
    ends = start.join(order, ["next_id", "next_version"]) \
        .groupBy("doc_id", "version", "next_id", "next_version") \
        .agg(F.first(F.expr("substring(text, 1, n div 4)")).alias("end"))
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 4)"), F.col("end"))
    both = rows.join(ends, ["doc_id", "version"]).withColumn("edited", edited)
    marked = with_fingerprint(with_fingerprint(both, "text", "fingerprint"),
                              "edited", "edited_fingerprint") \
        .select("doc_id", "version", "next_id", "next_version", F.length("text").cast("long").alias("n_chars"),
                F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint") \
        .checkpoint()
    after = marked.select(F.col("doc_id").alias("next_id"), F.col("version").alias("next_version"),
                          F.col("fingerprint").alias("next_fingerprint")).distinct()
    return marked.join(after, ["next_id", "next_version"]).select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "n_chars", "edited_sha256",
        "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
