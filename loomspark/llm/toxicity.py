"""Toxicity by a weighted lexicon.

Texts are folded (lower case, look-alike letters and digits read as the letters they
stand for) and scanned once by an Aho-Corasick automaton.  Entries match whole words or
the beginnings of words.  Exception phrases cancel the entries inside them.  The sum of
weights, set against the text's length, gives the score.

The lexicon is a short list of insults plus what labelled texts teach: words and word
beginnings that toxic texts hold far more often than others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Insults with the weight they count before any labels are seen.
INSULTS = {w: 3.0 for w in (
    "asshole bastard bitch clown cretin cunt disgusting dumbass fuck idiot imbecile loser moron "
    "pathetic retard scum shithead slut stupid trash whore worthless").split()}
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "rodeo clown", "class clown",
              "sore loser rule", "stupid mistake")
# Letters and digits that are written for another letter.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "ј": "j", "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FOLD = str.maketrans(LOOK_ALIKES | {chr(0xFEE0 + i): chr(i).lower() for i in range(0x21, 0x7F)})

SAMPLE_ROWS = 20_000     # labelled rows that a lexicon is learned from, at most
STEMS = range(4, 9)      # lengths of word beginnings that are tried as entries
FEWEST = 5               # toxic texts that an entry must occur in
LEAST_WEIGHT = 2.0
ROUNDS = 6
THRESHOLD = 0.3


def folded(text: str) -> str:
    """The text in lower case with look-alikes replaced, code point by code point."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.translate(_FOLD)


def _words(text: str) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in text).split()


@dataclass
class Lexicon:
    """Entries with their weights; ``stems`` match beginnings of words."""

    words: dict[str, float] = field(default_factory=lambda: dict(INSULTS))
    stems: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    # Score = logistic(bias + slope * log of the weight found, over length ** damping).
    bias: float = 1.0
    slope: float = 1.5
    damping: float = 0.25

    def automaton(self) -> ahocorasick.Automaton:
        entries: dict[str, list] = {}
        for kind, weights in (("word", self.words), ("stem", self.stems),
                              ("exception", dict.fromkeys(self.exceptions, 0.0))):
            for entry, weight in weights.items():
                entries.setdefault(entry, []).append((kind, len(entry), weight))
        out = ahocorasick.Automaton()
        for entry, uses in entries.items():
            out.add_word(entry, uses)
        out.make_automaton()
        return out

    def weight(self, automaton: ahocorasick.Automaton, text: str) -> float:
        """Sum over the matched words of their heaviest entry."""
        low = folded(text)
        hits: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, uses in automaton.iter(low):
            for kind, size, weight in uses:
                start = end + 1 - size
                if start and low[start - 1].isalpha():
                    continue
                if kind != "stem" and end + 1 < len(low) and low[end + 1].isalpha():
                    continue
                if kind == "exception":
                    excused.append((start, end))
                elif any(c.isalpha() for c in text[start:end + 1]):
                    hits[start] = max(weight, hits.get(start, 0.0))
        return sum(w for s, w in hits.items() if not any(a <= s <= b for a, b in excused))

    def score(self, weight: float, length: int) -> float:
        """0 to 1, for a weight found in a text of so many code points."""
        if weight <= 0:
            return 0.0
        x = self.bias + self.slope * self.feature(weight, length)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))

    def feature(self, weight: float, length: int) -> float:
        return math.log(weight) - self.damping * math.log(1 + length / 1000)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word or word beginning, summed per task."""
    seen: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            words = set(_words(folded(text or "")))
            seen.update({(w, False) for w in words}
                        | {(w[:n], True) for w in words for n in STEMS if len(w) >= n})
    yield pa.RecordBatch.from_pydict({
        "entry": pa.array([e for e, _ in seen], pa.string()),
        "stem": pa.array([s for _, s in seen], pa.bool_()),
        "n": pa.array(list(seen.values()), pa.int64())})


def _entry_counts(texts: DataFrame, pick=iter) -> DataFrame:
    """Counts over the rows that ``pick`` lets through, in the same Python process: a second one
    for each task would keep its memory for as long as the executor's workers are in use."""
    return texts.select("text").mapInArrow(lambda batches: _count_entries(pick(batches)),
                                           "entry string, stem boolean, n long") \
        .groupBy("entry", "stem").agg(F.sum("n").alias("n"))


def _telling(found: list) -> list:
    """Of entries that begin alike, the longest that still covers nearly all their texts."""
    kept: list = []
    for r in sorted(found, key=lambda r: (len(r.entry), not r.stem)):
        covered = any(k.stem and r.entry.startswith(k.entry) for k in kept)
        longer = any(o.stem and len(o.entry) > len(r.entry) and o.entry.startswith(r.entry)
                     and o.toxic >= 0.95 * r.toxic for o in found)
        if not covered and not longer:
            kept.append(r)
    return kept


def _weighed(lexicon: Lexicon):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for rows in batches:
            for i in range(0, rows.num_rows, 1000):
                batch = rows.slice(i, 1000)
                texts = [t or "" for t in batch["text"].to_pylist()]
                weights = [lexicon.weight(automaton, t) for t in texts]
                kept = {n: batch[n] for n in batch.schema.names if n != "text"}
                yield pa.RecordBatch.from_pydict(kept | {
                    "weight": pa.array(weights, pa.float64()),
                    "score": pa.array([lexicon.score(w, len(t)) for w, t in zip(weights, texts)],
                                      pa.float64()),
                    "length": pa.array([len(t) for t in texts], pa.int64())})
    return weigh


def _unmatched(lexicon: Lexicon):
    def unmatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            texts = [t for t in batch["text"].to_pylist() if t and not lexicon.weight(automaton, t)]
            yield pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    return unmatched


def _fit(weights: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, lexicon: Lexicon) -> Lexicon:
    """Sets bias and slope by logistic regression with a light pull to the defaults."""
    some = weights > 0
    x = np.array([lexicon.feature(w, n) for w, n in zip(weights[some], lengths[some])])
    y = toxic[some].astype(float)
    start = theta = np.array([lexicon.bias, lexicon.slope])
    design = np.stack([np.ones(len(x)), x], axis=1) if len(x) else np.empty((0, 2))

    def loss(t: np.ndarray) -> float:
        z = design @ t
        return float(np.sum(np.logaddexp(0, z) - y * z) + np.sum((t - start) ** 2) / 2)

    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (p - y) + (theta - start)
        curvature = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        while loss(theta - step) > loss(theta) and np.abs(step).max() > 1e-9:
            step = step / 2
        theta = theta - step
    lexicon.bias, lexicon.slope = float(theta[0]), max(0.0, float(theta[1]))
    return lexicon


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most ``sample_rows`` labelled rows take part, drawn by a hash of their ids.  Four
    fifths of them choose entries and weights: the lower bound of the log odds ratio
    between toxic and other texts.  Entries are taken in rounds, strongest first, each from
    the toxic texts that no entry matches yet, so words that merely stand beside an insult
    (as in many copies of one text) are passed over.  The rest set the scale of the score.  Rows without a
    label are left out; without any labelled rows the built-in lexicon comes back.
    """
    draw = F.xxhash64("doc_id")
    picked = labels.where("doc_id is not null and toxic in (0, 1)") \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(draw).limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "text", "toxic", (F.pmod(draw, F.lit(1_000_003)) % 5 == 0).alias("scale")) \
        .repartition(16).checkpoint()
    teaching = rows.where("not scale")
    n = {r.toxic: r["count"] for r in teaching.groupBy("toxic").count().collect()}
    lexicon = Lexicon()
    if n.get(1) and n.get(0):
        clean = _entry_counts(teaching.where("toxic = 0")).withColumnRenamed("n", "clean").checkpoint()
        a, b = F.col("toxic") + 0.5, F.coalesce("clean", F.lit(0)) + 0.5
        weight = F.log(a / b) + math.log((n[0] + 1) / (n[1] + 1)) - 2 * F.sqrt(1 / a + 1 / b)
        lexicon.words = {}
        for _ in range(ROUNDS):
            # Only toxic texts that no entry explains yet can bring in more entries.
            counts = _entry_counts(teaching.where("toxic = 1"), _unmatched(lexicon)) \
                .withColumnRenamed("n", "toxic") \
                .where(F.col("toxic") >= FEWEST)
            found = counts.join(clean, ["entry", "stem"], "left").withColumn("weight", weight) \
                .where(F.col("weight") >= LEAST_WEIGHT).collect()
            best = max((r.weight for r in found), default=0.0)
            for r in _telling([r for r in found if r.weight >= 0.8 * best]):
                (lexicon.stems if r.stem else lexicon.words)[r.entry] = r.weight
            if not found:
                break
        lexicon.words = INSULTS | lexicon.words
    scale = rows.where("scale").select("text", "toxic").mapInArrow(
        _weighed(lexicon), "toxic int, weight double, score double, length long").toPandas()
    return _fit(scale["weight"].to_numpy(), scale["length"].to_numpy(),
                scale["toxic"].to_numpy(), lexicon)


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Score whole texts with a lexicon: ``doc_id, weight, score, length``.

    ``score`` is 0 to 1.  Null, empty and blank texts score 0.  Null ids and repeated rows
    are scored like any other; other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_weighed(lexicon), "doc_id long, weight double, score double, length long")


def without_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for rows in batches:
            for i in range(0, rows.num_rows, 1000):
                batch = rows.slice(i, 1000)
                texts = [t or "" for t in batch[text_col].to_pylist()]
                low = [lexicon.score(lexicon.weight(automaton, t), len(t)) < threshold for t in texts]
                yield batch.filter(pa.array(low, pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
