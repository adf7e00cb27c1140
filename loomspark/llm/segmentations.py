"""Distinct random segmentations of texts into subword pieces, and back.

All segmentations of a text are the leaves of a tree whose nodes are prefixes.  Each
leaf's log probability is perturbed by Gumbel noise, and the ``k`` highest leaves are a
sample without replacement.  They are found without visiting the others: a node's highest
leaf has a known distribution, so A* search opens the most promising node, follows it down
to its best leaf, and notes at every branch how good the best of the others is.

Below a node, words are independent of each other.  So the way down is drawn for all words
of many texts at once, and only the choice of the next node is made text by text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from loomspark.llm.text import mix

SAMPLES = 2
SLICE_CHARS = 1_000_000   # texts segmented at once; bounds the temporary arrays
DECODED_ROWS = 500        # decoded at once
_BYTE_SCORE = -12.0       # of each byte of a character that no piece covers
_CHUNK = re.compile("▁*[^▁]+|▁+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE = 1 << 32
_LEAST = 38.0             # more than the noise of one place can add
_AHEAD = 64               # branches looked at first


def _starts(keys: np.ndarray, use: int) -> np.ndarray:
    """Where the random numbers begin that texts with these keys take for one use."""
    return mix(keys ^ mix(np.full(1, use + 1, np.uint64)))


def _noise(start: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Random 64-bit values that depend on the start and a place in the text alone."""
    return mix(start + (place.astype(np.uint64) + np.uint64(1)) * _STEP)


def _exponential(noise: np.ndarray) -> np.ndarray:
    return -np.log(((noise >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)


def _inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), the chance that noise lifts a leaf over the limit."""
    return x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 700.0))))


class Lattice:
    """The pieces that can begin at each character of a list of words.

    Nodes are characters, numbered by their distance from the end of their word, so that
    the probabilities of all words are summed up together, last characters first.  A node's
    options lie side by side from ``first[node]`` on, longest pieces first: their node,
    probability given the node, piece, and next node (-1 at the end of the word).
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        chars = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        size = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(size)
        left = np.repeat(ends, size) - np.arange(len(chars))
        order = np.argsort(left, kind="stable")
        node = np.empty(len(chars) + 1, np.int64)
        node[order] = np.arange(len(chars))
        self.begin = node[ends - size]
        self.left = left[order]

        at, length, piece, score = pieces.matches(chars, left, order)
        after = np.where(length == left[at], -1, node[np.minimum(at + length, len(chars))])
        order = np.argsort(node[at], kind="stable")
        self.node, self.piece, self.next, score = node[at[order]], piece[order], after[order], score[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.node, minlength=len(chars)))])
        self.chance = np.empty(len(at))
        total = np.zeros(len(chars) + 1)          # the last one stands for the end of a word
        nodes = np.searchsorted(self.left, np.arange(1, size.max(initial=0) + 2))
        for a, b in zip(nodes[:-1], nodes[1:]):
            begin, end = self.first[a], self.first[b]
            starts = self.first[a:b] - begin
            counts = np.diff(self.first[a:b + 1])
            sums = score[begin:end] + total[self.next[begin:end]]
            top = np.maximum.reduceat(sums, starts)
            weights = np.exp(sums - np.repeat(top, counts))
            whole = np.add.reduceat(weights, starts)
            total[a:b] = top + np.log(whole)
            self.chance[begin:end] = weights / np.repeat(whole, counts)
        # Upper ends of the options' shares, in whole numbers.
        width = np.rint(self.chance * _ONE).astype(np.int64)
        upto = np.cumsum(width)
        before = (upto - width)[self.first[:-1]]
        self._upto = np.minimum(upto - np.repeat(before, np.diff(self.first)), _ONE)
        self._upto[self.first[1:] - 1] = _ONE

    def pick(self, node: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """One option of each node, drawn by its probability."""
        option, share = self.first[node], (noise >> np.uint64(32)).astype(np.int64)
        beyond = np.flatnonzero(share >= self._upto[option])
        while len(beyond):
            option[beyond] += 1
            beyond = beyond[share[beyond] >= self._upto[option[beyond]]]
        return option


class Pieces:
    """The pieces of a model in a tree of characters.

    A piece's probability falls with its rank in the vocabulary.  Characters that no
    piece covers are spelled in bytes.
    """

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        edges: dict[tuple[int, str], int] = {}
        piece, score = [-1], [0.0]
        self._bytes = np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(text[3:5], 16)] = i
            elif not model.is_control(i) and not model.is_unknown(i):
                state = 0
                for char in text:
                    state = edges.setdefault((state, char), len(piece))
                    if state == len(piece):
                        piece.append(-1)
                        score.append(0.0)
                piece[state], score[state] = i, -math.log(2 - model.get_score(i))
        keys = np.array([s << 21 | ord(c) for s, c in edges], np.int64)
        order = np.argsort(keys)
        self._keys, self._to = keys[order], np.array(list(edges.values()))[order]
        self._piece, self._score = np.array(piece), np.array(score)
        self._begin = np.full(0x110000, -1, np.int32)       # by first character
        roots = self._keys < 1 << 21
        self._begin[self._keys[roots]] = np.flatnonzero(roots)

    def matches(self, chars: np.ndarray, left: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece at every place, the longest first: place, length, id and log weight.
        A character that is no piece is given as its byte or, where it has several, as
        ``-1 - character``."""
        state, found = np.zeros(len(at), np.int64), []
        length = 0
        while len(at):
            char = chars[at + length]
            if length:
                key = state << 21 | char
                edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                known = self._keys[edge] == key
            else:
                edge = self._begin[char]
                known = edge >= 0
            length += 1
            whole = np.zeros(len(at), bool)
            state = self._to[edge]
            whole[known] = self._piece[state[known]] >= 0
            found.append((at[whole], np.full(whole.sum(), length), self._piece[state[whole]], self._score[state[whole]]))
            if length == 1:
                char = chars[at[~whole]]
                count = 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000)
                found.append((at[~whole], np.ones(len(char), np.int64),
                              np.where(count == 1, self._bytes[char & 0x7F], -1 - char), _BYTE_SCORE * count))
            on = known & (left[at] > length)
            at, state = at[on], state[on]
        return tuple(np.concatenate(part) for part in zip(*found[::-1])) if found else (chars, chars, chars, left * 1.0)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """Piece ids with characters that are no piece spelled in bytes."""
        if not len(ids) or ids.min() >= 0:
            return ids.astype(np.int32)
        parts, last = [], 0
        for i in np.flatnonzero(ids < 0):
            data = chr(-1 - ids[i]).encode("utf-8", "replace")
            parts += [ids[last:i], self._bytes[np.frombuffer(data, np.uint8)]]
            last = i + 1
        return np.concatenate([*parts, ids[last:]]).astype(np.int32)

    def sample(self, texts: list[str], k: int, keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct segmentations of each text, most promising first: piece ids,
        log probability, and log probability of having been included in the sample."""
        chunks = [_CHUNK.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
        word, distinct = pd.factorize(np.array(list(chain.from_iterable(chunks)), object))
        lattice = Lattice(self, list(distinct))
        begin, size = lattice.begin[word], lattice.left[lattice.begin[word]]
        bounds = np.cumsum([0, *map(len, chunks)])
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        # Where each word ends, counted in characters from the beginning of the slice and of its text.
        end = np.cumsum(size)
        ends = end - np.concatenate([[0], end])[bounds[:-1]][text]
        keys = keys.astype(np.uint64)
        searches = [_Search(lattice, keys[i:i + 1], k) for i in range(len(texts))]
        going = np.arange(len(texts))
        words, nodes = np.arange(len(word)), begin
        for turn in range(k):
            path, owner = _descend(lattice, words, nodes, ends, _starts(keys, 3 * turn)[text])
            cuts = np.searchsorted(text[owner], [going, going + 1]) if len(going) else ((), ())
            for i, a, b in zip(going, *cuts):
                searches[i].reached(path[a:b], owner[a:b], ends, turn)
            if turn + 1 == k:
                break
            # Each text goes on from its most promising node.
            rest = [(i, *searches[i].turned(ends, turn + 1)) for i in going if searches[i].queue]
            going = np.array([i for i, _, _ in rest], np.int64)
            parts = [np.arange(w + (node < 0), bounds[i + 1]) for i, w, node in rest]
            words = np.concatenate([np.zeros(0, np.int64), *parts])
            nodes = begin[words]
            starts = np.cumsum([0, *map(len, parts)])
            for (_, _, node), start in zip(rest, starts):
                if node >= 0:
                    nodes[start] = node
        return [[(self.spelled(lattice.piece[path]), log_p, _inclusion(log_p - s.limit()))
                 for path, _, log_p in s.found] for s in searches]


def _descend(lattice: Lattice, words: np.ndarray, nodes: np.ndarray, ends: np.ndarray,
             noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Options drawn from the given node of each word to its end, and the word of each, in order."""
    place, steps = np.arange(len(words)), []
    while len(place):
        at = words[place]
        option = lattice.pick(nodes, _noise(noise[at], ends[at] - lattice.left[nodes]))
        steps.append((place, option))
        on = lattice.next[option] >= 0
        place, nodes = place[on], lattice.next[option[on]]
    count = np.zeros(len(words) + 1, np.int64)
    for place, _ in steps:
        count[place + 1] += 1
    start = np.cumsum(count)
    path = np.empty(start[-1], np.int64)
    for i, (place, option) in enumerate(steps):
        path[start[place] + i] = option
    return path, np.repeat(words, count[1:])


class _Search:
    """The search over one text: the segmentations found, and the best nodes left open."""

    def __init__(self, lattice: Lattice, key: np.ndarray, k: int):
        self.lattice, self.key, self.k = lattice, key, k
        # Value, options before the node and their words, log probability there, the node's
        # word, options already taken there.
        self.queue: list[tuple] = []
        self.found: list[tuple[np.ndarray, np.ndarray, float]] = []
        self.value = -math.log(_exponential(_starts(key, 1))[0])
        self.path, self.owner, self.log_p = np.zeros(0, np.int64), np.zeros(0, np.int64), 0.0

    def _others(self, place: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """The best value below options of the given log probability, none above the current one."""
        return place - np.log(_exponential(noise) + np.exp(np.minimum(place - self.value, 700.0)))

    def _keep(self, nodes: list[tuple]) -> None:
        # Only as many as can still be needed stay.
        self.queue = sorted(self.queue + nodes, key=lambda n: -n[0])[:self.k - len(self.found)]

    def reached(self, path: np.ndarray, owner: np.ndarray, ends: np.ndarray, turn: int) -> None:
        """Take in the way from the current node down to a leaf."""
        chance = self.lattice.chance[path]
        sums = self.log_p + np.cumsum(np.log(chance))
        branch = np.flatnonzero(chance < 1.0)
        before = np.concatenate([[self.log_p], sums])[branch]
        need, noise = self.k - len(self.found), _starts(self.key, 3 * turn + 2)

        def others(upto: int) -> np.ndarray:
            at = branch[:upto]
            place = ends[owner[at]] - self.lattice.left[self.lattice.node[path[at]]]
            return self._others(before[:upto] + np.log1p(-chance[at]), _noise(noise, place))

        values = others(_AHEAD)
        if len(branch) > _AHEAD:
            # Further down, values can only reach as high as the noise lifts them.
            enough = np.sort(values)[-need] if need <= _AHEAD else -np.inf
            values = others(int(np.searchsorted(-before, _LEAST - enough, side="right")))
        done = len(self.path)
        path, owner = np.concatenate([self.path, path]), np.concatenate([self.owner, owner])
        best = np.argsort(-values, kind="stable")[:need]
        self._keep([(values[i], path[:done + branch[i]], owner[:done + branch[i]], before[i],
                     owner[done + branch[i]], (path[done + branch[i]],)) for i in best])
        self.found.append((path, owner, sums[-1] if len(sums) else self.log_p))
        self.queue = self.queue[:self.k - len(self.found) + 1]

    def turned(self, ends: np.ndarray, turn: int) -> tuple[int, int]:
        """Open the best node by another option: the word it lies in and the next node there."""
        self.value, path, owner, log_p, word, taken = self.queue.pop(0)
        lattice = self.lattice
        node = lattice.node[taken[0]]
        options = [o for o in range(lattice.first[node], lattice.first[node + 1]) if o not in taken]
        chances = lattice.chance[options].tolist()
        place = ends[word:word + 1] - lattice.left[node]
        draw = float(_noise(_starts(self.key, 3 * turn + 1), place)[0] >> np.uint64(11)) * 2.0**-53
        upto = list(accumulate(chances))
        pick = min(bisect(upto, draw * upto[-1]), len(options) - 1)
        if (left := sum(chances[:pick] + chances[pick + 1:])) > 0:
            value = self._others(np.array([log_p + math.log(left)]), _noise(_starts(self.key, 3 * turn + 2), place))[0]
            self._keep([(value, path, owner, log_p, word, (*taken, options[pick]))])
        self.path, self.owner = np.append(path, options[pick]), np.append(owner, word)
        self.log_p = log_p + math.log(chances[pick])
        return word, lattice.next[options[pick]]

    def limit(self) -> float:
        """The value of the best segmentation that was left out."""
        return self.queue[0][0] if self.queue else -math.inf


@lru_cache(maxsize=1)
def pieces_of(model_file: str) -> Pieces:
    return Pieces(model_file)


def _slices(texts: list[str]) -> Iterator[slice]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS or i + 1 == len(texts):
            yield slice(first, i + 1)
            first, size = i + 1, 0


def sample_segmentations(docs: DataFrame, model_file: str, k: int = SAMPLES, seed: int = 0,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``k`` distinct random segmentations of every whole text.

    Returns one row per sample: ``doc_id, sample`` (1 up), ``ids, log_prob,
    log_inclusion``.  The draw depends on ``seed`` and the row's id alone.  Null and empty
    texts have the one empty segmentation, and a text with fewer than ``k``
    segmentations gives them all.  Null ids and repeated rows are sampled like any other;
    other columns are ignored.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_file)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            keys = batch["key"].to_numpy()
            for part in _slices(texts):
                found = pieces.sample(texts[part], k, keys[part])
                row = np.repeat(np.arange(part.start, part.stop), [len(f) for f in found])
                ids, log_p, inclusion = zip(*chain.from_iterable(found))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(row)),
                    "sample": pa.array([n + 1 for f in found for n in range(len(f))], pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())),
                    "log_prob": pa.array(log_p, pa.float64()), "log_inclusion": pa.array(inclusion, pa.float64())})
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.lit(seed), id_col).alias("key")) \
        .mapInArrow(sample, "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double")


def decode_segmentations(samples: DataFrame, model_file: str) -> DataFrame:
    """``samples`` with one more column ``text``: the text that each row's ``ids`` spell.

    Null ``ids`` spell null, and no ids the empty text.  A column ``text`` that was there before
    is replaced.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        for rows in batches:
            for i in range(0, rows.num_rows, DECODED_ROWS):
                batch = rows.slice(i, DECODED_ROWS)
                texts = [None if ids is None else model.decode(ids.tolist())
                         for ids in batch["ids"].to_numpy(zero_copy_only=False)]
                yield batch.append_column("text", pa.array(texts, pa.string()))
    samples = samples.drop("text")
    return samples.mapInArrow(decode, StructType([*samples.schema, StructField("text", StringType())]))
