"""Words, word hashes and word shingles of whole texts, computed in bulk.

A word is a run of bytes other than space and 0x09-0x0D after lower-casing A-Z
only.  Hashing works on the joined bytes of many texts at once, so the cost per
word is a few array operations instead of a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
SLICE_BYTES = 400_000   # texts hashed at once; bounds the temporary arrays

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13          # 3 modulo 8: differences of powers keep their low bits
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _BYTE[:SHINGLE_WORDS]     # multiplier of each word of a shingle


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes of a text (null: none) with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive lowered texts of about ``limit`` bytes with the index of the first."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(lowered(text))
        size += len(part[-1])
        if size >= limit:
            yield first, part
            first, size, part = i + 1, 0, []
    if part:
        yield first, part


def word_hashes(texts: list[bytes], between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and where each text's words begin
    (one more entry than texts).  ``between`` marks the bytes that stand between words,
    the line feed among them."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = between[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts])
    at = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, at)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A text of fewer than five words has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    words, at = word_hashes(texts)
    if not len(words):
        return [words] * len(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    whole = sum((padded[i:i + len(words)] * _PLACES[i] for i in range(1, SHINGLE_WORDS)),
                words * _PLACES[0])
    whole = mix(whole)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        n = b - a
        if n >= SHINGLE_WORDS:
            out.append(np.unique(whole[a:b - SHINGLE_WORDS + 1]))
        elif n:
            short = np.sum(words[a:b] * _PLACES[:n], dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(n)))
        else:
            out.append(words[:0])
    return out
