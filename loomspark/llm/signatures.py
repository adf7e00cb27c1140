"""SuperMinHash signatures of hashed shingle sets.

Every element visits the signature's places in its own random order; at its
j-th place it offers the rank ``j + r`` with ``r`` in [0, 1), and each place
keeps the lowest offer.  Ranks of one element are correlated (it offers one
rank of every level), which lowers the variance of the estimate against
independent hashes, and a set can stop at the first level that no offer of
later levels can undercut.
"""

from __future__ import annotations

import numpy as np

from loomspark.llm.text import mix

PLACES = 128
BANDS = 32
_LEVEL = np.uint32(1 << 24)            # a rank is level * 2**24 + 24 random bits
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROWS = 200_000                        # elements ranked at once; bounds the order table


def _offers(elements: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank and the position swapped into ``level``, for each element."""
    seed = mix(elements + np.uint64(int(_STEP) * (level + 1) % 2**64))
    rank = (seed >> np.uint64(40)).astype(np.uint32) + _LEVEL * np.uint32(level)
    swap = ((seed & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - level)) >> np.uint64(32)
    return rank, swap.astype(np.int64) + level


def _ranked(sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(s) for s in sets])
    lowest = np.full(len(sets) * PLACES, 0xFFFFFFFF, np.uint32)
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = None
    for level in range(PLACES):
        rank, swap = _offers(elements, level)
        if order is None:
            place = swap
        else:
            rows = np.arange(len(elements))
            place = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, level]
        np.minimum.at(lowest, owner * PLACES + place, rank)
        open_sets = lowest.reshape(-1, PLACES).max(axis=1) >= _LEVEL * np.uint32(level + 1)
        keep = open_sets[owner]
        if not keep.any():
            break
        if order is None:
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (int(keep.sum()), 1))
            order[np.arange(len(order)), swap[keep]] = 0
        else:
            order = order[keep]
        elements, owner = elements[keep], owner[keep]
    return lowest.reshape(-1, PLACES)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ranks per non-empty set; an empty set gives equal top ranks."""
    out, part, rows = [], [], 0
    for s in sets:
        part.append(s)
        rows += len(s)
        if rows >= _ROWS:
            out.append(_ranked(part))
            part, rows = [], 0
    if part:
        out.append(_ranked(part))
    return np.concatenate(out) if out else np.empty((0, PLACES), np.uint32)


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; equal bands have equal keys."""
    width = PLACES // BANDS
    parts = ranks.reshape(len(ranks), BANDS, width).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(width):
        key = mix(key * _STEP + parts[:, :, i])
    return key.view(np.int64)


def sketches(ranks: np.ndarray) -> np.ndarray:
    """The lowest byte of every rank: enough to estimate similarity cheaply."""
    return (ranks & np.uint32(0xFF)).astype(np.uint8)
