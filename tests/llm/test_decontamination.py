"""Shared passages against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from loomspark.llm.decontamination import contamination

DOCS = "doc_id long, text string, window long, place int"
ITEMS = "item_id string, text string, size int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items) -> list[str]:
    windows: dict[tuple, set] = {}
    for item, text, *_ in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    out = []
    for doc, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for size in range(1, 11):
            for i in range(len(w) - size + 1):
                if (known := windows.get(tuple(w[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= known
        out.append(str((doc, len(w), len(hit), sorted(found - {None}))))
    return sorted(out)


@pytest.mark.parametrize("shortest", [1, 3, 7, 10])
def test_passages_match_brute_force(spark, shortest):
    draw = random.Random(shortest)
    # Few different words, so that passages overlap and repeat.
    text = lambda n, kinds: [draw.choice(["Été", "a1", "B", "the", "of"][:kinds] + [f"w{i}" for i in range(kinds)])
                             for _ in range(n)]
    items = [(f"i{k}", ", ".join(text(draw.randrange(shortest, 30), 5 + k % 40)), 1) for k in range(60)]
    items += [("twice", items[0][1], None), ("i1", items[1][1], None), (None, items[2][1], 0),
              ("none", None, 1), ("blank", " .,- ", 1)]
    docs = [(i, None if i % 29 == 0 else " ".join(
        text(draw.randrange(40), 40) + words(draw.choice(items)[1])[draw.randrange(4):][:draw.randrange(8, 30)]
        + text(draw.randrange(40), 40)).upper(), i, None) for i in range(150)]
    docs += [(3, docs[4][1], 0, 0), (4, docs[4][1], 0, 0), (None, docs[5][1], 0, 0), (900, "a1 " * 3000, 0, 0),
             (901, "", 0, 0), (902, ", ".join(i[1] for i in items if i[1]), 0, 0)]
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in got) == expected(docs, items)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "one two " * 9, 0, 0)], DOCS), spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 18, 0, [])]
    assert contamination(docs.where("false"), none).count() == 0
