"""Licence notices in texts, by the Dice coefficient of word bigrams with templates."""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 0.8

# Notices and short licence texts as their publishers word them, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
]

# The standard headers of the GNU licences differ in the licence's name and version.
for _name, _work, _title, _version in [
        ("GPL-1.0", "program", "General", "1"), ("GPL-2.0", "program", "General", "2"),
        ("GPL-3.0", "program", "General", "3"), ("LGPL-2.0", "library", "Library General", "2"),
        ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
        ("AGPL-3.0", "program", "Affero General", "3")]:
    _grant = (f"This {_work} is free software: you can redistribute it and/or modify it under the terms "
              f"of the GNU {_title} Public License")
    TEMPLATES += [
        (f"{_name}-or-later", f"{_grant} as published by the Free Software Foundation, either version "
                              f"{_version} of the License, or (at your option) any later version."),
        (f"{_name}-only", f"{_grant} as published by the Free Software Foundation, version {_version} "
                          "of the License."),
        (f"{_name}-only", f"{_grant} version {_version} as published by the Free Software Foundation.")]

# Complete texts.  Those of the GNU licences do not say whether later versions apply.
_NOTICES = len(TEMPLATES)
TEMPLATES += sorted((f.name.removesuffix(".txt"), f.read_text("utf-8"))
                    for f in files("loomspark.llm").joinpath("license_texts").iterdir()
                    if f.name.endswith(".txt"))

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_WORD_AS_WRITTEN = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")
# Sentences, lines and paragraphs can each hold a notice.
_CUTS = (re.compile(r"(?<=[.!?:;])\s+|\n+"), re.compile(r"\n+"), re.compile(r"\n\s*\n"))


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


# Name, bigrams, number of words but one, and whether it is a notice, of each template.
_KNOWN = [(name, bigrams(text), len(_WORD.findall(text.lower())) - 1, i < _NOTICES)
          for i, (name, text) in enumerate(TEMPLATES)]


def _seeds(least: float) -> dict[tuple[str, str], list[int]]:
    """Templates by bigrams of which every passage that is like them has at least one.

    Such a passage has ``least / (2 - least)`` of a template's bigrams, so one more than
    it may lack are enough.  The longest are taken, as they are rare in other texts.
    """
    found = defaultdict(list)
    for i, (_, pairs, *_) in enumerate(_KNOWN):
        lacking = int(len(pairs) * (1 - least / (2 - least)) + 1e-9)
        for pair in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[:lacking + 1]:
            found[pair].append(i)
    return dict(found)


_SEEDS = {LEAST: _seeds(LEAST)}


def _passages(text: str) -> Iterator[tuple[int, int]]:
    seen = set()
    for cut in _CUTS:
        at = 0
        for m in cut.finditer(text):
            seen.add((at, m.start()))
            at = m.end()
        seen.add((at, len(text)))
    return iter(sorted(seen))


def _windows(pairs: list[tuple[str, str]], template: frozenset, size: int,
             least: float) -> Iterator[tuple[float, int, int]]:
    """Dice coefficient, first and last bigram of each run of ``size`` bigrams that is
    like the template enough."""
    inside, shared, size = Counter(), 0, min(size, len(pairs))
    for i, pair in enumerate(pairs):
        inside[pair] += 1
        shared += inside[pair] == 1 and pair in template
        if i >= size:
            gone = pairs[i - size]
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
                shared -= gone in template
        if i >= size - 1 and (dice := 2 * shared / (len(inside) + len(template))) >= least:
            yield dice, i - size + 1, i


def find_licenses(text: str | None, least: float = LEAST) -> list[tuple[str, float, int, int]]:
    """``license, dice, start, end`` of every passage that is like a template enough.

    Passages are sentences, lines, paragraphs, and all runs of as many words as the
    template has, wherever they begin.  Only templates of which the text has
    ``least / (2 - least)`` of the bigrams can reach ``least``.  Of passages that
    overlap, the closest match stays, but complete texts go before the notices in them.
    """
    text, bound, found = text or "", least / (2 - least), []
    words = _WORD.findall(text.lower())
    seeds = _SEEDS.get(least) or _SEEDS.setdefault(least, _seeds(least))
    pairs = set(zip(words, words[1:]))
    hits = seeds.keys() & pairs
    known = [_KNOWN[i] for i in sorted({i for h in hits for i in seeds[h]})
             if len(_KNOWN[i][1] & pairs) >= bound * len(_KNOWN[i][1]) - 1e-9]
    if not known:
        return []
    for start, end in _passages(text):
        inside = bigrams(text[start:end])
        n = len(inside)
        scored = [(2 * len(inside & t) / (n + len(t)), name, notice) for name, t, _, notice in known
                  if bound * n <= len(t) <= n / bound]
        dice, name, notice = max(scored, default=(0.0, "", True))
        if dice >= least:
            found.append((notice, -dice, False, end - start, start, name))
    places = [m.span() for m in _WORD_AS_WRITTEN.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    in_order = list(zip(words, words[1:]))
    for name, template, size, notice in known:
        for dice, first, last in _windows(in_order, template, size, least):
            start, end = places[first][0], places[last + 1][1]
            found.append((notice, -dice, True, end - start, start, name))
    kept: list[tuple[int, int, str, float]] = []
    for _, dice, _, length, start, name in sorted(found):
        at = bisect(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or start + length <= kept[at][0]):
            insort(kept, (start, start + length, name, -dice))
    return [(name, dice, start, end) for start, end, name, dice in kept]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                               ("start", pa.int64()), ("end", pa.int64())]))
    names = [f.name for f in kind.value_type]
    for rows in batches:
        for i in range(0, rows.num_rows, 1000):
            batch = rows.slice(i, 1000)
            found = [[dict(zip(names, f)) for f in find_licenses(t)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "found": pa.array(found, kind)})


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in whole texts.

    Returns one row per input row: ``doc_id`` and ``found``, an array of ``license`` (SPDX
    identifier), ``dice``, ``start`` and ``end`` (code points, end exclusive).  Null, empty
    and blank texts have none.  Null ids and repeated rows are treated like any other;
    other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_scan, "doc_id long, found array<struct<license:string,dice:double,start:long,end:long>>")
