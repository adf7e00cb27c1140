"""Aligned tokens against plain Python over whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from loomspark.llm.alignment import align_tokenizers, common_ends

SCHEMA = "doc_id long, text string, pair long, block long"
A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 400)))
def test_common_ends(a, b):
    a, b = sorted(a), sorted(b)
    want = [(a.index(x), b.index(x)) for x in sorted({*a} & {*b})]
    assert common_ends(a, b) == want
    assert common_ends(b, a) == [(j, i) for i, j in want]


def grouped(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """Groups of each text, from both tokenizers over the whole of it."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    chars = {c: i for i, c in a.get_vocab().items()}
    out = []
    for text in texts:
        data, groups = (" " + (text or "")).encode(), []
        if text:
            a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                       for i in b_ids for p in [b.id_to_piece(i)]]
            assert decoders.ByteLevel().decode([chars[i] for i in a_ids]) == " " + text
            if b"".join(b_bytes) == data:
                # In a byte-level vocabulary every character stands for one byte.
                a_ends = list(accumulate(len(chars[i]) for i in a_ids))
                b_ends = list(accumulate(map(len, b_bytes)))
                last = -1
                for end in sorted({*a_ends} & {*b_ends}):
                    groups.append(([i for i, e in zip(a_ids, a_ends) if last < e <= end],
                                   [i for i, e in zip(b_ids, b_ends) if last < e <= end]))
                    last = end
        out.append(groups)
    return out


def test_links_match_plain_python(spark):
    draw = random.Random(2)
    some = ["Été", "don't", "naïve,", "\n", " ", "  ", "\t\n", "x\n\ny", "<|endoftext|>", "<s>", "12345", "日本語", "🙂",
            "\x1c", " ", "'s", "…", "unbelievable", "foo(bar)", "\r\n", "\x00", "é", "<0x41>", " "]
    texts = [" ".join(draw.choices(some, k=draw.randrange(1, 25))) for _ in range(80)]
    texts += ["".join(draw.choices(some, k=12)) for _ in range(40)]
    texts += [None, "", " ", "\n", "a", texts[0], "an ▁ inside", "9" * 3000, "word " * 500, " lead", "trail ", "a  b"]
    rows = [(None if i == 3 else 7 if i < 3 else i, t, i, None) for i, t in enumerate(texts)]
    found = grouped(texts)
    held = Counter(pair for groups in found for pair in {(x, y) for a, b in groups for x in a for y in b})
    most: dict[int, int] = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = []
    for (doc, *_), groups in zip(rows, found):
        links = [(x, y) for a, b in groups for x in a for y in b]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
                     sha256(shown.encode()).hexdigest() if shown else "", shown))
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA), A, B, with_groups=True).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert align_tokenizers(none, A, B).count() == 0
