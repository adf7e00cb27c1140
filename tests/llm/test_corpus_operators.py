"""Corpus operators against brute force, round trips and odd rows.

All texts, personal data and insults here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loomspark.llm import licenses, near_dedup, pii, toxicity
from loomspark.llm.components import connected_components
from loomspark.llm.exact_dedup import exact_duplicates
from loomspark.llm.fingerprints import compare_with_edits
from loomspark.llm.near_dedup import near_duplicates
from loomspark.llm.packing import pack
from loomspark.llm.ppm import ORDER, _indexer, language_scores, string_chances
from loomspark.llm.segmentations import Pieces, decode_segmentations, sample_segmentations
from loomspark.llm.sharding import stratified_shards
from loomspark.llm.tokens import WordEncoder

# ``text_a``, ``key`` and ``part`` clash with names that operators use inside.
SCHEMA = "doc_id long, text string, source string, text_a string, key long, part int"
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))


def words(seed: int, n: int) -> list[str]:
    return [f"t{random.Random(seed * 10_000 + i).randrange(5000)}" for i in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, copies, repeated rows, a repeated id and a very long text."""
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, None), (5, ""),
            (6, " \n\t "), (7, "one two"), (8, "one two"), (9, LONG), (10, LONG), (11, "Émile ÉMILE"),
            (12, "émile émile"), (13, "x"), (13, "x"), (None, " ".join(base)), (None, None),
            (14, " ".join(words(2, 80))), (2**62 + 1, "large id")]
    return spark.createDataFrame(
        [(i, t, None if n % 5 == 0 else f"s{n % 2}", "clash", n, None) for n, (i, t) in enumerate(rows)],
        SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def jaccard(a: str | None, b: str | None) -> float:
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a and b else 0.0


def groups_by_force(texts: dict[int, str | None]) -> dict[int, int]:
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[b] < group[a] and jaccard(texts[a], texts[b]) >= 0.75:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    texts, seeds = {}, [words(s, 60) for s in range(8)]
    for i in range(160):
        text = list(seeds[i % 8])
        for _ in range(draw.randrange(5)):      # pairs fall on both sides of the threshold
            text[draw.randrange(len(text))] = f"new{i}"
        texts[i] = " ".join(text)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == groups_by_force(texts)


def test_near_duplicates_odd_rows(odd, none):
    got = near_duplicates(odd).collect()
    assert len(got) == odd.count()
    component = {r.doc_id: r.component_id for r in got if r.doc_id}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11, 12: 12,
                         13: 13, 14: 14, 2**62 + 1: 2**62 + 1}
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)
    assert near_duplicates(none).count() == 0


def test_repeated_ids_with_other_texts(spark):
    a, b = words(3, 60), words(4, 60)
    rows = [(1, a), (1, b), (2, [*b[:30], "changed", *b[31:]]), (3, a), (4, words(5, 60)), (4, a)]
    got = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got.collect()) == \
        [(1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 1, False), (4, 4, True)]


@pytest.mark.parametrize("size", [1, 2, 3, 8])
def test_only_rows_that_share_a_band_key_go_on(size):
    keys = [1, 2, 3, 3, 3, 4, 5, 5, 6, 7]
    rows = pd.DataFrame({"key": keys, "doc_id": range(10, 20), "class": range(10)})
    got = pd.concat(near_dedup._crowded(rows[i:i + size] for i in range(0, len(rows), size)))
    # The first and the last row may share their keys with rows of other partitions.
    assert got[["doc_id", "before"]].values.tolist() == [
        [10, near_dedup.NO_ID], [12, near_dedup.NO_ID], [13, 12], [14, 13], [16, near_dedup.NO_ID], [17, 16],
        [19, near_dedup.NO_ID]]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 3) for i in range(600)], "a long, b long")
    assert {(r.id, r.component) for r in connected_components(links).collect()} == \
        {(i, i % 3) for i in range(3, 603)}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(odd, none, keep):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups: dict[str, list] = {}
    for r in odd.collect():
        groups.setdefault((r.text or "").translate(upper), []).append(r.doc_id)
    want = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        stays = (min if keep == "smallest" else max)(known) if known else None
        want += [(i, stays, len(ids), sha256(text.encode()).hexdigest()) for i in ids]
    got = exact_duplicates(odd, keep=keep).collect()
    assert sorted(map(str, want)) == sorted(
        str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_duplicates(none, keep=keep).count() == 0


def test_copies_over_many_partitions_form_one_group(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'Same', 'x' || id) as text")
    got = exact_duplicates(rows).where("text_sha256 = sha2('same', 256)").collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(0, 1000)}
    assert [r.doc_id for r in got if r.kept] == [0]


def test_shards_match_the_mixture(spark, odd, none):
    rows = spark.range(1003).selectExpr("id as doc_id", "if(id % 3 = 0, 'big', 's' || id % 7) as source")
    got = stratified_shards(rows, 10).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(got) == 1003
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    mixed = got.groupby(["source", "shard"]).size().unstack(fill_value=0)
    share = mixed.sum(axis=1) / 10
    bound = 2 + 2 * len(share) * share * 10 / 1003
    assert (mixed.sub(share, axis=0).abs().max(axis=1) <= bound).all()
    assert stratified_shards(odd, 40).columns == [*odd.columns, "shard", "slot"]
    assert stratified_shards(odd, 40).count() == odd.count()
    assert stratified_shards(none, 40).count() == 0


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_round_trip(odd, none):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    special = odd.sparkSession.createDataFrame(
        [(20, "a <|endoftext|> b\x01c \x01 d", "s0", None, None, None)], SCHEMA)
    rows = odd.unionByName(special)
    got = pack(rows, tokenizer("word_bpe_49k.json"), 2).toPandas()
    want = sorted((np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
                   for r in rows.where("doc_id <> 13").collect()))
    one = got[got.doc_id.notna() & (got.doc_id != 13)].sort_values(["doc_id", "start"])
    assert sorted(b"".join(g.ids) for _, g in one.groupby("doc_id")) == want
    lengths = got.groupby("sequence_id").length.sum()
    assert all(n == 4096 or n & (n - 1) == 0 for n in lengths)
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert list(g.offset) == [0, *np.cumsum(g.length)[:-1]]
    assert pack(none, tokenizer("word_bpe_49k.json"), 2).count() == 0


def test_words_split_where_the_tokenizer_splits():
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    whole, encoder = Tokenizer.from_file(path), WordEncoder(path)
    odd = [chr(i) for i in [*range(0xA1), 0x1680, *range(0x2000, 0x2070), 0x3000, 0xFEFF]]
    texts = [f"ab{c}cd {c} E{c}" for c in odd] + ["".join(odd), "don't <|endoftext|>x", "Σας e\u0301 \u0301e"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == \
            whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_share_their_parts():
    encoder = WordEncoder(tokenizer("word_bpe_49k.json"))
    encoder.encode(["Maße, MAßE. maße! (maße)\tMaße", None])
    assert set(encoder._known) == {"maße", ",", ".", "!", "(", ")"}


def test_parts_are_put_together_as_the_tokenizer_does():
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    whole, encoder, draw = Tokenizer.from_file(path), WordEncoder(path), random.Random(3)
    # Made-up texts of characters that are cut or folded in different ways.
    signs = [*"abZÀéÉßÿ×÷ªµ²½90.,!?_'", "'s", "'LL", "İ", "ſ", "Σ", "\u0301", "中", "\x01", "\x7f", "<|endoftext|>",
             *" \t\n\r\x0b\x1c\x85\xa0\u3000", " ", " "]
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == \
            whole.encode(text, add_special_tokens=False).ids, ascii(text)


def sources_by_sequence(spark, docs: dict[str, int]):
    """Tokens by sequence and source, of so many documents of 1,000 words per source."""
    rows = [(i, "the " * 1000, source) for i, source in enumerate(s for s, n in docs.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return pack(table, tokenizer("word_bpe_49k.json"), 2).join(table, "doc_id").toPandas() \
        .pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)


def test_windows_follow_the_mixture(spark):
    got = sources_by_sequence(spark, {"a": 300, "b": 100, "c": 50})
    share = got.sum() / got.sum().sum()
    full = got[got.sum(axis=1) == 4096]
    assert len(full) > 100 and ((full - 4096 * share).abs() <= 2 * 256).all(axis=None)


def test_every_source_is_spread_over_all_sequences(spark):
    got = sources_by_sequence(spark, {f"src{i}": 4 for i in range(100)})
    half = got.iloc[:len(got[got.sum(axis=1) == 4096]) // 2].sum()
    assert ((half - got.sum() / 2).abs() <= 2 * 256).all()


def test_personal_data():
    text = ("Mail a.b+c@mail.example.org, host 10.0.0.255 not 1.2.3.999, card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112, phone +1 (555) 010-9999, iban GB82 WEST 1234 5698 7654 32.")
    found = {(k, text[a:b]) for k, a, b in pii.find_spans(text)}
    assert found == {("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
                     ("iban", "GB82 WEST 1234 5698 7654 32")}
    assert "@" not in pii.redacted(text, pii.find_spans(text))
    assert pii.find_spans("ssn 123-45-6789") and not pii.find_spans("part 123-45-6789")
    zeros = "0" * 5000
    assert pii.find_spans(f"{zeros}.1.1.{zeros}7") == [("ip", 0, 10_006)]
    assert pii.find_spans("9" * 200_000) == pii.find_spans("a" * 200_000) == pii.find_spans(None) == []


@pytest.mark.parametrize("number, after", [
    ("BE68 5390 0754 7034", " BIC GEBABEBB"), ("AT61 1904 3002 3457 3201", " BIC"),
    ("ES91 2100 0418 4502 0005 1332", " CAIXESBB"), ("BE68539007547034", " BE68539007547034")])
def test_account_number_before_capitals(number, after):
    # Published example numbers.
    spans = pii.find_spans(f"Pay to {number}{after} today")
    assert ("iban", 7, 7 + len(number)) in spans
    assert number not in pii.redacted(number + after, pii.find_spans(number + after))


def test_personal_data_odd_rows(odd, none):
    assert pii.personal_data(odd).where("size(spans) = 0").count() == odd.count()
    assert sorted(map(str, pii.without_personal_data(odd).collect())) == sorted(map(str, odd.collect()))
    assert pii.personal_data(none).count() == 0


def test_lexicon_folds_and_excuses():
    lexicon = toxicity.Lexicon(stems={"zorg": 4.0})
    automaton = lexicon.automaton()
    weight = lambda text: lexicon.weight(automaton, text)
    assert weight("you 1d10t") == weight("you іdiоt") == weight("IDIOT!") == 3.0   # digits, Cyrillic
    assert weight("zorgling") == 4.0 and weight("xzorg") == 0
    assert weight("the trash can") == 0 and weight("trash, can") == 3.0
    assert weight("455 0") == weight("idiotic") == weight("") == 0
    assert lexicon.score(3.0, 100) > lexicon.score(3.0, 100_000) > 0 == lexicon.score(0, 0)


def test_learning_takes_one_python_process_a_task(spark, monkeypatch):
    inputs, frame = [], type(spark.range(0))
    plain = frame.mapInArrow

    def noted(self, *args):
        inputs.append(self._jdf.queryExecution().optimizedPlan().toString())
        return plain(self, *args)

    monkeypatch.setattr(frame, "mapInArrow", noted)
    rows = spark.createDataFrame([(i, "you are a " + ("blorf" if i % 2 else "friend"), i % 2) for i in range(100)],
                                 "doc_id long, text string, toxic int")     # made-up insults
    toxicity.learn_lexicon(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert len(inputs) > 2 and not any("MapInArrow" in plan for plan in inputs)


def test_toxicity_learns_from_labels(spark, odd, none):
    draw = random.Random(3)
    rows = []
    for i in range(900):
        text = [f"w{draw.randrange(400)}" for _ in range(40)]
        if i % 4 == 0:
            text[draw.randrange(40)] = "qar" + draw.choice(["ba", "do", "mi", "zu"])
        rows.append((i, " ".join(text).replace("w", "wo"), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.toxicity(docs, lexicon).join(docs, "doc_id").where("doc_id >= 600")
    assert scored.where("(score >= 0.3) <> (toxic = 1)").count() <= 3
    assert toxicity.toxicity(odd, lexicon).count() == odd.count()
    assert toxicity.without_toxic(odd, lexicon).columns == odd.columns
    assert toxicity.toxicity(none, toxicity.learn_lexicon(none, docs.select("doc_id", "toxic"))).count() == 0


def test_language_scores_form_a_distribution(spark):
    learned = Counter()
    for text in (b"abracadabra", b"abba baab", b""):
        padded = b"\xff" * 3 + text + b"\xff"
        learned.update(padded[i:i + 4] for i in range(len(text) + 1))
    contexts = (b"abra", b"ab", b"zz")
    asked = {(b"\0\0" + c + bytes([x]))[-4:] for c in contexts for x in range(256)}
    rows = [(int.from_bytes(s, "big"), learned[s]) for s in asked | set(learned)]
    chances = dict(string_chances(spark.createDataFrame(rows, "code long, n long"), order=3).collect())
    # Over all continuations of a context, the probabilities of the next byte sum to one.
    for c in contexts:
        assert sum(chances[int.from_bytes((b"\0\0" + c + bytes([x]))[-4:], "big")]
                   for x in range(256)) == pytest.approx(1.0)


def test_rare_strings_of_a_large_corpus_count(spark):
    # Among three million bytes, a word seen once still makes its repetition likely.
    rows = [(i, "common words again and again " * 1000, False) for i in range(104)]
    rows += [(200, "zyxwvut", False), (201, "zyxwvut", True), (202, "zywxvut", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in language_scores(docs, "held_out").where("doc_id >= 200").collect()}
    assert score[200] == score[201] > -9
    assert score[202] < score[201] - 3


def test_texts_share_their_questions_to_the_language_models():
    # What 12 MB of texts have in common is looked up once, not once for every few of them.
    rows = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(range(1200), pa.int64()), "text": ["common words " * 770] * 1200,
        "held_out": [i % 2 == 0 for i in range(1200)], "part": pa.array([3] * 1200, pa.int32())})
    block, = _indexer(ORDER)(iter([rows, rows.slice(0, 0)]))
    assert block["block"].to_pylist() == [3 * 2**20] and block["ends"].to_pylist() == [600]
    assert block["n"].to_pylist() == [[600 * 770] * 2]
    assert sum(block["times"][0].as_py()) == 600 * 770 * 13


def test_language_scores_odd_rows(odd, none):
    rows = odd.selectExpr("*", "doc_id % 5 = 0 as held_out")
    got = language_scores(rows, "held_out").collect()
    assert len(got) == odd.count()
    by_id = {r.doc_id: r for r in got}
    assert by_id[5].n_tokens == 1 and by_id[9].n_tokens == 30_001 and by_id[5].held_out
    assert all(r.score < 0 and r.base_score < 0 for r in got)
    assert language_scores(none.selectExpr("*", "false as held_out"), "held_out").count() == 0


def test_licenses(odd, none):
    text = "Some text.\nReleased under the MIT License.\nMore. Licensed under CC BY-SA 4.0. A license to sing."
    assert [(n, text[a:b]) for n, _, a, b in licenses.find_licenses(text)] == [
        ("MIT", "Released under the MIT License."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.")]
    assert licenses.license_notices(odd).where("size(found) = 0").count() == odd.count()
    assert licenses.license_notices(none).count() == 0


def test_licenses_inside_longer_passages():
    text = "This software is released under the MIT license, see LICENSE for details."
    assert [(n, text[a:b]) for n, _, a, b in licenses.find_licenses(text)] == [
        ("MIT", "released under the MIT license")]
    header = ("/*\n * This program is free software: you can redistribute it and/or modify\n"
              " * it under the terms of the GNU General Public License as published by\n"
              " * the Free Software Foundation, either version 3 of the License, or\n"
              " * (at your option) any later version.\n *\n"
              " * This program is distributed in the hope that it will be useful,\n"
              " * but WITHOUT ANY WARRANTY.\n */\nint main() {}\n")
    assert [f[0] for f in licenses.find_licenses(header)] == ["GPL-3.0-or-later"]


def test_license_versions_and_complete_texts():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of "
              "the GNU General Public License as published by the Free Software Foundation; either version "
              "2 of the License, or (at your option) any later version.")
    assert [f[0] for f in licenses.find_licenses(header)] == ["GPL-2.0-or-later"]
    for name, text in licenses.TEMPLATES:
        found = licenses.find_licenses(f"Copyright 2020 A. Writer\n\n{text}\n\nOther words follow here.")
        assert [f[0] for f in found] == [name]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "Unlicense"} <= {
        name for name, text in licenses.TEMPLATES if len(text) > 1000}


def test_segmentations_round_trip(odd, none):
    model = tokenizer("piece_bpe_32k.model")
    samples = sample_segmentations(odd.where("doc_id <> 13"), model).persist()
    texts = {r.doc_id: r.text for r in odd.where("doc_id <> 13").collect()}
    assert all(r.text == (texts[r.doc_id] or "") for r in decode_segmentations(samples, model).collect())
    assert samples.groupBy("doc_id", "ids").count().where("count > 1").count() == 0
    assert samples.where("doc_id = 5").count() == 1 and samples.where("doc_id = 1").count() == 2
    assert sample_segmentations(none, model).count() == 0
    assert decode_segmentations(samples.limit(1).selectExpr("doc_id", "cast(null as array<int>) ids"), model) \
        .first().text is None


def every_segmentation(pieces: Pieces, word: str) -> dict[tuple, float]:
    """All ways to cut a word with their probabilities, by plain recursion over the model's pieces."""
    model = pieces.model
    score = {model.id_to_piece(i): (i, 1 / (2 - model.get_score(i))) for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}

    def cuts(rest: str) -> list[tuple[tuple, float]]:
        if not rest:
            return [((), 1.0)]
        return [((score[rest[:n]][0], *ids), score[rest[:n]][1] * p) for n in range(1, len(rest) + 1)
                if rest[:n] in score for ids, p in cuts(rest[n:])]

    found = cuts("▁" + word.replace(" ", "▁"))
    total = sum(p for _, p in found)
    return {ids: p / total for ids, p in found}


@pytest.mark.parametrize("text", ["the", "a cat"])
def test_segmentations_follow_their_probabilities(text):
    pieces = Pieces(tokenizer("piece_bpe_32k.model"))
    chance, n = every_segmentation(pieces, text), 20_000
    samples = pieces.sample([text] * n, 2, np.random.default_rng(3).integers(0, 2**63, n))
    drawn = Counter(tuple(tuple(ids.tolist()) for ids, _, _ in found) for found in samples)
    assert all(a != b for a, b in drawn)
    # The second is drawn from what the first leaves, by the same probabilities.
    for a, b in itertools.permutations(chance, 2):
        assert abs(drawn[a, b] / n - chance[a] * chance[b] / (1 - chance[a])) < 0.015
    for found in samples[:100]:
        assert all(np.isclose(log_p, np.log(chance[tuple(ids.tolist())])) for ids, log_p, _ in found)
    # Weighted by their inclusion scores, samples stand for all segmentations without bias.
    for a in chance:
        weighted = [np.exp(log_p - inclusion) for found in samples for ids, log_p, inclusion in found
                    if tuple(ids.tolist()) == a]
        assert abs(sum(weighted) / n - chance[a]) < 0.015


def test_segmentations_depend_on_the_key_alone():
    pieces = Pieces(tokenizer("piece_bpe_32k.model"))
    texts = ["the first text", "", "naïve 漢字 \U0001F600\n\tlines", "x" * 3000, " ".join(words(5, 400))]
    keys = np.arange(5, dtype=np.int64) - 2
    plain = lambda found: [(ids.tolist(), round(log_p, 6), round(inclusion, 6)) for ids, log_p, inclusion in found]
    together = pieces.sample(texts, 4, keys)
    for i, text in enumerate(texts):
        assert plain(pieces.sample([text], 4, keys[i:i + 1])[0]) == plain(together[i])
        assert all(pieces.model.decode(ids.tolist()) == text for ids, _, _ in together[i])
        assert len({tuple(ids.tolist()) for ids, _, _ in together[i]}) == (4 if text else 1)


def test_fingerprints(odd, none):
    got = compare_with_edits(odd).collect()
    assert len(got) == odd.count()
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[1] == prints[2] == prints[None] or prints[1] == prints[2]
    assert prints[9] == prints[10] != prints[1] and all(0 <= r.near_edited <= 1 for r in got)
    text = {r.doc_id: r.text for r in odd.collect()}
    edited = {r.doc_id: r.edited_sha256 for r in got}
    n = len(text[1]) // 4
    assert edited[1] == sha256((text[1][:len(text[1]) - n] + text[2][:n]).encode()).hexdigest()
    near = {r.doc_id: r.near_next for r in got}
    assert near[9] == 1.0 and near[14] < 0.2
    assert compare_with_edits(none).count() == 0
