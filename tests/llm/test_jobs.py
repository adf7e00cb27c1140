"""The pipeline's stages and the jobs over whole tables.

All texts, labels and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
from binascii import crc32
from hashlib import sha256

import pytest

import corpus_pipeline
from loomspark.llm import queries

# The last columns clash with names that stages and operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _id long, _kept string, _sha string, "
          "kept boolean, part int, `key` string")
INSULTS = ["qarba", "qardo", "qarmi"]


def text(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"wo{draw.randrange(900)}" for _ in range(n))


def rows() -> list[tuple]:
    found = [(i, text(i) + (f" {INSULTS[i % 3]}" * 3 if i % 4 == 0 else "")) for i in range(400)]
    found += [(1000, text(1).upper()), (1001, text(2) + " more"), (1002, None), (1003, ""), (1004, " \n"),
              (1005, text(3, 20_000)), (1006, "write to ann@mail.example or 10.0.0.1 " + text(500)),
              (1, text(1)), (None, text(7)), (None, None), (1007, "short")]
    return [(i, t, None if n % 7 == 0 else "en", None if n % 5 == 0 else f"s{n % 3}", len(t or ""), n, "clash", "clash",
             False, n, None) for n, (i, t) in enumerate(found)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, text(9)[:200]), (2, None), (3, "nowhere to be found")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_pass_on_what_they_keep(spark, tables):
    docs = queries.documents(spark, tables)
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).persist()
        ids[name] = sorted((r.doc_id for r in docs.collect()), key=str)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
        if name == "personal data":
            assert "ann@" not in "".join(r.text or "" for r in docs.collect())
    toxic = {i for i in range(400) if i % 4 == 0}
    assert not toxic & {*ids["toxicity"]} and len(ids["toxicity"]) == len(rows()) - len(toxic)
    # The smallest id of equal texts stays: null counts as empty, and rows without an id go first.
    assert {*ids["toxicity"]} - {*ids["exact duplicates"]} == {1000, 1003, None}
    assert ids["exact duplicates"].count(1) == 1
    assert {*ids["exact duplicates"]} - {*ids["near duplicates"]} == {1001}
    assert ids["personal data"] == ids["near duplicates"]
    assert {*ids["packing"]} == {*ids["personal data"]}


def test_stages_take_empty_tables(spark, tables):
    none = queries.documents(spark, tables).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_folds_thresholds_and_digests(spark, tables):
    held_out = lambda i, n, rest: i is not None and crc32(str(i).encode()) % n == rest
    toxicity = queries.score_toxicity(spark, tables).collect()
    assert len(toxicity) == len(rows())
    assert all(bool(r.held_out) == held_out(r.doc_id, 4, 2) for r in toxicity if r.doc_id is not None)
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in toxicity)
    data = {r.doc_id: r for r in queries.find_personal_data(spark, tables).collect()}[1006]
    assert (data.n_email, data.n_ip, data.n_card, data.n_phone) == (1, 1, 0, 0)
    assert data.spans == "email:9:25,ip:29:37" and data.base_sha256 == sha256(data.spans.encode()).hexdigest()
    shards = queries.shard_documents(spark, tables).toPandas()
    assert {*shards.shard} == {*range(40)} and shards.groupby("shard").size().agg(lambda n: n.max() - n.min()) <= 1
    assert all(r.text_crc32 == crc32((t or "").encode()) for r, t in
               ((r, dict((x[0], x[1]) for x in rows()).get(r.doc_id)) for r in shards.itertuples())
               if r.doc_id == r.doc_id and r.doc_id != 1)
    found = {r.doc_id: r for r in queries.find_contamination(spark, tables).collect()}
    assert found[9].contaminated and found[9].items_sha256 == sha256(b"1").hexdigest() and not found[10].contaminated
    proofs = queries.verify_documents(spark, tables).collect()
    # Only one text has a line feed to lose.
    assert {r.doc_id for r in proofs if not r.verified} == {i for i in [1004] if crc32(str(i).encode()) % 2 == 0}


def test_segmentations_decode_to_their_texts(spark, tables):
    digests = {(r.doc_id, sha256((r.text or "").encode()).hexdigest()) for r in queries.documents(spark, tables).collect()}
    found = queries.segment_documents(spark, tables).collect()
    assert {(r.doc_id, r.text_sha256) for r in found} == digests
