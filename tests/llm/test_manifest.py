"""The manifest against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from loomspark.llm.manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def runs_up(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root, and for each node the runs on its way up without itself, in halves."""
    ways = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for k in range(len(run)):
                for leaf in groups[i + k]:
                    ways[leaf].append([run[:k], run[k + 1:]])
            above.append(digest(*run))
            below.append([x for g in groups[i:i + 3] for x in g])
        nodes, groups = above, below
    return nodes[0], ways


def expected(rows, changed) -> list[tuple]:
    trees: dict[str | None, list] = {}
    for r in rows:
        values = (r.doc_id, r.source, r.lang, r.n_chars)
        trees.setdefault(r.source, []).append((r.doc_id, leaf_of(*values, r.text), leaf_of(*values, changed(r))))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for s in sources:
        trees[s].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        built[s] = runs_up([leaf for _, leaf, _ in trees[s]])
    root, tops = runs_up([built[s][0] for s in sources])
    out = []
    for s, top in zip(sources, tops):
        subroot, ways = built[s]
        for (doc, leaf, folded), way in zip(trees[s], ways):
            siblings = ""
            for before, after in way + top:
                siblings += "".join(before + after)
                folded = digest(*before, folded, *after)
            out.append((doc, leaf, subroot, root, siblings, folded, folded == root))
    return out


def proven(df, changed) -> list[tuple]:
    return [tuple(bytes(v).hex() if isinstance(v, (bytes, bytearray)) else v for v in r)
            for r in prove_documents(df, changed).select(
                "doc_id", "leaf", "subroot", "root", "siblings", "folded_root", "verified").collect()]


def test_proofs_match_plain_python(spark):
    rows = [(i, None if i % 17 == 0 else "hot" if i % 3 else f"s'{i % 11}\\", None if i % 5 == 0 else "en",
             i, f"line {i}\nend" if i % 4 else None, "clash", 1) for i in range(700)]
    rows += [(7, "hot", "en", 7, "again", None, None)] * 2 + [(None, "lone", None, None, "", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    cut = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    want = expected(df.collect(), lambda r: r.text.replace("\n", "") if r.text and r.doc_id is not None
                    and r.doc_id % 2 == 0 else r.text)
    got = proven(df, cut)
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert {v for *_, v in got} == {True, False}


def test_few_documents(spark):
    for rows in ([], [(1, "a", "en", 1, "x", "", 0)], [(i, "a", "en", 1, "x", "", 0) for i in range(2)],
                 [(i, f"s{i}", "en", 1, None, "", 0) for i in range(5)]):
        df = spark.createDataFrame(rows, SCHEMA)
        want = expected(df.collect(), lambda r: r.text) if rows else []
        assert sorted(map(str, proven(df, F.col("text")))) == sorted(map(str, want))
