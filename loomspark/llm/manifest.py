"""Merkle manifest of a table of documents, and proofs checked by a recursive query.

Each document is a leaf.  The leaves of a source form a tree in which every three
consecutive nodes have one parent, and the roots of all sources form a tree above them in
the same way.  Trees are built level by level and stored as links: a node, its parent,
and the digests of the node's siblings before and after it.

A recursive query then starts at every leaf and ascends link by link, appending the
siblings it passes and folding its own digest with them.  Near the root, few nodes stand
above very many leaves, and every one of those leaves would repeat the same steps.  So a
first recursive query, over these nodes alone, joins their links into one long link up to
the root.  A leaf takes short links below and one long link above, and no node that is
joined has more than a small share of the leaves under it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.operators.ordering import number_within
from loomspark.session import new_run_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3                 # children of a node
_SHORT_LEAVES = 27      # links below nodes of so few leaves are always short
# So are links below nodes of at most this fraction of all leaves.  Above them stand at most
# some 100,000 nodes, however many leaves there are, so that their links fit every task.
_SHARE = 30_000
_TASK_NODES = 50_000
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# A digest folded with the siblings of one link after another.
_FOLD = """aggregate(e.steps, {start}, (h, s) ->
    unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256)))"""
_SIBLINGS = "array_join(transform(e.steps, s -> hex(concat(s.before, s.after))), '')"

LONG_LINKS_SQL = """
WITH RECURSIVE path(node, at, steps, subroot) AS (
    SELECT node, parent, steps, subroot FROM {links} WHERE starts
    UNION ALL
    SELECT /*+ BROADCAST(e) */ p.node, e.parent, concat(p.steps, e.steps), coalesce(p.subroot, e.subroot)
    FROM path p JOIN {links} e ON e.node = p.at WHERE p.at <> 'root'
)
SELECT node, at AS parent, steps, subroot FROM path WHERE at = 'root'
"""

CLIMB_SQL = f"""
WITH RECURSIVE climb(doc_id, leaf, at, folded, siblings, subroot) AS (
    SELECT doc_id, leaf, node, changed, CAST('' AS BINARY), CAST(NULL AS BINARY) FROM {{leaves}}
    UNION ALL
    SELECT c.doc_id, c.leaf, e.parent, {_FOLD.format(start="c.folded")},
           concat(c.siblings, unhex({_SIBLINGS})), coalesce(c.subroot, e.subroot)
    FROM climb c JOIN {{links}} e ON e.node = c.at WHERE c.at <> 'root'
)
SELECT doc_id, leaf, folded, siblings, subroot FROM climb WHERE at = 'root'
"""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values, each led by its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256))


def text_of(digest: str) -> Column:
    return F.lower(F.hex(digest))


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """A recursive query makes a row per leaf and step, however many there are."""
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def build_levels(nodes: DataFrame, path: str, name: str) -> tuple[DataFrame | None, DataFrame]:
    """Build a tree over each group of nodes: its links, and the one node left per group.

    ``nodes`` has ``tree`` (the group), ``place`` (0 up), ``width`` (nodes in the group),
    ``node`` (its name), ``digest`` and ``leaves`` (how many stand below it).  Each level
    is written below ``path``; a run of siblings is at most three rows, so no group of
    nodes meets in one task.
    """
    links, tops, level = None, nodes.where("width = 1"), 0
    size = nodes.agg(F.max("width").alias("widest"), F.count("*").alias("rows")).first()
    widest, rows = size["widest"] or 0, size["rows"]
    while widest > 1:
        level, widest, rows = level + 1, -(-widest // RUN), -(-rows // RUN)
        run = F.floor(F.col("place") / RUN)
        runs = _written(nodes.where("width > 1").groupBy("tree", run.alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "node", "digest", "leaves"))).alias("children"),
            F.ceil(F.max("width") / RUN).alias("width")).coalesce(-(-rows // _TASK_NODES)), f"{path}/{level}")
        together = F.expr("lower(array_join(transform(children, c -> hex(c.digest)), ''))")
        parents = runs.select(
            "tree", "place", "width", F.concat_ws(".", F.lit(name), F.lit(level), "place", "tree").alias("node"),
            F.unhex(F.sha2(together, 256)).alias("digest"),
            F.expr("aggregate(children, 0L, (n, c) -> n + c.leaves)").alias("leaves"), "children")
        beside = "unhex(array_join(transform(filter(children, c -> c.place {} child.place), c -> hex(c.digest)), ''))"
        found = parents.select(F.col("node").alias("parent"), F.col("leaves").alias("under"), "children",
                               F.explode("children").alias("child")) \
            .select("child.node", "parent", "under", F.array(F.struct(
                F.expr(beside.format("<")).alias("before"), F.expr(beside.format(">")).alias("after"))).alias("steps"))
        links = found if links is None else links.unionByName(found)
        nodes = parents.drop("children")
        tops = tops.unionByName(nodes.where("width = 1"))
    return links, tops


def _shortened(links: DataFrame, root: str, total: int, path: str) -> DataFrame:
    """The links below nodes of few leaves, and one long link to the root where they end."""
    columns = ["node", "parent", "steps", "subroot"]
    is_short = F.col("under") <= max(_SHORT_LEAVES, total // _SHARE)
    links = _written(links.withColumn("parent", F.when(F.col("parent") == root, "root").otherwise(F.col("parent"))),
                     f"{path}/links")
    short = links.where(is_short)
    ends = short.select(F.col("parent").alias("node")).distinct().withColumn("starts", F.lit(True))
    steep = _written(links.where(~is_short).join(ends, "node", "left").withColumn(
        "starts", F.coalesce("starts", F.col("node").startswith("leaf."))), f"{path}/steep")
    with _unlimited_recursion(links.sparkSession):
        return _written(short.select(columns).unionByName(
            links.sparkSession.sql(LONG_LINKS_SQL, links=steep).select(columns)), f"{path}/climbable")


def prove_documents(docs: DataFrame, changed: Column, id_col: str = "doc_id", source_col: str = "source",
                    fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Build the manifest, then check each document with ``changed`` in place of its text.

    ``fields`` are the columns that a leaf covers, the last one being the text.  Returns
    one row per input row: ``doc_id``; ``leaf, subroot, root`` (digests of the document,
    its source and the whole table); ``siblings`` (the proof: all digests beside the way
    up, in order); ``folded_root`` (what the changed document and its siblings lead to);
    and ``verified`` (whether that is the root).  All digests are binary.

    Null values and sources count like any other; null ids come first, and rows that
    repeat an id stand in the order of their digests.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "manifest")
    covered = [F.col(c) for c in fields]
    original = leaf_digest(*covered)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("tree"),
        original.alias("digest"),
        F.when(~changed.eqNullSafe(covered[-1]), leaf_digest(*covered[:-1], changed)).alias("changed"))
    numbered = _written(number_within(rows, ["tree"], ["doc_id", "digest"], "place"), f"{path}/leaves")
    widths = _written(numbered.groupBy("tree").agg(F.count("*").alias("width")), f"{path}/sources")
    leaves = numbered.join(widths, "tree").select(
        "doc_id", "tree", (F.col("place") - 1).alias("place"), "width", "digest", "changed",
        F.concat_ws(".", F.lit("leaf"), "place", "tree").alias("node"), F.lit(1).cast("long").alias("leaves"))

    below, subroots = build_levels(leaves.drop("doc_id", "changed"), f"{path}/below", "source")
    number = widths.count()
    tops = number_within(subroots.select("tree", "node", "digest", "leaves").withColumn("all", F.lit("")),
                         ["all"], ["tree"], "place")
    tops = _written(tops.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"),
                                F.lit(number).cast("long").alias("width"), "node", "digest", "leaves"),
                    f"{path}/subroots")
    above, roots = build_levels(tops, f"{path}/above", "all")
    root = roots.first()
    top, total = (bytes(root["digest"]), root["leaves"]) if root else (b"", 0)

    marks = tops.select("node", F.col("digest").alias("subroot"))
    links = [part for part in (below and below.withColumn("subroot", F.lit(None).cast("binary")),
                               above and above.join(marks, "node", "left")) if part]
    start = leaves.select("doc_id", F.col("digest").alias("leaf"), "node",
                          F.coalesce("changed", "digest").alias("changed"))
    if links:
        climbable = _shortened(reduce(DataFrame.unionByName, links), root["node"], total, path)
        with _unlimited_recursion(spark):
            climbed = _written(spark.sql(CLIMB_SQL, leaves=start, links=climbable), f"{path}/climbed")
    else:
        climbed = start.select("doc_id", "leaf", F.col("changed").alias("folded"),
                               F.lit(b"").alias("siblings"), F.lit(None).cast("binary").alias("subroot"))
    return climbed.select(
        "doc_id", "leaf", F.coalesce("subroot", F.lit(top)).alias("subroot"),
        F.lit(top).alias("root"), "siblings", F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(top)).alias("verified"))
