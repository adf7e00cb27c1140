"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before kept.
Every stage but the last returns the columns of its input, whatever they are called.  Null
and empty texts are clean; all of them are copies of one empty text, of which one stays.
Rows without an id are handled like others, and an empty table gives an empty result.
``run`` writes each stage's result to the shared checkpoint folder and reads it again, so
a lost executor never sends the job back past the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm.exact_dedup import exact_duplicates, normalised
from loomspark.llm.near_dedup import near_duplicates
from loomspark.llm.packing import pack
from loomspark.llm.pii import without_personal_data
from loomspark.llm.queries import DOCUMENT_END, documents, tokenizer_path
from loomspark.llm.toxicity import learn_lexicon, without_toxic
from loomspark.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return without_toxic(docs, learn_lexicon(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id."""
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    digest = "_".join(["digest", *docs.columns])        # no column is called so
    rows = docs.withColumn(digest, F.sha2(normalised("text"), 256))
    return rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows[digest] == kept["_kept"]), "left_semi") \
        .dropDuplicates(["doc_id", digest]).drop(digest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    gone = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")) \
        .where("not kept")
    return docs.join(gone, "doc_id", "left_anti")


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, in sequences of 4,096 tokens."""
    return pack(docs, tokenizer_path(), DOCUMENT_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs, folder = documents(spark, tables_dir), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
