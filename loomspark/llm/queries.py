"""Jobs over a folder of tables that apply one operator each to all documents.

Each takes ``(spark, tables_dir)``; ``tables_dir`` holds ``documents`` (``doc_id, text,
lang, source, n_chars``) and, where a job needs them, ``labels`` (``doc_id, toxic``) and
``benchmark`` (``item_id, text``) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm import packing, pii, sharding
from loomspark.llm import toxicity as tox
from loomspark.llm.alignment import align_tokenizers
from loomspark.llm.decontamination import contamination
from loomspark.llm.exact_dedup import exact_duplicates
from loomspark.llm.fingerprints import compare_with_edits
from loomspark.llm.licenses import license_notices
from loomspark.llm.manifest import prove_documents, text_of
from loomspark.llm.near_dedup import near_duplicates
from loomspark.llm.ppm import language_scores
from loomspark.llm.segmentations import decode_segmentations, sample_segmentations

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
DOCUMENT_END = 2
SHARDS = 40


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(divisor: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in four is held out of learning."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(4) != 2)
    scores = tox.toxicity(docs, tox.learn_lexicon(docs, labels))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= tox.THRESHOLD).cast("int").alias("predicted"), "weight")


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document; the row with the largest id stays."""
    return exact_duplicates(documents(spark, tables_dir), keep="largest")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; all shards hold the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.stratified_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4,096 tokens."""
    pieces = packing.pack(documents(spark, tables_dir), tokenizer_path(), DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` digests the spans of the four kinds that need no context.
    """
    base = pii.KINDS[:4]
    is_base = lambda s: s.kind.isin(*base)
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    found = pii.personal_data(documents(spark, tables_dir))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in base]
    return found.select("doc_id", *counts,
                        F.sha2(text(F.filter("spans", is_base)), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; one fold in ten is held out of learning."""
    docs = documents(spark, tables_dir).withColumn("held_out", _fold(10) == 0)
    return language_scores(docs, "held_out")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document, and the closest one."""
    closest = F.array_max(F.transform("found", lambda f: F.struct(f.dice, f.license)))
    return license_notices(documents(spark, tables_dir)).select(
        "doc_id", closest.license.alias("license"), closest.dice.alias("dice"), "found")


def segment_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document into subword pieces, and the digest of
    the text that each decodes to."""
    model = tokenizer_path(PIECE_MODEL)
    samples = decode_segmentations(sample_segmentations(documents(spark, tables_dir), model), model)
    return samples.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next one."""
    return compare_with_edits(documents(spark, tables_dir))


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return align_tokenizers(documents(spark, tables_dir), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document against the manifest of the table.

    To show that changes are found, the line feeds of every second document, by a checksum
    of its id, are left out when it is checked.
    """
    text = F.col("text")
    changed = F.when(_fold(2) == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    proofs = prove_documents(documents(spark, tables_dir), changed)
    return proofs.select(
        "doc_id", *(text_of(c).alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(text_of("siblings"), 256).alias("proof_sha256"), text_of("folded_root").alias("folded_root"), "verified")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and those items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(documents(spark, tables_dir), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
