"""Activity counting over the enriched-events topic.

Valid enriched records are counted per record key (the key as written, even
where it differs from the body's account id); invalid records and records
without a key are skipped without failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.operators.counts import running_count
from loomspark.plans import decoded_sql as D
from loomspark.plans.codecs import decode_enriched_lenient
from loomspark.session import new_run_dir


def counted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records that the counting job counts: valid and keyed."""
    return decode_enriched_lenient(spark, tables_dir).filter(F.col("key").isNotNull())


def count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every counted record, its key's count right after it (log-offset order)."""
    recs = counted_records(spark, tables_dir).select("key", "partition_id", "log_offset")
    return running_count(recs, ["key"], ["log_offset", "partition_id"]).select(
        "key", "partition_id", "log_offset", "count")


def run_activity_analysis(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The counting job: emit the running-count changelog to
    ``out_dir/count_changelog`` (one update per counted record) and return
    its path."""
    path = f"{out_dir}/count_changelog"
    count_changelog(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return path


def analyze_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of valid enriched events per record key.

    Runs the counting job, which emits its changelog, and returns each key's
    last (largest) count from that changelog.
    """
    path = run_activity_analysis(spark, tables_dir, new_run_dir(spark, "analyze_activity"))
    changelog = spark.read.parquet(path)
    return changelog.groupBy("key").agg(F.max("count").alias("count"))


def running_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of the counting job: each counted record with its key's new count."""
    return count_changelog(spark, tables_dir)


ANALYZE_ACTIVITY_SQL = D.with_ctes(D.ENRICHED_EVENTS) + """
SELECT key, count(*) AS count FROM enriched_decoded WHERE key IS NOT NULL GROUP BY key"""

RUNNING_COUNT_CHANGELOG_SQL = D.with_ctes(D.ENRICHED_EVENTS) + """
SELECT key, partition_id, log_offset,
       count(*) OVER (PARTITION BY key ORDER BY log_offset, partition_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM enriched_decoded WHERE key IS NOT NULL"""
