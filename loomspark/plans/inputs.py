"""Loading the application's tables from a folder, decoded and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomspark.functions import json_codec as J
from loomspark.schemas import CSV_LINES_DDL, LOOKUP_REQUESTS_DDL
from loomspark.sources import fs
from loomspark.sources.topics import read_topic, read_topic_stream

ACCOUNT_TOPIC = "account_topic"
SUBSCRIPTION_TOPIC = "subscription_topic"
EVENT_TYPE_TOPIC = "event_type_topic"
EVENT_TOPIC = "event_topic"
ENRICHED_TOPIC = "enriched_topic"
CSV_LINES = "csv_lines"
LOOKUP_REQUESTS = "lookup_requests"

TOPIC_SPECS = {
    ACCOUNT_TOPIC: J.ACCOUNT,
    SUBSCRIPTION_TOPIC: J.SUBSCRIPTION,
    EVENT_TYPE_TOPIC: J.EVENT_TYPE,
    EVENT_TOPIC: J.EVENT,
    ENRICHED_TOPIC: J.ENRICHED_EVENT,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, tables_dir: str, name: str, *, for_decoding: bool = True) -> DataFrame:
    """Raw topic records (key, value, partition_id, log_offset, log_time).

    ``for_decoding`` spreads a scan with too few splits over the cores.
    """
    return read_topic(spark, table_path(tables_dir, name), spread_splits=for_decoding)


def topic_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table read in place as a stream from its first record.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is picked out of ``tables_dir`` by name.
    """
    path = table_path(tables_dir, name)
    if fs.is_dir(spark, path):
        return read_topic_stream(spark, path)
    return read_topic_stream(spark, tables_dir, file_glob=f"{name}.parquet")


def decoded(spark: SparkSession, tables_dir: str, name: str, *, keep_key: bool = False,
            strict: bool = True) -> DataFrame:
    """Typed records of a topic with their log position; strict decoding fails
    the job on an invalid value, lenient decoding skips it."""
    raw = topic(spark, tables_dir, name)
    if not keep_key:
        raw = raw.drop("key")
    decode = J.decode_strict if strict else J.decode_lenient
    return decode(raw, TOPIC_SPECS[name])


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV backfill lines: feed, file_name, line_no, line."""
    return spark.read.schema(CSV_LINES_DDL).parquet(table_path(tables_dir, CSV_LINES))


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup service's request log."""
    return spark.read.schema(LOOKUP_REQUESTS_DDL).parquet(table_path(tables_dir, LOOKUP_REQUESTS))
