"""Parsing the headerless CSV backfill feeds.

Lines are parsed with Spark's CSV reader semantics (``from_csv``) using
standard quoting: a quoted field may hold commas and ``""`` inside quotes is
one quote.  Text fields are kept as they are, white space included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.functions.time import parse_utc_timestamp
from loomspark.sources import fs

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

ACCOUNTS, SUBSCRIPTIONS, EVENT_TYPES, EVENTS = "accounts", "subscriptions", "event_types", "events"

# Fields of each feed, in file order.
FEED_FIELDS = {
    ACCOUNTS: ["id", "channel", "dateOfBirth", "country"],
    SUBSCRIPTIONS: ["id", "accountID", "product", "startDate", "endDate", "mrr", "quantity",
                    "units", "billPeriodMonths"],
    EVENT_TYPES: ["eventTypeID", "eventTypeName"],
    EVENTS: ["accountID", "eventTime", "eventTypeID"],
}


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of all files below a folder: ``feed, file_name, line_no, line, loaded_at``.

    ``file_name`` is the path below the folder and ``feed`` its first part; ``loaded_at`` is
    the file's modification time.  Large files are read in several splits: a line's number
    is its place in its split plus the lines of the splits before it.
    """
    root = fs.absolute_path(spark, folder).rstrip("/")
    path = F.url_decode(F.replace(F.parse_url("_metadata.file_path", F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.substring(path, len(root) + 2, 2**31 - 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("row").alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return lines.join(splits, ["file_name", "split"]).select(
        F.substring_index("file_name", "/", 1).alias("feed"), "file_name",
        (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "line", "loaded_at")


def _fields(lines: DataFrame, feed: str) -> DataFrame:
    names = FEED_FIELDS[feed]
    schema = ", ".join(f"{n} string" for n in names)
    parsed = F.from_csv(F.col("line"), schema, CSV_OPTIONS)
    return (lines.filter(F.col("feed") == F.lit(feed))
            .select("file_name", "line_no", parsed.alias("_f"))
            .select("file_name", "line_no", *[F.col(f"_f.{n}").alias(n) for n in names]))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _strict_int(c: str) -> Column:
    """Value of an optional integer field: an optional sign and digits within
    32-bit range, otherwise null (empty, decimal or text)."""
    s = F.col(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def parse_accounts(lines: DataFrame) -> DataFrame:
    """Account lines: a line with three fields, or an empty fourth, gives country ""."""
    f = _fields(lines, ACCOUNTS)
    return f.select("file_name", "line_no", F.col("id").cast("int").alias("id"),
                    _text("channel").alias("channel"),
                    F.col("dateOfBirth").cast("date").alias("dateOfBirth"),
                    _text("country").alias("country"))


def parse_subscriptions(lines: DataFrame) -> DataFrame:
    """Subscription lines; non-integer mrr, quantity or units become null."""
    f = _fields(lines, SUBSCRIPTIONS)
    return f.select("file_name", "line_no", F.col("id").cast("int").alias("id"),
                    F.col("accountID").cast("int").alias("accountID"),
                    _text("product").alias("product"),
                    F.col("startDate").cast("date").alias("startDate"),
                    F.col("endDate").cast("date").alias("endDate"),
                    _strict_int("mrr").alias("mrr"), _strict_int("quantity").alias("quantity"),
                    _strict_int("units").alias("units"),
                    F.col("billPeriodMonths").cast("int").alias("billPeriodMonths"))


def parse_event_types(lines: DataFrame) -> DataFrame:
    """Event-type lines; an id listed twice gives two rows."""
    f = _fields(lines, EVENT_TYPES)
    return f.select("file_name", "line_no", F.col("eventTypeID").cast("int").alias("eventTypeID"),
                    _text("eventTypeName").alias("eventTypeName"))


def parse_events(lines: DataFrame) -> DataFrame:
    """Event lines; times are UTC, unknown accounts and types are kept."""
    f = _fields(lines, EVENTS)
    return f.select("file_name", "line_no", F.col("accountID").cast("int").alias("accountID"),
                    parse_utc_timestamp(F.col("eventTime")).alias("eventTime"),
                    F.col("eventTypeID").cast("int").alias("eventTypeID"))
