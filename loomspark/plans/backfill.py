"""CSV backfill: load the four feeds, publish them as keyed topics, enrich.

Arrival order within a feed is (file_name, line_no).  Tables (accounts,
subscriptions, event types) are published before any event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.functions import json_codec as J
from loomspark.operators import enrich as E
from loomspark.operators import latest as L
from loomspark.operators.ordering import number_within
from loomspark.plans import decoded_sql as D
from loomspark.plans import inputs as I
from loomspark.plans.enrichment import enrich_as_of_arrival
from loomspark.session import new_run_dir
from loomspark.sources import csv_feed as C


def load_accounts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account rows of the accounts feed."""
    return C.parse_accounts(I.csv_lines(spark, tables_dir))


def load_subscriptions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed subscription rows of the subscriptions feed."""
    return C.parse_subscriptions(I.csv_lines(spark, tables_dir))


def load_event_types_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the event-types feed."""
    return C.parse_event_types(I.csv_lines(spark, tables_dir))


def load_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the events feed."""
    return C.parse_events(I.csv_lines(spark, tables_dir))


def feed_records(lines: DataFrame, feed: str) -> DataFrame:
    """One feed as topic records: topic, file position, key and compact JSON value."""
    if feed == C.ACCOUNTS:
        rows, spec, key = C.parse_accounts(lines), J.ACCOUNT, "id"
    elif feed == C.SUBSCRIPTIONS:
        rows, spec, key = C.parse_subscriptions(lines), J.SUBSCRIPTION, "id"
    elif feed == C.EVENT_TYPES:
        rows, spec, key = C.parse_event_types(lines), J.EVENT_TYPE, "eventTypeID"
    else:
        rows, spec, key = C.parse_events(lines), J.EVENT, "accountID"
    return rows.select(F.lit(feed).alias("topic"), "file_name", "line_no",
                       J.record_key(F.col(key)).alias("key"), J.encode_json(spec).alias("value"))


def _numbered(records: DataFrame) -> DataFrame:
    return number_within(records, ["topic"], ["file_name", "line_no"], "seq") \
        .select("topic", "seq", "key", "value")


def publish_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the four feeds to keyed topic folders under ``out_dir``.

    The three table feeds are written (and committed) first, then events, so
    a consumer never sees an event before the tables it refers to.
    """
    lines = I.csv_lines(spark, tables_dir)
    tables = None
    for feed in (C.ACCOUNTS, C.SUBSCRIPTIONS, C.EVENT_TYPES):
        recs = feed_records(lines, feed)
        tables = recs if tables is None else tables.unionByName(recs)
    _numbered(tables).write.partitionBy("topic").mode("errorifexists").parquet(f"{out_dir}/tables")
    _numbered(feed_records(lines, C.EVENTS)).write.partitionBy("topic") \
        .mode("errorifexists").parquet(f"{out_dir}/events")


def backfill_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV backfill and return every published record:
    topic, seq (1, 2, 3 ... per topic in file order), key, value."""
    out = new_run_dir(spark, "backfill_topics")
    publish_backfill(spark, tables_dir, out)
    schema = "seq bigint, key string, value string, topic string"
    read = spark.read.schema(schema).parquet(f"{out}/tables").unionByName(
        spark.read.schema(schema).parquet(f"{out}/events"))
    return read.select("topic", "seq", "key", "value")


def enrich_events_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the CSV events with the CSV tables loaded first.

    Current type and account: last line per id; subscription of an account:
    last subscription line naming it (later moves do not detach it).
    """
    lines = I.csv_lines(spark, tables_dir)
    order = L.LINE_ORDER
    types = L.latest_event_types(C.parse_event_types(lines), order)
    accounts = L.latest_accounts(C.parse_accounts(lines), order)
    subs = L.latest_subscription_per_account(C.parse_subscriptions(lines), order)
    return E.enrich_with_current_tables(C.parse_events(lines), types, accounts, subs)


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of a folder of CSV files, as the feed loaders take them."""
    return C.read_csv_folder(spark, folder).drop("loaded_at")


def enrich_csv_files_as_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a folder of CSV files in the order they were loaded.

    Each event line meets the type, account and subscription lines of files loaded no
    later than its own.  Lines of files loaded at the same time follow file name and line.
    """
    lines = C.read_csv_folder(spark, folder)
    files = number_within(lines.select(F.lit(0).alias("all"), "file_name", "loaded_at").distinct(),
                          ["all"], ["file_name"], "partition_id") \
        .select("file_name", "partition_id", F.col("loaded_at").alias("log_time"))
    arrived = lambda rows: rows.join(files, "file_name").drop("file_name") \
        .withColumnRenamed("line_no", "log_offset")
    return enrich_as_of_arrival(arrived(C.parse_events(lines)), arrived(C.parse_event_types(lines)),
                                arrived(C.parse_accounts(lines)), arrived(C.parse_subscriptions(lines)),
                                account_ties=("partition_id", "log_offset"))


# ------------------------------------------------------- reference SQL (DuckDB)

def _fields_sql(feed: str) -> str:
    """CTE ``<feed>_fields``: each line of a feed split into its CSV fields
    (quoted fields unquoted, doubled quotes resolved)."""
    return f"""{feed}_fields AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                                       ELSE f END) AS f
  FROM csv_lines WHERE feed = '{feed}')"""


def _opt_int_sql(i: int) -> str:
    return f"CASE WHEN regexp_matches(f[{i}], '^[+-]?[0-9]+$') THEN TRY_CAST(f[{i}] AS INT) END"


_CSV_TABLES = f"""{_fields_sql('accounts')},
{_fields_sql('subscriptions')},
{_fields_sql('event_types')},
{_fields_sql('events')},
csv_accounts AS (
  SELECT file_name, line_no, CAST(f[1] AS INT) AS id, coalesce(f[2], '') AS channel,
         CAST(f[3] AS DATE) AS dateOfBirth, coalesce(f[4], '') AS country FROM accounts_fields),
csv_subscriptions AS (
  SELECT file_name, line_no, CAST(f[1] AS INT) AS id, CAST(f[2] AS INT) AS accountID,
         coalesce(f[3], '') AS product, CAST(f[4] AS DATE) AS startDate, CAST(f[5] AS DATE) AS endDate,
         {_opt_int_sql(6)} AS mrr, {_opt_int_sql(7)} AS quantity, {_opt_int_sql(8)} AS units,
         CAST(f[9] AS INT) AS billPeriodMonths FROM subscriptions_fields),
csv_event_types AS (
  SELECT file_name, line_no, CAST(f[1] AS INT) AS eventTypeID, coalesce(f[2], '') AS eventTypeName
  FROM event_types_fields),
csv_events AS (
  SELECT file_name, line_no, CAST(f[1] AS INT) AS accountID, CAST(f[2] AS TIMESTAMP) AS eventTime,
         CAST(f[3] AS INT) AS eventTypeID FROM events_fields)"""

LOAD_ACCOUNTS_CSV_SQL = f"WITH {_CSV_TABLES}\nSELECT * FROM csv_accounts"
LOAD_SUBSCRIPTIONS_CSV_SQL = f"WITH {_CSV_TABLES}\nSELECT * FROM csv_subscriptions"
LOAD_EVENT_TYPES_CSV_SQL = f"WITH {_CSV_TABLES}\nSELECT * FROM csv_event_types"
LOAD_EVENTS_CSV_SQL = f"WITH {_CSV_TABLES}\nSELECT * FROM csv_events"

ENRICH_EVENTS_FROM_CSV_SQL = f"""WITH {_CSV_TABLES},
cur_types AS (SELECT * FROM csv_event_types QUALIFY row_number() OVER (
  PARTITION BY eventTypeID ORDER BY file_name DESC, line_no DESC) = 1),
cur_accounts AS (SELECT * FROM csv_accounts QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1),
sub_per_account AS (SELECT * FROM csv_subscriptions QUALIFY row_number() OVER (
  PARTITION BY accountID ORDER BY file_name DESC, line_no DESC) = 1)
SELECT a.channel, a.dateOfBirth, a.country, e.eventTime, t.eventTypeName, s.id AS subscriptionID,
       e.accountID, s.product, s.startDate AS subscriptionStartDate, s.endDate AS subscriptionEndDate,
       s.mrr, s.quantity, s.units, s.billPeriodMonths
FROM csv_events e
JOIN cur_types t ON t.eventTypeID = e.eventTypeID
JOIN cur_accounts a ON a.id = e.accountID
JOIN sub_per_account s ON s.accountID = e.accountID"""

BACKFILL_TOPICS_SQL = f"""WITH {_CSV_TABLES},
records AS (
  SELECT 'accounts' AS topic, file_name, line_no, CAST(id AS VARCHAR) AS key,
         {D.ACCOUNT_JSON}::VARCHAR AS value FROM csv_accounts
  UNION ALL
  SELECT 'subscriptions', file_name, line_no, CAST(id AS VARCHAR),
         {D.SUBSCRIPTION_JSON}::VARCHAR FROM csv_subscriptions
  UNION ALL
  SELECT 'event_types', file_name, line_no, CAST(eventTypeID AS VARCHAR),
         json_object('eventTypeID', eventTypeID, 'eventTypeName', eventTypeName)::VARCHAR
  FROM csv_event_types
  UNION ALL
  SELECT 'events', file_name, line_no, CAST(accountID AS VARCHAR),
         json_object('accountID', accountID, 'eventTime', epoch_ms(eventTime),
                     'eventTypeID', eventTypeID)::VARCHAR FROM csv_events)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY file_name, line_no) AS seq, key, value
FROM records"""
