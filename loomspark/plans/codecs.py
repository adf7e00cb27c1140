"""Decode and encode jobs over whole topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.functions import json_codec as J
from loomspark.plans import decoded_sql as D
from loomspark.plans import inputs as I


def decode_accounts_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account records; fails on the first invalid value."""
    return I.decoded(spark, tables_dir, I.ACCOUNT_TOPIC)


def decode_subscriptions_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed subscription records; fails on the first invalid value."""
    return I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC)


def decode_event_types_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event-type records; fails on the first invalid value."""
    return I.decoded(spark, tables_dir, I.EVENT_TYPE_TOPIC)


def decode_events_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event records; fails on the first invalid value."""
    return I.decoded(spark, tables_dir, I.EVENT_TOPIC)


def decode_enriched_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched-event records with their key and position; invalid ones skipped."""
    raw = I.topic(spark, tables_dir, I.ENRICHED_TOPIC).drop("log_time")
    out = J.decode_lenient(raw, J.ENRICHED_EVENT)
    return out.select("key", "partition_id", "log_offset", *J.ENRICHED_EVENT.columns)


def encode_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account records re-serialized in the canonical compact form."""
    d = I.decoded(spark, tables_dir, I.ACCOUNT_TOPIC)
    return d.select("partition_id", "log_offset", J.record_key(F.col("id")).alias("key"),
                    J.encode_json(J.ACCOUNT).alias("value"))


def encode_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription records re-serialized in the canonical compact form."""
    d = I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC)
    return d.select("partition_id", "log_offset", J.record_key(F.col("id")).alias("key"),
                    J.encode_json(J.SUBSCRIPTION).alias("value"))


def read_keyed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records with their key as text and log position (batch form)."""
    d = I.decoded(spark, tables_dir, I.EVENT_TOPIC, keep_key=True)
    return d.select("key", "accountID", "eventTime", "eventTypeID",
                    "partition_id", "log_offset", "log_time")


# ------------------------------------------------------- reference SQL (DuckDB)

DECODE_ACCOUNTS_STRICT_SQL = D.with_ctes(D.ACCOUNTS) + "SELECT * FROM accounts"
DECODE_SUBSCRIPTIONS_STRICT_SQL = D.with_ctes(D.SUBSCRIPTIONS) + "SELECT * FROM subscriptions"
DECODE_EVENT_TYPES_STRICT_SQL = D.with_ctes(D.EVENT_TYPES) + "SELECT * FROM event_types"
DECODE_EVENTS_STRICT_SQL = D.with_ctes(D.EVENTS) + "SELECT * FROM events_decoded"
READ_KEYED_EVENTS_SQL = D.with_ctes(D.EVENTS) + """
SELECT CAST(accountID AS VARCHAR) AS key, accountID, eventTime, eventTypeID, partition_id, log_offset,
       log_time FROM events_decoded"""
ENCODE_ACCOUNTS_SQL = (D.with_ctes(D.ACCOUNTS) + "SELECT partition_id, log_offset, "
                       f"CAST(id AS VARCHAR) AS key, {D.ACCOUNT_JSON} AS value FROM accounts")
ENCODE_SUBSCRIPTIONS_SQL = (D.with_ctes(D.SUBSCRIPTIONS) + "SELECT partition_id, log_offset, "
                            f"CAST(id AS VARCHAR) AS key, {D.SUBSCRIPTION_JSON} AS value "
                            "FROM subscriptions")
DECODE_ENRICHED_LENIENT_SQL = D.with_ctes(D.ENRICHED_EVENTS) + """
SELECT key, partition_id, log_offset, value->>'$.channel' AS channel,
       CAST(epoch_ms(CAST(json_extract(value, '$.dateOfBirth') AS BIGINT)) AS DATE) AS dateOfBirth,
       CASE WHEN json_type(value, '$.country') = 'VARCHAR' THEN value->>'$.country' END AS country,
       epoch_ms(CAST(json_extract(value, '$.eventTime') AS BIGINT)) AS eventTime,
       value->>'$.eventTypeName' AS eventTypeName,
       CAST(json_extract(value, '$.subscriptionID') AS INT) AS subscriptionID,
       CAST(json_extract(value, '$.accountID') AS INT) AS accountID, value->>'$.product' AS product,
       CAST(epoch_ms(CAST(json_extract(value, '$.subscriptionStartDate') AS BIGINT)) AS DATE)
         AS subscriptionStartDate,
       CAST(epoch_ms(CAST(json_extract(value, '$.subscriptionEndDate') AS BIGINT)) AS DATE)
         AS subscriptionEndDate,
       CAST(json_extract(value, '$.mrr') AS INT) AS mrr,
       CAST(json_extract(value, '$.quantity') AS INT) AS quantity,
       CAST(json_extract(value, '$.units') AS INT) AS units,
       CAST(json_extract(value, '$.billPeriodMonths') AS INT) AS billPeriodMonths
FROM enriched_decoded"""
REKEY_SUBSCRIPTIONS_SQL = (D.with_ctes(D.SUBSCRIPTIONS) + "SELECT CAST(accountID AS VARCHAR) AS key, "
                           f"{D.SUBSCRIPTION_JSON} AS value FROM subscriptions")
INGEST_ACCOUNTS_SQL = D.with_ctes(D.ACCOUNTS) + """
SELECT id, channel, dateOfBirth, country, CAST(year(dateOfBirth) AS INT) AS year FROM accounts"""
INGEST_SUBSCRIPTIONS_SQL = D.with_ctes(D.SUBSCRIPTIONS) + """
SELECT id, accountID, product, startDate, endDate, mrr, quantity, units, billPeriodMonths,
       CAST(year(startDate) AS INT) AS year, CAST(month(startDate) AS INT) AS month FROM subscriptions"""
TOPIC_VALUES_SQL = "SELECT value FROM account_topic"
