"""Current-state tables and the subscription changelog re-keyed by account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomspark.functions import json_codec as J
from loomspark.operators import latest as L
from loomspark.plans import decoded_sql as D
from loomspark.plans import inputs as I


def latest_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every account: its record with the highest offset."""
    return L.latest_accounts(I.decoded(spark, tables_dir, I.ACCOUNT_TOPIC))


def latest_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every subscription, keyed by subscription id."""
    return L.latest_subscriptions(I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC))


def latest_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current name of every event type."""
    return L.latest_event_types(I.decoded(spark, tables_dir, I.EVENT_TYPE_TOPIC))


def rekey_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription record re-keyed by its account id, all versions kept."""
    return L.rekey_by_account(I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC))


def latest_subscription_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the last subscription record re-keyed to it."""
    return L.latest_subscription_per_account(I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC))


def scan_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole current-accounts table as the list route returns it: id and JSON body."""
    t = latest_accounts(spark, tables_dir)
    return t.select("id", J.encode_json(J.ACCOUNT).alias("body"))


def scan_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole current-subscriptions table as the list route returns it."""
    t = latest_subscriptions(spark, tables_dir)
    return t.select("id", J.encode_json(J.SUBSCRIPTION).alias("body"))


# ------------------------------------------------------- reference SQL (DuckDB)

LATEST_ACCOUNTS_SQL = D.with_ctes(*D.ALL_TABLES) + "SELECT * FROM cur_accounts"
LATEST_SUBSCRIPTIONS_SQL = D.with_ctes(*D.ALL_TABLES) + "SELECT * FROM cur_subscriptions"
LATEST_EVENT_TYPES_SQL = D.with_ctes(*D.ALL_TABLES) + "SELECT * FROM cur_types"
LATEST_SUBSCRIPTION_PER_ACCOUNT_SQL = D.with_ctes(*D.ALL_TABLES) + "SELECT * FROM sub_per_account"
REKEY_CHANGELOG_SQL = D.with_ctes(D.SUBSCRIPTIONS) + """
SELECT CAST(accountID AS VARCHAR) AS key, id, accountID, product, startDate, endDate, mrr, quantity,
       units, billPeriodMonths, partition_id, log_offset, log_time FROM subscriptions"""
SCAN_ACCOUNTS_SQL = D.with_ctes(*D.ALL_TABLES) + f"SELECT id, {D.ACCOUNT_JSON} AS body FROM cur_accounts"
SCAN_SUBSCRIPTIONS_SQL = (D.with_ctes(*D.ALL_TABLES)
                          + f"SELECT id, {D.SUBSCRIPTION_JSON} AS body FROM cur_subscriptions")
