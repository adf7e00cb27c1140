"""Keyed tables: the latest version of each record by arrival order.

A keyed table is a changelog reduced to one row per key, where a later record
replaces the whole row (nulls included).  The reduction is an aggregation
(``max_by`` over an order struct), so each map task collapses its share of a
key before the shuffle: a key holding a third of all records still ships one
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.schemas import ACCOUNT_COLUMNS, EVENT_TYPE_COLUMNS, SUBSCRIPTION_COLUMNS

# Arrival order of records of one key in a topic: all of a key's records sit
# in one partition, so the highest offset is the newest.
OFFSET_ORDER = ("log_offset", "partition_id")
# Arrival order across partitions (after re-keying): log time, then position.
ARRIVAL_ORDER = ("log_time", "partition_id", "log_offset")
# Arrival order of CSV backfill lines.
LINE_ORDER = ("file_name", "line_no")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the record that is last by ``order``."""
    payload = [c for c in columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
    out = {c: F.col(c) for c in keys}
    out.update({c: F.col(f"_latest.{c}") for c in payload})
    return agg.select(*[out[c].alias(c) for c in columns])


def latest_accounts(accounts: DataFrame, order: Sequence[str] = OFFSET_ORDER) -> DataFrame:
    """Current account per id."""
    return latest_by_key(accounts, ["id"], order, ACCOUNT_COLUMNS)


def latest_subscriptions(subscriptions: DataFrame,
                         order: Sequence[str] = OFFSET_ORDER) -> DataFrame:
    """Current subscription per subscription id (a moved one shows its new account)."""
    return latest_by_key(subscriptions, ["id"], order, SUBSCRIPTION_COLUMNS)


def latest_event_types(event_types: DataFrame,
                       order: Sequence[str] = OFFSET_ORDER) -> DataFrame:
    """Current name per event type id."""
    return latest_by_key(event_types, ["eventTypeID"], order, EVENT_TYPE_COLUMNS)


def rekey_by_account(subscriptions: DataFrame) -> DataFrame:
    """Every subscription record keyed by the decimal text of its account id.

    No compaction by subscription id and no retraction: a move to another
    account adds a record under the new key and leaves the old key alone.
    """
    return subscriptions.select(F.col("accountID").cast("string").alias("key"),
                                *subscriptions.columns)


SUBSCRIPTION_PER_ACCOUNT_COLUMNS = ["accountID", "id", "product", "startDate", "endDate",
                                    "mrr", "quantity", "units", "billPeriodMonths"]


def latest_subscription_per_account(subscriptions: DataFrame,
                                    order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The subscription attached to each account.

    Among every subscription record re-keyed to an account (all versions), the
    one last in arrival order; a subscription that later moved away stays
    attached to its old account.
    """
    return latest_by_key(subscriptions, ["accountID"], order,
                         SUBSCRIPTION_PER_ACCOUNT_COLUMNS)
