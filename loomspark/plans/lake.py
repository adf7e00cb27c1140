"""Batch jobs over the record lake: the all-versions join, its report, and erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.operators.counts import key_count_totals
from loomspark.plans import decoded_sql as D


def join_all_versions(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every stored account version paired with every stored subscription
    version of that account (record versions and resends multiply rows)."""
    s = subscriptions.withColumnRenamed("id", "subscriptionID")
    return accounts.join(s, accounts["id"] == s["accountID"], "inner").select(
        accounts["id"], "channel", "dateOfBirth", "country", "subscriptionID", "accountID",
        "product", "startDate", "endDate", "mrr", "quantity", "units", "billPeriodMonths")


def lake_counts(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row: account_rows, subscription_rows, joined_rows.

    Both tables are counted per account id (map-side combined) in one
    grouped pass; the join size is the sum over ids of the product of the two
    counts, so no pair is ever built and a hot id costs one row per task.
    """
    return key_count_totals(accounts, "id", subscriptions, "accountID").select(
        F.col("left_rows").alias("account_rows"), F.col("right_rows").alias("subscription_rows"),
        "joined_rows")


def write_without(lake: DataFrame, path: str, parts: Sequence[str], account_col: str, erased: DataFrame) -> DataFrame:
    """Write a lake table to the new folder ``path`` without the rows of the ``erased`` accounts (``id``).

    Returns, per partition that the table has, ``rows_erased`` and ``rows_kept``: the first is
    what the written table lacks, the second is counted in its files.  Rows without an account stay.
    """
    before = lake.groupBy(*parts).agg(F.count("*").alias("n")).checkpoint()
    lake.join(erased, lake[account_col] == erased["id"], "left_anti").hint("rebalance", *parts) \
        .write.partitionBy(*parts).parquet(path)
    written = lake.sparkSession.read.schema(lake.schema).parquet(path)
    kept = written.groupBy(*parts).agg(F.count("*").alias("kept"))
    both = before.withColumn("kept", F.lit(0)).unionByName(kept.withColumn("n", F.lit(0)))
    return both.groupBy(*parts).agg((F.sum("n") - F.sum("kept")).alias("rows_erased"),
                                    F.sum("kept").alias("rows_kept"))


ERASE_ACCOUNTS_SQL = D.with_ctes(D.ACCOUNTS, D.SUBSCRIPTIONS) + """,
erased AS (
  SELECT DISTINCT CAST(regexp_extract(path, '([0-9]+)$', 1) AS HUGEINT) AS id FROM lookup_requests
  WHERE method = 'DELETE' AND regexp_full_match(path, '/accounts/0*[0-9]{1,10}')),
stored AS (
  SELECT 'accounts' AS lake_table, year(dateOfBirth) AS year, NULL AS month, id FROM accounts
  UNION ALL
  SELECT 'subscriptions', year(startDate), month(startDate), accountID FROM subscriptions)
SELECT lake_table, CAST(year AS INT) AS year, CAST(month AS INT) AS month,
       count(*) FILTER (WHERE id IN (FROM erased)) AS rows_erased,
       count(*) FILTER (WHERE id NOT IN (FROM erased)) AS rows_kept
FROM stored GROUP BY ALL"""

JOIN_ACCOUNTS_SUBSCRIPTIONS_SQL = D.with_ctes(D.ACCOUNTS, D.SUBSCRIPTIONS) + """
SELECT a.id, a.channel, a.dateOfBirth, a.country, s.id AS subscriptionID, s.accountID, s.product,
       s.startDate, s.endDate, s.mrr, s.quantity, s.units, s.billPeriodMonths
FROM accounts a JOIN subscriptions s ON a.id = s.accountID"""

LAKE_REPORT_SQL = D.with_ctes(D.ACCOUNTS, D.SUBSCRIPTIONS) + """
SELECT (SELECT count(*) FROM accounts) AS account_rows,
       (SELECT count(*) FROM subscriptions) AS subscription_rows,
       (SELECT count(*) FROM accounts a JOIN subscriptions s ON a.id = s.accountID) AS joined_rows"""
