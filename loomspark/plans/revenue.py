"""Subscriptions over time: version history, and what changed recurring revenue each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.operators.ordering import number_within
from loomspark.plans import decoded_sql as D
from loomspark.plans import inputs as I
from loomspark.plans import tables
from loomspark.schemas import SUBSCRIPTION_COLUMNS

ROWS_PER_TASK = 100_000     # of one subscription


def _first_month(day: str) -> Column:
    """The first first-of-month on or after a day."""
    return F.add_months(F.trunc(F.date_sub(day, 1), "month"), 1)


def monthly_revenue_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, expanded, reduced and lost recurring revenue of every month.

    An account's revenue is a step function of time.  Only its steps are computed and
    summed by month, so the length of a subscription costs nothing.
    """
    starts, ends = _first_month("startDate"), _first_month("endDate")
    step = lambda month, sign: F.struct(month.alias("month"), (sign * F.col("amount")).alias("amount"))
    steps = tables.latest_subscriptions(spark, tables_dir) \
        .withColumn("amount", F.coalesce("mrr", F.lit(0)).cast("long")) \
        .where(starts < ends) \
        .select("accountID", F.inline(F.array(step(starts, 1), step(ends, -1)))) \
        .groupBy("accountID", "month").agg(F.sum("amount").alias("amount"))
    by_month = Window.partitionBy("accountID").orderBy("month")
    zero = F.lit(0).cast("long")
    changes = steps.withColumn("now", F.greatest(F.sum("amount").over(by_month), zero)) \
        .withColumn("was", F.lag("now", 1, 0).over(by_month)).where("now <> was")
    now, was = F.col("now"), F.col("was")
    total = lambda condition, value: F.sum(F.when(condition, value).otherwise(zero))
    moved = changes.groupBy("month").agg(
        total(was == 0, now).alias("new_mrr"),
        total((was > 0) & (now > was), now - was).alias("expansion_mrr"),
        total((now > 0) & (now < was), was - now).alias("contraction_mrr"),
        total(now == 0, was).alias("churned_mrr"),
        (F.count_if(was == 0) - F.count_if(now == 0)).alias("joined"))
    # One row per calendar month from here on.
    months = moved.agg(F.min("month").alias("a"), F.max("month").alias("b")) \
        .select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("month")
    net = F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return months.join(moved, "month", "left").na.fill(0) \
        .withColumn("closing_mrr", F.sum(net).over(so_far)) \
        .withColumn("paying_accounts", F.sum("joined").over(so_far)) \
        .select("month", (F.col("closing_mrr") - net).alias("opening_mrr"), "new_mrr", "expansion_mrr",
                "contraction_mrr", "churned_mrr", "closing_mrr", "paying_accounts")


def _with_neighbour(rows: DataFrame, number: str, step: int, column: str, name: str) -> DataFrame:
    """Add ``column`` of the subscription's row before (``step`` -1) or after (1) each row, by ``number``.

    Rows are compared in blocks of consecutive numbers.  A row at the edge of a block also
    goes to the one where its neighbour looks for it.
    """
    block = lambda n: F.floor(n / ROWS_PER_TASK)
    own = block(F.col(number))
    in_block = Window.partitionBy("id", "block").orderBy(number)
    return rows.withColumn("block", F.explode(F.array_distinct(F.array(own, block(F.col(number) - step))))) \
        .withColumn(name, F.lag(column, -step).over(in_block)).where(F.col("block") == own).drop("block")


def subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every subscription with the time it was valid.

    A record equal to the one before it continues that version.  A subscription with very
    many records is cut into blocks of them, so no task has to hold it whole.
    """
    order = ["log_offset", "partition_id"]
    fields = [c for c in SUBSCRIPTION_COLUMNS if c != "id"]
    records = I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC) \
        .select("id", *order, "log_time", F.struct(*fields).alias("content"))
    numbered = number_within(records, ["id"], order, "turn", rows_per_task=ROWS_PER_TASK)
    changed = _with_neighbour(numbered, "turn", -1, "content", "old") \
        .where(~F.col("content").eqNullSafe(F.col("old"))).select("id", "turn", "log_time", "content")
    versions = number_within(changed, ["id"], ["turn"], "version", rows_per_task=ROWS_PER_TASK)
    return _with_neighbour(versions, "version", 1, "log_time", "valid_to").select(
        "id", "version", F.col("log_time").alias("valid_from"), "valid_to", "content.*")


# ------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_REVENUE_MOVEMENT_SQL = D.with_ctes(*D.ALL_TABLES) + """, days AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(startDate) FROM cur_subscriptions)),
                                date_trunc('month', (SELECT max(endDate) FROM cur_subscriptions))
                                + INTERVAL 2 MONTH, INTERVAL 1 MONTH))::DATE AS month),
revenue AS (
  SELECT month, accountID, greatest(sum(coalesce(mrr, 0)), 0) AS now
  FROM days JOIN cur_subscriptions ON startDate <= month AND month < endDate GROUP BY ALL),
paired AS (
  SELECT coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month,
         coalesce(a.now, 0) AS now, coalesce(b.now, 0) AS was
  FROM revenue a FULL JOIN revenue b ON a.accountID = b.accountID AND a.month = b.month + INTERVAL 1 MONTH),
sums AS (
  SELECT month, sum(was) AS opening, coalesce(sum(now) FILTER (was = 0), 0) AS new,
         coalesce(sum(now - was) FILTER (was > 0 AND now > was), 0) AS expansion,
         coalesce(sum(was - now) FILTER (now > 0 AND now < was), 0) AS contraction,
         coalesce(sum(was) FILTER (now = 0), 0) AS churned, sum(now) AS closing,
         count(*) FILTER (now > 0) AS paying FROM paired GROUP BY month)
SELECT month, coalesce(opening, 0)::BIGINT, coalesce(new, 0)::BIGINT, coalesce(expansion, 0)::BIGINT,
       coalesce(contraction, 0)::BIGINT, coalesce(churned, 0)::BIGINT, coalesce(closing, 0)::BIGINT,
       coalesce(paying, 0)::BIGINT
FROM days LEFT JOIN sums USING (month)
WHERE month BETWEEN (SELECT min(month) FROM sums WHERE closing > 0)
                AND (SELECT max(month) FROM sums WHERE opening > 0)"""

SUBSCRIPTION_HISTORY_SQL = D.with_ctes(D.SUBSCRIPTIONS) + """, neighbours AS (
  SELECT *, row_number() OVER w AS turn,
         lag(row(accountID, product, startDate, endDate, mrr, quantity, units, billPeriodMonths)::VARCHAR)
           OVER w AS old
  FROM subscriptions WINDOW w AS (PARTITION BY id ORDER BY log_offset, partition_id)),
changed AS (
  SELECT * FROM neighbours WHERE turn = 1 OR old IS DISTINCT FROM
    row(accountID, product, startDate, endDate, mrr, quantity, units, billPeriodMonths)::VARCHAR)
SELECT id, row_number() OVER w, log_time, lead(log_time) OVER w, accountID, product, startDate, endDate,
       mrr, quantity, units, billPeriodMonths
FROM changed WINDOW w AS (PARTITION BY id ORDER BY turn)"""
