"""How accounts use the service: sessions, monthly cohorts, segments, accounts that belong
together, and paying accounts going quiet."""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.functions import json_codec as J
from loomspark.operators.linked import linked_groups
from loomspark.plans import decoded_sql as D
from loomspark.plans import inputs as I
from loomspark.plans import tables

SESSION_GAP_MINUTES = 30
ACTIVITY_DAY = "2024-06-01"
PERIOD_DAYS = 28


def _utc_day(time: Column) -> Column:
    """Calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def sessionize_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each account: runs of events less than 30 minutes apart.

    Events of one account within the same half hour always share a session, so they are
    first reduced to one span per half hour and event type.  However many events an
    account has, only its spans are sorted.
    """
    gap = SESSION_GAP_MINUTES * 60_000_000
    time = F.unix_micros("eventTime")
    spans = I.decoded(spark, tables_dir, I.EVENT_TOPIC) \
        .groupBy("accountID", F.floor(time / F.lit(gap)).alias("slot"),
                 "eventTypeID") \
        .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("events"))
    by_start = Window.partitionBy("accountID").orderBy("first", "last", "eventTypeID")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") - F.max("last").over(before) >= gap, F.lit(True))
    return spans.withColumn("starts", starts.cast("long")) \
        .withColumn("session", F.sum("starts").over(by_start)) \
        .groupBy("accountID", "session") \
        .agg(F.timestamp_micros(F.min("first")).alias("session_start"),
             F.timestamp_micros(F.max("last")).alias("session_end"),
             F.sum("events").alias("event_count"),
             F.count_distinct("eventTypeID").alias("event_types")) \
        .drop("session")


def activity_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the accounts first active in a month, how many are active in each later month.

    Every cohort has a row for each month up to the latest one with any event.
    """
    months = I.decoded(spark, tables_dir, I.EVENT_TOPIC) \
        .select("accountID", F.trunc(_utc_day(F.col("eventTime")), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("accountID"))
    since = F.months_between("month", "cohort_month").cast("int")
    # One row per cohort from here on: as many as there are calendar months.
    cohorts = months.withColumn("cohort_month", cohort) \
        .groupBy("cohort_month", since.alias("since")).agg(F.count(F.lit(1)).alias("active")) \
        .groupBy("cohort_month") \
        .agg(F.map_from_entries(F.collect_list(F.struct("since", "active"))).alias("active"),
             F.max(F.add_months("cohort_month", F.col("since"))).alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))
    active = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("long"))
    size = F.element_at("active", F.lit(0))
    return cohorts.withColumn("latest", latest) \
        .withColumn("months_since", F.explode(F.sequence(
            F.lit(0), F.months_between("latest", "cohort_month").cast("int")))) \
        .select("cohort_month", "months_since", size.alias("cohort_size"),
                active.alias("active_accounts"), (active / size).alias("retention"))


def paying_account_activity(spark: SparkSession, tables_dir: str, day: str = ACTIVITY_DAY) -> DataFrame:
    """Each account that pays on ``day``, with its events in the 28 days before and in the
    28 days before those.  A falling count beside a high ``mrr`` is revenue at risk."""
    on = F.lit(day).cast("date")
    paying = tables.latest_subscriptions(spark, tables_dir) \
        .where((F.col("startDate") <= on) & (on < F.col("endDate"))) \
        .groupBy("accountID").agg(F.sum("mrr").alias("mrr")).where("mrr > 0")
    event_day = _utc_day(F.col("eventTime"))
    within = lambda a, b: F.count_if((event_day >= F.date_sub(on, a)) & (event_day < F.date_sub(on, b)))
    activity = I.decoded(spark, tables_dir, I.EVENT_TOPIC).where(event_day < on) \
        .groupBy("accountID").agg(within(PERIOD_DAYS, 0).alias("recent"),
                                  within(2 * PERIOD_DAYS, PERIOD_DAYS).alias("earlier"),
                                  F.max("eventTime").alias("last_event"))
    none = F.lit(0).cast("long")
    return paying.join(activity, "accountID", "left").select(
        "accountID", "mrr", F.coalesce("recent", none).alias("recent_events"),
        F.coalesce("earlier", none).alias("earlier_events"), "last_event")


def activity_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events and their accounts by country, product and event type, with all subtotals.

    Names are compared without outer spaces and with A-Z in lower case.  Records are first
    counted per segment and account.  An account then counts in each subtotal with the first
    of its rows there, so accounts add up like events, and rows needn't be sent out once for
    each subtotal.  However many events an account has, only its segments are sorted.
    """
    plain = lambda c: F.translate(F.trim(c), ascii_uppercase, ascii_lowercase)
    raw = I.topic(spark, tables_dir, I.ENRICHED_TOPIC).select("value")
    segments = ["country", "product", "eventTypeName"]
    counted = J.decode_lenient(raw, J.ENRICHED_EVENT).select(
        plain(F.coalesce("country", F.lit(""))).alias("country"), plain(F.col("product")).alias("product"),
        plain(F.col("eventTypeName")).alias("eventTypeName"), "accountID") \
        .groupBy(*segments, "accountID").agg(F.count("*").alias("n"))
    first_of = lambda columns: "_".join(["first_of", *sorted(columns)])
    rows = counted.repartition("accountID").withColumn(first_of(segments), F.lit(True))
    # Three sort orders bring an account's rows of every subtotal together.  Names are never null here.
    for a, b, c in (segments, segments[1:] + segments[:1], segments[2:] + segments[:2]):
        before = F.lag(F.struct(a, b)).over(Window.partitionBy("accountID").orderBy(a, b, c))
        differs = lambda name: ~F.col(f"before.{name}").eqNullSafe(F.col(name))
        rows = rows.withColumn("before", before).withColumns({
            first_of([]): F.col("before").isNull(), first_of([a]): differs(a),
            first_of([a, b]): differs(a) | differs(b)}).drop("before")
    # In the order of grouping_id, whose bits stand for the columns added up over.
    levels = [[name for name, out in zip(segments, bits) if not out] for bits in product((0, 1), repeat=3)]
    accounts = F.array(*[F.count_if(first_of(kept)) for kept in levels])
    return rows.cube(*segments).agg(
        F.sum("n").alias("events"), F.element_at(accounts, F.grouping_id().cast("int") + 1).alias("accounts"))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that belong together because subscriptions moved between them.

    A subscription links its accounts to the smallest of them, so one that moved often
    gives no more links than it has accounts.
    """
    named = I.decoded(spark, tables_dir, I.SUBSCRIPTION_TOPIC).select("id", "accountID").distinct().checkpoint()
    owners = named.groupBy("id").agg(F.min("accountID").alias("first"))
    groups = linked_groups(named.join(owners, "id").select("accountID", "first"), "accountID", "first")
    grouped = named.select("accountID").distinct().join(groups.withColumnRenamed("id", "accountID"), "accountID", "left") \
        .select("accountID", F.coalesce("group_id", "accountID").alias("group_id")).checkpoint()
    # All accounts of a subscription lie in one group, so its smallest one stands for it.
    held = owners.groupBy(F.col("first").alias("accountID")).agg(F.count("*").alias("n"))
    sizes = grouped.join(held, "accountID", "left").groupBy("group_id").agg(
        F.count("*").alias("group_accounts"), F.coalesce(F.sum("n"), F.lit(0)).alias("group_subscriptions"))
    return grouped.join(sizes, "group_id").select("accountID", "group_id", "group_accounts", "group_subscriptions")


# ------------------------------------------------------- reference SQL (DuckDB)

SESSIONIZE_ACTIVITY_SQL = D.with_ctes(D.EVENTS) + """, marked AS (
  SELECT *, coalesce(eventTime - lag(eventTime) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM events_decoded WINDOW w AS (PARTITION BY accountID ORDER BY eventTime)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY accountID ORDER BY eventTime) AS session FROM marked)
SELECT accountID, min(eventTime), max(eventTime), count(*), count(DISTINCT eventTypeID)
FROM numbered GROUP BY accountID, session"""

ACTIVITY_RETENTION_SQL = D.with_ctes(D.EVENTS) + """, active AS (
  SELECT DISTINCT accountID, date_trunc('month', eventTime)::DATE AS month FROM events_decoded),
firsts AS (SELECT accountID, min(month) AS cohort_month FROM active GROUP BY accountID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month,
         (SELECT max(month) FROM active)) + 1))::INT AS months_since FROM sizes),
counts AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
  FROM active JOIN firsts USING (accountID) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, coalesce(n, 0), coalesce(n, 0) / cohort_size
FROM grid LEFT JOIN counts USING (cohort_month, months_since)"""

PAYING_ACCOUNT_ACTIVITY_SQL = D.with_ctes(*D.ALL_TABLES) + """, paying AS (
  SELECT accountID, sum(mrr)::BIGINT AS mrr FROM cur_subscriptions
  WHERE startDate <= DATE '2024-06-01' AND endDate > DATE '2024-06-01'
  GROUP BY accountID HAVING sum(mrr) > 0)
SELECT p.accountID, p.mrr,
       count(*) FILTER (e.eventTime >= TIMESTAMP '2024-05-04' AND e.eventTime < TIMESTAMP '2024-06-01'),
       count(*) FILTER (e.eventTime >= TIMESTAMP '2024-04-06' AND e.eventTime < TIMESTAMP '2024-05-04'),
       max(e.eventTime) FILTER (e.eventTime < TIMESTAMP '2024-06-01')
FROM paying p LEFT JOIN events_decoded e ON e.accountID = p.accountID GROUP BY p.accountID, p.mrr"""


ACTIVITY_BY_SEGMENT_SQL = D.with_ctes(D.ENRICHED_EVENTS) + f"""
SELECT country, product, eventTypeName, count(*) AS events, count(DISTINCT accountID) AS accounts
FROM (SELECT translate(trim(coalesce(CASE WHEN json_type(value, '$.country') = 'VARCHAR' THEN value->>'$.country' END, ''),
                            ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS country,
             translate(trim(value->>'$.product', ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS product,
             translate(trim(value->>'$.eventTypeName', ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS eventTypeName,
             CAST(json_extract(value, '$.accountID') AS INT) AS accountID
      FROM enriched_decoded)
GROUP BY CUBE (country, product, eventTypeName) HAVING count(*) > 0"""

HOURLY_ACTIVITY_SQL = D.with_ctes(D.EVENTS) + """
SELECT date_trunc('hour', eventTime) AS hour, eventTypeID, count(*) AS events, count(DISTINCT accountID) AS accounts
FROM events_decoded GROUP BY ALL"""

LINKED_ACCOUNTS_SQL = D.with_ctes(D.SUBSCRIPTIONS).replace("WITH", "WITH RECURSIVE", 1) + """,
links AS (SELECT DISTINCT a.accountID AS a, b.accountID AS b FROM subscriptions a JOIN subscriptions b ON a.id = b.id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
grouped AS (SELECT a AS accountID, min(b) AS group_id FROM reached GROUP BY a)
SELECT g.accountID, g.group_id, s.accounts AS group_accounts, s.subscriptions AS group_subscriptions
FROM grouped g JOIN (SELECT group_id, count(DISTINCT accountID) AS accounts, count(DISTINCT id) AS subscriptions
                     FROM grouped JOIN subscriptions USING (accountID) GROUP BY group_id) s ON s.group_id = g.group_id"""
