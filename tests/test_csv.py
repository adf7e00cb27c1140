"""CSV feeds against Python's csv module over the same lines."""

import csv
import datetime as dt
import os
import re

from conftest import sf_dir
from loomspark.plans import backfill, inputs
from loomspark.sources.csv_feed import read_csv_folder

INT = re.compile(r"^[+-]?[0-9]+$")


def _lines(spark, feed):
    rows = inputs.csv_lines(spark, sf_dir("0.01")).filter(f"feed = '{feed}'").collect()
    return {(r.file_name, r.line_no): next(csv.reader([r.line])) for r in rows}


def _opt_int(s):
    if INT.match(s or "") and -2**31 <= int(s) < 2**31:
        return int(s)
    return None


def test_accounts(spark):
    want = {k: (int(f[0]), f[1], dt.date.fromisoformat(f[2]), f[3] if len(f) > 3 else "")
            for k, f in _lines(spark, "accounts").items()}
    got = {(r.file_name, r.line_no): (r.id, r.channel, r.dateOfBirth, r.country)
           for r in backfill.load_accounts_csv(spark, sf_dir("0.01")).collect()}
    assert got == want


def test_subscriptions(spark):
    want = {k: (int(f[0]), int(f[1]), f[2], dt.date.fromisoformat(f[3]),
                dt.date.fromisoformat(f[4]), _opt_int(f[5]), _opt_int(f[6]), _opt_int(f[7]),
                int(f[8])) for k, f in _lines(spark, "subscriptions").items()}
    got = {(r.file_name, r.line_no): tuple(r)[2:]
           for r in backfill.load_subscriptions_csv(spark, sf_dir("0.01")).collect()}
    assert got == want


def test_events_and_types(spark):
    want = {k: (int(f[0]), dt.datetime.fromisoformat(f[1]), int(f[2]))
            for k, f in _lines(spark, "events").items()}
    got = {(r.file_name, r.line_no): (r.accountID, r.eventTime, r.eventTypeID)
           for r in backfill.load_events_csv(spark, sf_dir("0.01")).collect()}
    assert got == want
    types = backfill.load_event_types_csv(spark, sf_dir("0.01")).collect()
    assert len(types) == len(_lines(spark, "event_types"))


def test_backfill_sequence(spark):
    out = backfill.backfill_topics(spark, sf_dir("0.01")).collect()
    lines = inputs.csv_lines(spark, sf_dir("0.01")).collect()
    by_topic = {}
    for r in out:
        by_topic.setdefault(r.topic, []).append(r)
    for topic, rows in by_topic.items():
        feed_lines = sorted((l.file_name, l.line_no) for l in lines if l.feed == topic)
        assert sorted(r.seq for r in rows) == list(range(1, len(feed_lines) + 1))
    assert set(by_topic) == {"accounts", "subscriptions", "event_types", "events"}


def test_folder_lines_are_numbered_across_splits(spark, scratch):
    lines = [f"{i},name {i}" if i % 7 else "" for i in range(5_000)]
    os.makedirs(f"{scratch}/event_types")
    with open(f"{scratch}/event_types/a+b 1.csv", "w", newline="") as out:
        out.write("\r\n".join(lines) + "\r\n")
    open(f"{scratch}/event_types/empty.csv", "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        read = read_csv_folder(spark, scratch)
        assert read.select("line").rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.line, r.feed, r.file_name) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, x, "event_types", "event_types/a+b 1.csv") for i, x in enumerate(lines)]
