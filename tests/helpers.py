"""Builders of small topic tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from loomspark.schemas import TOPIC_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def topic_rows(records, key_field, start_offset=0, start_time=T0, step_ms=1000, partitions=3):
    """Topic rows for dict records in arrival order: key, value, partition_id,
    log_offset, log_time.  A record's partition is fixed by its key."""
    rows = []
    for i, rec in enumerate(records):
        key = str(rec[key_field])
        rows.append((key, json.dumps(rec, separators=(",", ":"), ensure_ascii=False),
                     int(key) % partitions, start_offset + i,
                     start_time + dt.timedelta(milliseconds=step_ms * i)))
    return rows


def write_tables(spark: SparkSession, folder: str, topics: dict) -> str:
    """Write topic tables (name -> rows) as ``<folder>/<name>.parquet``."""
    for name, rows in topics.items():
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def ms(d: dt.date) -> int:
    return int((dt.datetime(d.year, d.month, d.day) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
