"""Streaming jobs equal their batch forms however input is split into
arrival-ordered batches, and across a stop and restart from the checkpoint."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from loomspark.functions import json_codec as J
from loomspark.operators import latest as L
from loomspark.plans import inputs, tables
from loomspark.schemas import ACCOUNT_COLUMNS
from loomspark.sources.topics import land_topic, read_topic_stream
from loomspark.streaming import tables as ST
from loomspark.streaming.runner import batch_sizes, run_all_to_end, run_to_end


def _streams(spark, landing):
    return {n: read_topic_stream(spark, p, max_files_per_batch=1) for n, p in landing.items()}


def test_maintained_accounts_with_restart(spark, scratch):
    folder = sf_dir("0.001")
    landing = os.path.join(scratch, "acc")
    raw = inputs.topic(spark, folder, "account_topic")
    cut = sorted(r.log_time for r in raw.select("log_time").collect())[raw.count() // 2]
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")

    def run():
        recs = J.decode_strict(read_topic_stream(spark, landing, max_files_per_batch=1)
                               .drop("key"), J.ACCOUNT)
        run_to_end(ST.maintain_table(recs, ["id"], L.OFFSET_ORDER, ACCOUNT_COLUMNS, table, ck,
                                     compact_every=2))
    raw.filter(F.col("log_time") < F.lit(cut)).coalesce(1).write.parquet(landing)
    run()
    half = ST.read_table(spark, table, ["id"], ACCOUNT_COLUMNS)
    assert half.count() > 0
    raw.filter(F.col("log_time") >= F.lit(cut)).coalesce(1).write.mode("append").parquet(landing)
    run()
    got = ST.read_table(spark, table, ["id"], ACCOUNT_COLUMNS)
    want = tables.latest_accounts(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert any(n.startswith("base_id=") for n in os.listdir(table))
    state = ST.read_table_state(spark, ck, ["id"], ACCOUNT_COLUMNS)
    assert state.exceptAll(want).count() == 0 and want.exceptAll(state).count() == 0


def test_topic_replay_batches_are_bounded(spark, scratch):
    folder = sf_dir("0.01")
    src = os.path.join(scratch, "src")
    land_topic(inputs.topic(spark, folder, "account_topic"), src, records_per_file=1000)
    stream = read_topic_stream(spark, src, max_files_per_batch=1).select("value")
    q = run_to_end(stream.writeStream.format("parquet")
                   .option("checkpointLocation", os.path.join(scratch, "ck"))
                   .trigger(availableNow=True).start(os.path.join(scratch, "out")))
    sizes = batch_sizes(q)
    assert sizes and max(sizes) <= 1000
    assert sum(sizes) == inputs.topic(spark, folder, "account_topic").count()


def test_old_files_of_a_topic_are_read(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = inputs.topic(spark, sf_dir("0.001"), "account_topic")
    land_topic(rows, src, records_per_file=40)
    oldest = min((os.path.join(d, f) for d, _, names in os.walk(src) for f in names if f.endswith(".parquet")),
                 key=os.path.getmtime)
    os.utime(oldest, (1_000_000_000, 1_000_000_000))
    run_to_end(read_topic_stream(spark, src, max_files_per_batch=1).writeStream.format("parquet")
               .option("checkpointLocation", os.path.join(scratch, "ck"))
               .trigger(availableNow=True).start(os.path.join(scratch, "out")))
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == rows.count()


def test_side_by_side_streams_stop_with_the_first_failure(spark, scratch):
    def start(name, column):
        stream = spark.readStream.format("rate").load().select(column)
        return stream.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch, name)).start()

    good, bad = start("good", F.col("value")), start("bad", F.raise_error(F.lit("broken record")).alias("value"))
    with pytest.raises(Exception, match="broken record"):
        run_all_to_end([good, bad])
    assert not good.isActive
