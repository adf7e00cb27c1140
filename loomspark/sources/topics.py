"""Keyed topics: a partitioned log of (key, JSON value) records.

A topic is read either from a message broker (format ``kafka``) or from a
Parquet landing folder holding the broker's column shape
(``key, value, partition_id, log_offset, log_time``).  Both give the same
DataFrame shape, batch or streaming.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomspark.operators.ordering import number_within
from loomspark.schemas import TOPIC_SCHEMA
from loomspark.sources import fs


# Most sub-partitions one input split is spread into.
MAX_SPREAD_PER_SPLIT = 8


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    JSON decoding is CPU-bound; a small input stored as one row group would
    otherwise be decoded by one task.  Each split is divided into at most
    ``MAX_SPREAD_PER_SPLIT`` parts, so a tiny table on a large cluster does
    not turn into thousands of empty tasks.  Inputs with enough splits are
    returned unchanged (no shuffle).
    """
    cores = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    target = min(cores, splits * MAX_SPREAD_PER_SPLIT)
    if splits < target:
        return df.repartition(target)
    return df


def read_topic(spark: SparkSession, path: str, *, spread_splits: bool = True) -> DataFrame:
    """Batch read of a topic stored as Parquet in the topic column shape.

    ``spread_splits`` spreads an under-split scan before CPU-heavy decoding;
    callers that only read raw columns or re-partition anyway turn it off.
    """
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    return spread(df) if spread_splits else df


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, *,
                     streaming: bool = True,
                     max_records_per_batch: int | None = None) -> DataFrame:
    """Read a broker topic from its earliest offset in the topic column shape.

    Needs the Spark Kafka connector on the class path.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if streaming and max_records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"))


def read_topic_stream(spark: SparkSession, landing_path: str, *,
                      max_files_per_batch: int | None = None,
                      file_glob: str | None = None, schema: StructType | str = TOPIC_SCHEMA) -> DataFrame:
    """Stream a topic landing folder from its first file.

    Files are taken oldest first; ``max_files_per_batch`` bounds each
    micro-batch (with files of at most N records, a batch holds at most
    ``N * max_files_per_batch`` records).  ``file_glob`` selects which files
    of the folder belong to the topic.
    """
    # By default a file dated a week before the newest one would never be read.
    reader = spark.readStream.schema(schema).option("latestFirst", "false") \
        .option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing_path)


def write_in_order(records: DataFrame, order: Sequence[str], path: str, records_per_file: int) -> str:
    """Write records as files of ``records_per_file`` each (the last one may hold fewer),
    numbered in ``order`` as ``seq`` and dated so that a file stream takes them in turn.

    Returns the new folder below ``path`` that holds them; later calls add later files.
    One task writes one file, so the number of tasks follows the input.  The file system
    must keep the dates it is given, as local disks and HDFS do.
    """
    spark = records.sparkSession
    numbered = number_within(records.withColumn("_all", F.lit(0)), ["_all"], order, materialize=False).drop("_all")
    files = -(-numbered.count() // records_per_file)
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    numbered.withColumn("_file", F.floor((F.col("seq") - 1) / records_per_file)) \
        .repartition(max(files, 1), "_file").write.partitionBy("_file").parquet(folder)
    fs.date_in_turn(spark, [f"{folder}/_file={i}" for i in range(files)])
    return folder


def land_topic(df: DataFrame, landing_path: str, *, records_per_file: int) -> None:
    """Write topic records into a landing folder that a file stream can replay in
    arrival order, ``records_per_file`` per file."""
    write_in_order(df, ["log_time", "partition_id", "log_offset"], landing_path, records_per_file)


def topic_records(df: DataFrame, key: str, value: Column, *, keep: Sequence[str] = ()) -> DataFrame:
    """Rows as topic records: ``key`` (decimal text of a key column) and a
    JSON ``value`` column expression; log-position columns, if present, and
    those to ``keep`` stay beside them."""
    positions = [c for c in ("partition_id", "log_offset", "log_time") if c in df.columns]
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"), *positions, *keep)


def write_topic(records: DataFrame, target: str, *, fmt: str = "parquet",
                servers: str | None = None) -> None:
    """Append topic records to a Parquet topic folder, or to a broker topic
    (``fmt="kafka"``, ``target`` the topic name, needs the Kafka connector)."""
    if fmt == "kafka":
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", target).save())
    else:
        records.write.mode("append").parquet(target)


def write_topic_stream(records: DataFrame, target: str, checkpoint: str, *,
                       fmt: str = "parquet", servers: str | None = None,
                       available_now: bool = True):
    """Start a checkpointed append of a stream of topic records."""
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = (records.select("key", "value").writeStream.format("kafka")
                  .option("checkpointLocation", checkpoint)
                  .option("kafka.bootstrap.servers", servers).option("topic", target))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    writer = writer.format("parquet").outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
