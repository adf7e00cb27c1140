"""Running a stream to the end of its available input and publishing batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomspark.sources import fs


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_all_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries that run side by side.

    When one fails, the others are stopped and its failure is raised.
    """
    try:
        while any([q.isActive for q in queries]):
            for query in queries:
                query.awaitTermination(0.2)
        for query in queries:
            run_to_end(query)
    finally:
        for query in queries:
            query.stop()


def batch_sizes(query: StreamingQuery) -> list[int]:
    """Input rows of each micro-batch the query ran (from its progress log)."""
    return [p["numInputRows"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]


def side_by_side(spark: SparkSession, steps: list[Callable[[], None]]) -> None:
    """Run steps that don't need each other at the same time; re-raise the first failure.

    The steps of a small batch leave most of the cluster idle when they run one by one.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def commit_batch(batch: DataFrame, path: str) -> None:
    """Publish one micro-batch's output folder exactly once.

    The rows are written to a hidden staging folder beside ``path`` (names
    starting with ``_`` are skipped by Spark's file listing) and then renamed
    to ``path``, so readers never see a partly written batch.  A retried
    batch recomputes the same rows; when ``path`` already exists an earlier
    attempt published it and nothing is written.
    """
    spark = batch.sparkSession
    if fs.exists(spark, path):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    batch.write.parquet(staging)
    if not fs.rename(spark, staging, path) and not fs.exists(spark, path):
        raise RuntimeError(f"could not publish {staging} as {path}")
