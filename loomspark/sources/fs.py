"""Small file-system queries through Spark's Hadoop configuration, so the
same code works on local disks, HDFS and object stores."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def absolute_path(spark: SparkSession, path: str) -> str:
    """The path from the root of its file system, without scheme and host."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (atomic for folders on HDFS-like stores)."""
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    return bool(fs.rename(p, target))


def remove_below(spark: SparkSession, run_dir: str, name: str) -> None:
    """Delete the folder ``name`` that a job wrote in its own run folder."""
    fs, p = _fs(spark, f"{run_dir}/{name}")
    if not fs.delete(p, True):
        raise RuntimeError(f"could not delete {p}")


def date_in_turn(spark: SparkSession, folders: list[str]) -> None:
    """Date the files of each folder after those of the folders before it, up to now."""
    start = int(time.time() * 1000) - len(folders)
    for i, folder in enumerate(folders):
        fs, p = _fs(spark, folder)
        for status in fs.listStatus(p):
            fs.setTimes(status.getPath(), start + i, -1)
