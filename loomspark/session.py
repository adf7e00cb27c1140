"""Session settings and the shared work folder.

Jobs that need to persist intermediate results (stream checkpoints, lake
tables written on the way to a report, table snapshots) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  It must be on shared
storage; each run takes a fresh sub-folder so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "loomspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Where neither is set, a folder under the session's warehouse
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used.  The
    context's checkpoint folder is pointed at the result when it is unset, so
    ``DataFrame.checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        require_shared(sc.master, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def require_shared(master: str, folder: str) -> None:
    """Raise where machines of a cluster would each write to a folder of their own."""
    if folder.startswith(("file:", "/")) and not master.startswith("local"):
        raise ValueError(f"{folder} is local to each machine of {master}; set "
                         "spark.checkpoint.dir to a folder that all of them share")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/loomspark/{job}/{uuid.uuid4().hex}"
