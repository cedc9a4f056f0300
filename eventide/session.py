"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings eventide jobs are tuned for: UTC day boundaries and adaptive query
#: execution (runtime broadcast, partition coalescing and skew splitting).
#: ANSI mode stays on; operators use try_* functions where input is dirty.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with eventide's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for lineage cuts and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one, else the SQL
    warehouse folder, which is shared storage by design.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/eventide-runs/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The ``SparkContext`` checkpoint folder, pointed at the shared folder if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{shared_dir(spark)}/eventide-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder and return it.

    Used where a small intermediate result (a cumulative histogram, fitted
    rules) is read many times by the rest of a plan: later stages read the
    checkpoint instead of re-planning and re-running its lineage, and a lost
    executor does not send the job back to the source tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
