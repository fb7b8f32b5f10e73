"""Session settings every job relies on, and where jobs keep their state.

Jobs compare calendar dates in UTC, so the session time zone is pinned.
Stored state (Bronze, quarantine, registry, facts, Gold snapshots) lives in a
shared folder: ``spark.marketlake.root`` when set, else a ``marketlake``
folder under ``spark.checkpoint.dir``, else one under the session's warehouse
folder. Whichever is used must be visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROOT_CONF = "spark.marketlake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def resolve_root(spark: SparkSession) -> str:
    """The shared folder under which stores are created."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get(WAREHOUSE_CONF)
    return checkpoint.rstrip("/") + "/marketlake"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused."""
    return f"{resolve_root(spark)}/{name}-{uuid.uuid4().hex}"

