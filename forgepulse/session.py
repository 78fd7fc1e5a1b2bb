"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Archive names, hour-of-day cells and weekday indexes are all defined in
    UTC, so every job calls this before building expressions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job state, taken from ``spark.checkpoint.dir``.

    On a cluster this must name storage that every executor sees (HDFS, an
    object store).  When the setting is absent on a local-mode session, as in
    unit tests, a fresh local folder is created and registered instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job state on a cluster"
            )
        root = tempfile.mkdtemp(prefix="forgepulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/forgepulse/{purpose}-{uuid.uuid4().hex[:12]}"


def run_time(as_of: datetime | None = None) -> datetime:
    """The audit stamp of one run: ``as_of`` when given, else now (UTC)."""
    return as_of if as_of is not None else datetime.now(timezone.utc)
