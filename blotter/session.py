"""Session settings every job relies on, and where jobs keep their work files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Days, months and window bounds are UTC calendar units; under another
    session zone a "day" would start at local midnight and year/month would
    disagree with the windows. Expressions bind the zone when a DataFrame is
    analysed, so call this before building a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without either gets a private folder; on a cluster, where
    machines don't see each other's folders, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="blotter-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/blotter/{name}-{uuid.uuid4().hex[:12]}"
