"""Session settings and shared storage locations.

Every job in this library runs on an existing ``SparkSession``. ``local_session``
builds one with the settings the jobs assume (UTC session time zone, adaptive
execution, ANSI mode left on) for tests and single-machine runs.

Jobs that land intermediate files, tables or streaming checkpoints put them
under ``spark.checkpoint.dir``: on a cluster that is the shared, fault-tolerant
folder every executor can reach. It is read from the session and only set here
when it is missing on a local master.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs rely on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). When neither is set and the master is local, a fresh folder is
    created and registered, so local runs work out of the box; on a cluster
    the setting is required, because a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that land files or checkpoints "
            "need a shared folder reachable by every executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it. Each call gives a new path,
    so concurrent or repeated runs never collide.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for tables and in-process databases."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
