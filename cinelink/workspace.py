"""Where jobs put files they create: staged copies, quarantine folders, checkpoints.

A cluster names a shared folder in ``spark.checkpoint.dir``; everything a job
writes for its own use goes below it (or below ``cinelink.output.dir`` when
set), so lost executors and restarted applications can always re-read it.
Without either setting a folder in the session's warehouse is used.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "cinelink.output.dir"
JDBC_URL_CONF = "cinelink.jdbc.url"


def _configured_checkpoint_base(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    return conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)


def _warehouse_folder(spark: SparkSession) -> str:
    """Below the session's warehouse, which its executors share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cinelink-{spark.sparkContext.applicationId}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder and return it.

    Uses the one already set on the context, else ``spark.checkpoint.dir``, else a
    folder in the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = _configured_checkpoint_base(spark) or _warehouse_folder(spark) + "/checkpoint"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def output_root(spark: SparkSession) -> str:
    """Shared folder for files that jobs create; the same on every run with the same settings."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = _configured_checkpoint_base(spark)
    if base:
        return base.rstrip("/") + "/cinelink-output"
    current = spark.sparkContext.getCheckpointDir()
    if current and _warehouse_folder(spark) not in current:
        # A folder the caller set on the context: <base>/<context id>; the output root sits beside it.
        return current.rstrip("/").rsplit("/", 1)[0] + "/cinelink-output"
    return _warehouse_folder(spark) + "/output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the output root for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder path that is the same on every run for the same inputs (for restartable work)."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(os.path.abspath(p) if "://" not in p else p for p in parts))
    return f"{output_root(spark)}/{name}-{key.hex[:16]}"


def jdbc_url(spark: SparkSession) -> str:
    """The report database: ``cinelink.jdbc.url``, else a new in-process Derby database.

    Without a configured database each call gets its own in-memory one, which only
    this application's JVM can see, so concurrent jobs never share a table.
    """
    return spark.conf.get(JDBC_URL_CONF, None) or f"jdbc:derby:memory:cinelink_{uuid.uuid4().hex[:12]};create=true"
