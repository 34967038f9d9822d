"""Session construction and shared storage for intermediate tables.

Jobs that cut lineage or write tables put them below the folder that the
cluster names in ``spark.checkpoint.dir``. That folder is read from the
running session; a private one is created only when the session has none
(local runs and tests).
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit this workload at any scale: adaptive execution for
# runtime re-planning and skew splitting, UTC for date arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "latewing",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, set privately only when absent.

    The configured folder itself is returned (not the per-application folder
    Spark creates inside it for checkpoints), so named tables and model
    bundles are found again by later applications.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="latewing-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def table_path(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """A stable location for a named output table in the shared folder.

    The same name and scope (usually the input folder) give the same path,
    so rerunning a job after a stop overwrites its earlier, possibly
    partial, output, while jobs over other inputs never share it.
    """
    if scope:
        name = f"{hashlib.sha1(scope.rstrip('/').encode()).hexdigest()[:12]}/{name}"
    base = shared_dir(spark)
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", base) and not base.startswith("/"):
        base = os.path.abspath(base)
    return f"{base}/tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location in the shared folder for one run's scratch data."""
    return f"{shared_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet in the scratch folder, so that each later pass loads just the columns it needs."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
