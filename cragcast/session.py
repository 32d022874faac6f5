"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects.  All time arithmetic in the package is written to
# be independent of the session zone, but UTC keeps printed values readable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "cragcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    On a cluster, ``master`` stays ``None`` so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
             # Remove checkpoint files once nothing refers to them any more.
             "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system (HDFS, S3, ...).  Only
    when it is unset and the session runs in local mode is a fresh local folder
    chosen and registered, so that local runs and tests work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    root = tempfile.mkdtemp(prefix="cragcast-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write snapshots, warehouse runs and stream state.

    ``cragcast.output.dir`` overrides the default, a ``cragcast`` folder in the
    checkpoint root.
    """
    configured = spark.conf.get("cragcast.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/cragcast"
