"""Session construction and the shared working folder for stateful jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all windowing, adaptive execution for
# runtime re-planning of shuffles (coalescing, skewed-join splitting), and a
# state store that spills.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (running totals never expire) kept in RocksDB on local
    # disk rather than on the JVM heap, checkpointed with each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "logtide", **conf: str) -> SparkSession:
    """A session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, {**DEFAULT_CONF, **conf}[key])
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only when it is unset and
    Spark runs in local mode is a fresh temporary folder created and
    registered, so jobs never write to a machine-local folder on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            # The context appends its own unique subfolder; use the parent.
            configured = configured.rsplit("/", 1)[0]
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="logtide-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


# Bumped whenever the stored layout of a job changes, so old state is never resumed.
LAYOUT_VERSION = "2"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over input ``source``.

    Reruns over the same input reuse it (which is what makes them
    idempotent); different inputs never share state.
    """
    digest = hashlib.sha1(f"{LAYOUT_VERSION}:{source}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/logtide/{job}/{digest}"


def materialize(df):
    """Compute ``df`` once and cut its lineage, for a small intermediate read several times.

    The rows go to the shared checkpoint folder (not executor memory), so a
    lost executor does not force the whole upstream plan to run again.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/logtide/checkpoints")
    return df.checkpoint(eager=True)
