"""Spark session settings and scratch space for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, AQE for runtime
# re-planning (partition coalescing and skew splitting), Arrow for the
# grouped pandas forecaster, and JSON objects with a repeated key parsed with
# the last value winning (as common JSON readers do) instead of rejected.
ENGINE_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "epiframe",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the engine."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(ENGINE_CONF)
    conf["spark.ui.enabled"] = "false"
    # checkpoint files of materialized frames are removed once unreferenced
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (only those
    that differ, so repeated calls are cheap)."""
    for key, value in ENGINE_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh folder of its own, which is
    then recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="epiframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """Name of a new, unique folder under the checkpoint root for one job run;
    Spark creates it with the first write."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a frame
    over the written data.

    Jobs that read one parsed topic from many branches (eight tables and the
    rejects) use it so the topic is scanned, parsed and deduplicated once,
    and a failure in a later stage restarts from the written data instead of
    re-parsing the topic. The folder is the cluster's ``spark.checkpoint.dir``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
