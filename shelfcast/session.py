"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from measured sizes
# (broadcasting only sides that really are small) and splits skewed join partitions, such as
# the partition that holds the one very active reader.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfcast", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local-mode
    session without the setting gets a fresh private folder, which is then registered as the
    checkpoint folder so that later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shelfcast jobs on a cluster")
    path = tempfile.mkdtemp(prefix="shelfcast-work-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; every later use reads those rows."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fixed_folder(spark: SparkSession, name: str) -> str:
    """A stable folder below the shared work folder, reused across runs (saved tables, models)."""
    return f"{work_dir(spark)}/{name}"
