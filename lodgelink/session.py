"""Where jobs keep the tables they write, and how they cut lineage.

Jobs write intermediate and result tables under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster), so a lost
executor never loses a finished step. Only a local session without that
setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set and the master is local, a scratch folder is made and
    installed as the checkpoint folder; on a cluster that is an error, because
    a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs write their "
                "intermediate tables there"
            )
        configured = tempfile.mkdtemp(prefix="lodgelink-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``lodgelink.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get("lodgelink.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tables"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one written table of this run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as parquet and return the table read back.

    The read-back table has no lineage, keeps column pruning and filter
    pushdown, and gives every later use the same rows (a fixed row id stays
    fixed even when only some columns are read).
    """
    spark = df.sparkSession
    target = path or fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(app_name: str = "lodgelink", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (broadcasting a side only
    when its measured size is below the threshold) and splits skewed shuffle
    partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
