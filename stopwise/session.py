"""Session settings and lineage cuts.

Jobs here run the same on a laptop and on a cluster. Adaptive query execution
re-plans joins at run time (it turns a join into a broadcast only after it has
measured the smaller side), coalesces small shuffle partitions and splits
skewed ones. Lineage is cut with reliable checkpoints in the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; applied by ``configure`` to an existing session.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "stopwise", **conf: str) -> SparkSession:
    """A session for command-line runs; clusters normally pass their own."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        **RUNTIME_SETTINGS,
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext, or from ``spark.checkpoint.dir``. Jobs that
    cut lineage need it, and on a cluster it must be on storage every
    executor can reach, so a cluster session without one is an error. A
    local-mode session (one machine) without one gets a fresh temporary
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to shared storage "
        "(or call SparkContext.setCheckpointDir) before running this job."
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it reliably, and cut its lineage.

    Used where a result is read more than once (iterative searches, tables
    read by several later stages). An eager reliable checkpoint computes and
    writes the rows in one job to the shared checkpoint folder; a lost
    executor then costs a re-read of those files rather than a recomputation
    of the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table to shared storage and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which later sessions see too."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
