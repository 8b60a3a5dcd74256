"""Versioned Parquet tables written by streaming micro-batches.

Each micro-batch writes a complete new version of the table to
``<root>/batch=<id>``; readers take the highest version. A batch that is
replayed after a restart rewrites its own version with the same rows, so the
table never applies a batch twice, and a crash mid-write leaves the previous
version intact (the write commits atomically per job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version ids under ``root`` (folders with a success marker)."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    ids = [v for v in versions(spark, root) if before is None or v < before]
    return ids[-1] if ids else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/batch={version}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={version}")
