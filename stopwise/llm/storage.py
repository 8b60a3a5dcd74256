"""Intermediate tables on shared storage.

A table that several later steps read is written once as Parquet below the
folder that the session names in ``spark.checkpoint.dir`` and read back. That
cuts its lineage, keeps column pruning, and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.session import scratch_path

MAX_BROADCAST_KEYS = 2_000_000
# Lets Spark delete a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from shared storage; its shuffle files are freed."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` less the rows whose ``key`` is in the one column of ``keys``; rows without a key stay.

    The keys are broadcast if their counted number allows it, so that texts are not shuffled.
    """
    keys = stored(keys.toDF("_gone").where("_gone IS NOT NULL").distinct(), "gone")
    small = F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return df.join(small, df[key] == small["_gone"], "left_anti")
