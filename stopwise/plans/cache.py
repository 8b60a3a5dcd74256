"""Per-session reuse of derived tables.

Several jobs start from the same derived tables (the road graph, the stop
feature table, trained models). Within one Spark application each is built
once, checkpointed to the shared checkpoint folder, and handed out again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from stopwise.streaming import tables

_STORE: dict[tuple[str, ...], Any] = {}


def table_versions(spark: SparkSession, base: str) -> str:
    """Names, sizes and modification times of the input tables, so that new data is not missed."""
    fs, path = tables._fs(spark, base)
    found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return str(sorted(found))


def reuse(spark: SparkSession, base: str, name: str, build: Callable[[], Any]) -> Any:
    key = (spark.sparkContext.applicationId, base.rstrip("/"), table_versions(spark, base), name)
    if key not in _STORE:
        _STORE[key] = build()
    return _STORE[key]
