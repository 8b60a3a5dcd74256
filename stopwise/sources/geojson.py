"""GeoJSON and CSV readers for exchange files.

* ``read_geojson`` - FeatureCollection files to one row per feature, in file
  order: ``feature_index``, ``properties`` (map of text), ``geometry_type``
  and ``coordinates`` (JSON text), the same layout as the raw layer tables.
  A collection cannot be split, so parallelism is per file; files with one
  feature per line (GeoJSON sequences) are read line-parallel instead.
* ``read_layer_folder`` - every ``layer_<id>`` file of a folder as one long
  table keyed by ``layer_id`` (taken from the file name), optionally without
  some layers.
* ``read_csv`` / ``write_csv`` - header row, declared schema, empty field is
  missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURE = ("struct<type: string, properties: map<string, string>,"
            " geometry: struct<type: string, coordinates: string>>")


def _rows(features: DataFrame) -> DataFrame:
    return features.select(
        "feature_index",
        F.col("f.properties").alias("properties"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
        "source_file",
    )


def read_geojson(spark: SparkSession, path: str, per_line: bool = False) -> DataFrame:
    """Features of GeoJSON files under ``path`` (collections, or one feature per line)."""
    if per_line:
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("source_file"), F.from_json("value", _FEATURE).alias("f"),
            F.monotonically_increasing_id().alias("feature_index"))
        return _rows(lines.filter(F.col("f").isNotNull()))
    docs = spark.read.option("multiLine", True).schema(f"type string, features array<{_FEATURE}>").json(path)
    feats = docs.select(F.col("_metadata.file_path").alias("source_file"),
                        F.posexplode("features").alias("feature_index", "f"))
    return _rows(feats)


def read_layer_folder(spark: SparkSession, folder: str, exclude: Sequence[int] = ()) -> DataFrame:
    """All ``layer_<id>`` GeoJSON files of ``folder`` with ``layer_id`` from the file name."""
    feats = read_geojson(spark, f"{folder.rstrip('/')}/layer_*")
    layer = F.regexp_extract("source_file", r"layer_(\d+)[^/]*$", 1).try_cast("int")
    out = feats.withColumn("layer_id", layer).filter(F.col("layer_id").isNotNull())
    if exclude:
        out = out.filter(~F.col("layer_id").isin(list(exclude)))
    return out


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"')
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, renames: dict[str, str] | None = None) -> str:
    out = df.withColumnsRenamed(renames) if renames else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
