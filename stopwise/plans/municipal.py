"""The study area of each municipality, cut out of every raw layer.

Roads, zones, census areas, demand areas and facilities are kept if part of them lies inside the municipality. A
feature that reaches into two municipalities is kept for both. Every layer is written with all its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions.geometry import parse_geometry
from stopwise.operators.overlap import interior_overlaps
from stopwise.operators.spatial import polygon_point_pairs
from stopwise.plans.census import polygons
from stopwise.plans.facilities import facility_tables
from stopwise.session import materialize, scratch_path
from stopwise.sources.tables import read_table

# Layers of lines and polygons with the column that names a feature.
SHAPE_LAYERS = {"road_segments": "feature_seq", "zoning_areas": "zone_seq", "census_areas": "id", "demand_layer_features": "feature_seq"}


def layer_shapes(layers: dict[str, DataFrame]) -> DataFrame:
    """``feature`` (layer and key as text), ``is_area`` and ``parts`` of all rows with a geometry."""
    shapes = None
    for name, layer in layers.items():
        feature = F.struct(F.lit(name).alias("layer"), F.col(SHAPE_LAYERS[name]).cast("string").alias("feature_key"))
        rows = layer.select(feature.alias("feature"), F.col("geometry_type").isin("Polygon", "MultiPolygon").alias("is_area"),
                            parse_geometry("geometry_type", "coordinates").alias("parts")).where("parts IS NOT NULL")
        shapes = rows if shapes is None else shapes.unionByName(rows)
    return shapes


def features_inside(layers: dict[str, DataFrame], facilities: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``boundary_id``, ``layer`` and ``feature_key`` of all features that lie in a municipality, wholly or in part."""
    masks = polygons(boundaries, "boundary_id").select("boundary_id", "parts", "bbox")
    shapes = interior_overlaps(layer_shapes(layers), masks, "feature", "boundary_id").select("boundary_id", "feature.*")
    points = facilities.select(F.col("facility_kind").alias("layer"), F.col("source_key").alias("feature_key"), "longitude", "latitude")
    inside = polygon_point_pairs(points, masks, ("longitude", "latitude")).select("boundary_id", "layer", "feature_key")
    return shapes.unionByName(inside.distinct())


def write_extract(kept: DataFrame, layers: dict[str, DataFrame], facilities: DataFrame, out: str) -> None:
    """Writes each layer's kept rows with all their columns, a folder per layer and municipality."""
    tables = {name: (layer, F.col(SHAPE_LAYERS[name]).cast("string")) for name, layer in layers.items()}
    for kind in ("healthcare", "school"):
        tables[kind] = (facilities.where(F.col("facility_kind") == kind), F.col("source_key"))
    for name, (layer, key) in tables.items():
        wanted = kept.where(F.col("layer") == name).select("boundary_id", F.col("feature_key").alias("_key"))
        layer.withColumn("_key", key).join(wanted, "_key").drop("_key").write.partitionBy("boundary_id").parquet(f"{out}/{name}")


def municipal_extract(spark: SparkSession, base: str) -> DataFrame:
    """Writes the features of every layer that lie in each municipality, and returns their keys."""
    layers = {name: read_table(spark, base, name) for name in SHAPE_LAYERS}
    facilities = facility_tables(spark, base)
    kept = materialize(features_inside(layers, facilities, read_table(spark, base, "municipal_boundaries")))
    write_extract(kept, layers, facilities, scratch_path(spark, "municipal-extract"))
    return kept
