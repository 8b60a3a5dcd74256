"""How far each stop is from healthcare along the roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.operators.paths import nearest_sources
from stopwise.operators.spatial import nearest_k
from stopwise.plans import facilities, network
from stopwise.plans.features import utm


def usable_edges(edges: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``length`` in whole millimetres; edges with a negative or non-finite length are left out."""
    length = F.col("length")
    usable = length.isNotNull() & ~F.isnan(length) & (length >= 0) & (length < float("inf"))
    return edges.where(usable).select(F.col("from_node").alias("a"), F.col("to_node").alias("b"), F.round(length * 1000).cast("long").alias("length"))


def distances_along_roads(stops: DataFrame, edges: DataFrame, places: DataFrame) -> DataFrame:
    """``node_id``, ``road_distance_km`` and ``source_key`` of the place reached first; null for stops that are cut off.

    ``places`` has ``source_key``, ``longitude`` and ``latitude``. A place stands at the stop nearest to it in a straight line.
    """
    nodes = stops.select(F.col("node_id").alias("node"), F.col("ux").alias("rx"), F.col("uy").alias("ry"))
    at = nearest_k(utm(places.select("source_key", "longitude", "latitude")), nodes, ["source_key"], ["node"], left_xy=("ux", "uy"))
    starts = at.select("node", F.col("source_key").alias("source"))
    found = nearest_sources(nodes.toDF("node", "x", "y"), usable_edges(edges), starts)
    return stops.select("node_id").join(found.withColumnRenamed("node", "node_id"), "node_id", "left").select(
        "node_id", (F.col("distance") / 1e6).alias("road_distance_km"), F.col("source").alias("source_key"))


def road_distance_to_healthcare(spark: SparkSession, base: str) -> DataFrame:
    """For every stop, the shortest way along the roads to a healthcare facility."""
    edges = network.graph_for(spark, base)[1]
    return distances_along_roads(network.stops_for(spark, base), edges, facilities.healthcare_targets(spark, base))
