"""Readers for the raw input tables of the transit-demand workload.

Every input is a Parquet table named after its content (``road_segments``,
``census_areas`` ...) in one folder. Readers only select and type; cleaning
happens in the jobs that need it, so each job states its own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "road_segments",
    "route_links",
    "census_areas",
    "demand_layer_features",
    "zoning_areas",
    "healthcare_features",
    "school_responses",
    "candidate_sites",
    "municipal_boundaries",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
