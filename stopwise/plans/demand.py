"""Demand areas: attach eleven demand-suitability layers to the base areas.

Every layer has its own polygons, which do not coincide with the base
layer's, so each base area takes, per layer, the score of the feature whose
planar UTM centroid is nearest (within 10 km, inclusive). All layers are
matched in one exact grid search keyed by ``layer_id``, then spread into
columns with one conditional aggregation - one shuffle by area, not one join
per layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions import crs
from stopwise.functions.geometry import area_centroid, parse_geometry
from stopwise.operators.spatial import nearest_k
from stopwise.plans.cache import reuse
from stopwise.session import materialize, written
from stopwise.sources.tables import read_table

BASE_LAYER = 9
BASE_KEY = "DAUID"

# Layer catalogue: layer id, the layer's score property, and the score column
# it becomes, in the column order of the demand table.
LAYER_CATALOGUE = [
    (1, "PopDensDemandSuitability", "Population_Density_Demand"),
    (2, "ComPTDemandSuitability", "Commute_PT_Demand"),
    (25, "AddressBusStopProximity", "Bus_Stop_Proximity"),
    (26, "PercentRouteCoverage", "Route_Coverage_Percent"),
    (3, "ComATDemandSuitability", "Commute_AT_Demand"),
    (34, "BusStopDensity", "Bus_Stop_Density"),
    (4, "IncomeDemandSuitability", "Income_Demand"),
    (40, "OverallAccessibilitySuitabili", "Overall_Accessibility"),
    (41, "OverallDemandSuitability", "Overall_Demand"),
    (5, "EmployDemandSuitability", "Employment_Demand"),
    (6, "ComDurDemandSuitability", "Commute_Duration_Demand"),
]

SCORE_COLUMNS = [name for _, _, name in LAYER_CATALOGUE]
MAX_MATCH_M = 10_000.0


def score_value(raw):
    """Score text as an integer: '4.0' gives 4; blank, 'NULL' or absent give null."""
    v = F.trim(raw).try_cast("double")
    return F.when(~F.isnan(v), v).cast("int")


def with_centroids(features: DataFrame) -> DataFrame:
    """Polygon features with planar centroids in UTM 10N metres and in degrees."""
    parts = parse_geometry("geometry_type", "coordinates")
    projected = F.transform(parts, lambda part: F.transform(
        part, lambda ring: crs.project_vertices(ring, "utm10")))
    return (
        features.withColumn("parts", parts)
        .filter(F.col("parts").isNotNull())
        .withColumn("_utm", projected)
        .withColumn("_mu", area_centroid("_utm"))
        .withColumns({"ux": F.col("_mu.cx"), "uy": F.col("_mu.cy")})
        .drop("_utm", "_mu")
    )


def layer_scores(features: DataFrame) -> DataFrame:
    """Score-layer features: layer_id, feature_seq, score, rx, ry (UTM centroid)."""
    prop = F.create_map(*[x for lid, p, _ in LAYER_CATALOGUE for x in (F.lit(lid), F.lit(p))])
    scored = features.filter(F.col("layer_id").isin([lid for lid, _, _ in LAYER_CATALOGUE]))
    return with_centroids(scored).select(
        "layer_id", "feature_seq",
        score_value(F.col("properties")[prop[F.col("layer_id")]]).alias("score"),
        F.col("ux").alias("rx"), F.col("uy").alias("ry"),
    ).filter(F.col("rx").isNotNull())


def base_areas(features: DataFrame) -> DataFrame:
    """Base-layer areas with a DAUID: degree and UTM centroids and shape properties."""
    base = features.filter((F.col("layer_id") == BASE_LAYER)
                           & F.col("properties")[BASE_KEY].isNotNull())
    with_c = with_centroids(base).withColumn("_md", area_centroid("parts"))
    return with_c.select(
        F.col("properties")[BASE_KEY].alias("DAUID"),
        F.col("_md.cx").alias("longitude"), F.col("_md.cy").alias("latitude"),
        "ux", "uy",
        F.col("properties")["Shape__Area"].try_cast("double").alias("Shape__Area"),
        F.col("properties")["Shape__Length"].try_cast("double").alias("Shape__Length"),
    )


def build_demand_table(features: DataFrame, max_m: float = MAX_MATCH_M) -> DataFrame:
    """One row per base area with each layer's nearest score and its distance in km."""
    areas = base_areas(features)
    layer_ids = F.array(*[F.lit(lid) for lid, _, _ in LAYER_CATALOGUE])
    left = areas.select("DAUID", "ux", "uy").withColumn("layer_id", F.explode(layer_ids))
    matches = nearest_k(
        left, layer_scores(features), left_key=["DAUID"], right_order=["feature_seq"], k=1,
        left_xy=("ux", "uy"), right_xy=("rx", "ry"), keys=["layer_id"], max_distance=max_m,
    )
    aggs = []
    for lid, _, name in LAYER_CATALOGUE:
        hit = F.col("layer_id") == lid
        aggs += [
            F.max(F.when(hit, F.col("score"))).alias(name),
            F.max(F.when(hit, F.col("distance") / 1000.0)).alias(f"{name}_distance_km"),
        ]
    wide = matches.groupBy("DAUID").agg(*aggs)
    cols = ["DAUID", "longitude", "latitude"]
    for name in SCORE_COLUMNS:
        cols += [name, f"{name}_distance_km"]
    cols += ["Shape__Area", "Shape__Length"]
    return areas.join(wide, "DAUID", "left").select(*cols)


def demand_for(spark: SparkSession, base: str) -> DataFrame:
    return reuse(spark, base, "demand_table", lambda: materialize(
        build_demand_table(read_table(spark, base, "demand_layer_features"))))


def demand_table(spark: SparkSession, base: str) -> DataFrame:
    """Base demand areas with every other layer's nearest score within 10 km; also writes the coverage report."""
    written(demand_layer_report(demand_for(spark, base)), "demand-layer-report")
    return written(demand_for(spark, base), "demand-table")


def demand_layer_report(demand: DataFrame) -> DataFrame:
    """Per score column, how many areas got a value (the coverage report)."""
    counts = demand.agg(
        F.count(F.lit(1)).alias("areas"),
        *[F.count(name).alias(name) for name in SCORE_COLUMNS])
    stack = ", ".join(f"'{n}', `{n}`" for n in SCORE_COLUMNS)
    return counts.select("areas", F.expr(f"stack({len(SCORE_COLUMNS)}, {stack}) as (score, matched)")).select(
        "score", "matched", "areas",
        F.try_divide(F.col("matched") * 100.0, F.col("areas")).alias("coverage_pct"))


def layer_schema_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per expected layer: present or missing, key property present or missing, a sample value."""
    expected = [(BASE_LAYER, BASE_KEY)] + [(lid, p) for lid, p, _ in LAYER_CATALOGUE]
    catalogue = spark.createDataFrame(expected, "layer_id int, key_property string")
    feats = read_table(spark, base, "demand_layer_features")
    joined = feats.join(F.broadcast(catalogue), "layer_id")
    value = F.col("properties")[F.col("key_property")]
    has_key = F.map_contains_key("properties", F.col("key_property"))
    blank = has_key & (F.coalesce(F.trim(value), F.lit("")).isin("", "NULL"))
    stats = joined.groupBy("layer_id").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(has_key).alias("with_key"),
        F.count_if(blank).alias("blank_values"),
        F.min_by(F.when(has_key & ~blank, value), F.when(has_key & ~blank, F.col("feature_seq"))).alias("sample_value"),
    )
    out = catalogue.join(stats, "layer_id", "left").select(
        "layer_id", "key_property",
        F.coalesce("features", F.lit(0)).cast("long").alias("features"),
        F.coalesce("with_key", F.lit(0)).cast("long").alias("with_key"),
        F.coalesce("blank_values", F.lit(0)).cast("long").alias("blank_values"),
    )
    out = out.join(stats.select("layer_id", "sample_value"), "layer_id", "left")
    status = (F.when(F.col("features") == 0, "file missing")
              .when(F.col("with_key") == 0, "column missing").otherwise("found"))
    return out.select("layer_id", "key_property", "features", "with_key", "blank_values",
                      status.alias("status"), "sample_value")


# Cross-check SQL (DuckDB) for the layer schema audit, over the raw demand_layer_features table.
LAYER_SCHEMA_AUDIT_SQL = """
WITH cat(layer_id, key_property) AS (VALUES
  (9, 'DAUID'), (1, 'PopDensDemandSuitability'), (2, 'ComPTDemandSuitability'),
  (25, 'AddressBusStopProximity'), (26, 'PercentRouteCoverage'), (3, 'ComATDemandSuitability'),
  (34, 'BusStopDensity'), (4, 'IncomeDemandSuitability'), (40, 'OverallAccessibilitySuitabili'),
  (41, 'OverallDemandSuitability'), (5, 'EmployDemandSuitability'), (6, 'ComDurDemandSuitability')
), f AS (
  SELECT c.layer_id, c.key_property, d.feature_seq,
         map_contains(d.properties, c.key_property) AS has_key,
         d.properties[c.key_property] AS v
  FROM cat c JOIN demand_layer_features d ON d.layer_id = c.layer_id
), s AS (
  SELECT layer_id, count(*) AS features, count(*) FILTER (WHERE has_key) AS with_key,
         count(*) FILTER (WHERE has_key AND coalesce(trim(v), '') IN ('', 'NULL')) AS blank_values,
         arg_min(v, feature_seq) FILTER (WHERE has_key AND coalesce(trim(v), '') NOT IN ('', 'NULL')) AS sample_value
  FROM f GROUP BY layer_id
)
SELECT c.layer_id, c.key_property, coalesce(s.features, 0) AS features, coalesce(s.with_key, 0) AS with_key,
       coalesce(s.blank_values, 0) AS blank_values,
       CASE WHEN coalesce(s.features, 0) = 0 THEN 'file missing'
            WHEN coalesce(s.with_key, 0) = 0 THEN 'column missing' ELSE 'found' END AS status,
       s.sample_value
FROM cat c LEFT JOIN s ON s.layer_id = c.layer_id
"""
