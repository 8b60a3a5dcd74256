"""Road context, model-ready edge vectors, reclassification and weighted POI scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions import crs
from stopwise.operators.spatial import polygon_point_pairs
from stopwise.operators.stats import dense_index, text_order_key
from stopwise.plans import census as census_plan
from stopwise.plans import facilities, features, network, roads
from stopwise.sources.tables import read_table

CONTEXT_RADIUS_M = 1000.0


def road_context_features(spark: SparkSession, base: str) -> DataFrame:
    """Each edge's containing census area (smallest id) and facilities within 1 km of its midpoint."""
    nodes, edges = network.graph_for(spark, base)
    mids = roads.edge_midpoints(nodes, edges)
    lon, lat = crs.mercator_inverse(F.col("mx"), F.col("my"))
    pts = features.utm(mids.select("edge_id", lon.alias("longitude"), lat.alias("latitude")))
    areas = census_plan.polygons(read_table(spark, base, "census_areas"), "id").select(
        F.col("id").alias("census_id"), "pop", "dw", "hh", "parts", "bbox")
    hits = polygon_point_pairs(pts.select("edge_id", "longitude", "latitude"), areas, ("longitude", "latitude"))
    first = hits.groupBy("edge_id").agg(F.min_by(F.struct("census_id", "pop", "dw", "hh"), F.col("census_id")).alias("_c"))
    tgt = features.targets_for(spark, base).filter(F.col("kind").isin("school", "healthcare"))
    counts = features.radius_sums(pts, tgt, ["school", "healthcare"], [CONTEXT_RADIUS_M], key="edge_id")
    r = int(CONTEXT_RADIUS_M)
    return (
        edges.select("edge_id").join(first, "edge_id", "left").join(counts, "edge_id", "left")
        .select("edge_id", F.col("_c.census_id").alias("census_id"), F.col("_c.pop").alias("pop"),
                F.col("_c.dw").alias("dw"), F.col("_c.hh").alias("hh"),
                F.coalesce(F.col(f"school_{r}"), F.lit(0)).cast("long").alias("schools_within_1000m"),
                F.coalesce(F.col(f"healthcare_{r}"), F.lit(0)).cast("long").alias("healthcare_within_1000m"))
    )


def _positions(values: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0.. in ascending text order (distributed)."""
    distinct = values.select(col).distinct().withColumn("_k", text_order_key(F.col(col)))
    return dense_index(distinct, ["_k", col], out=out).drop("_k")


def one_hot_features(spark: SparkSession, base: str) -> DataFrame:
    """Standardised length, volume, distance then one-hot locality and title, per zoned edge."""
    _, edges = network.graph_for(spark, base)
    zoned = roads.zoned_edges_for(spark, base).select("edge_id", "length", "locality", "title").join(
        edges.select("edge_id", "volume", "distance"), "edge_id")
    nums = ["length", "volume", "distance"]
    stats = zoned.agg(*[F.avg(c).alias(f"m_{c}") for c in nums], *[F.stddev_pop(c).alias(f"s_{c}") for c in nums])
    loc = _positions(zoned, "locality", "_li")
    tit = _positions(zoned, "title", "_ti")
    sizes = loc.agg(F.count(F.lit(1)).alias("_nl")).crossJoin(tit.agg(F.count(F.lit(1)).alias("_nt")))
    j = (zoned.join(loc, "locality").join(tit, "title")
         .crossJoin(F.broadcast(stats)).crossJoin(F.broadcast(sizes)))
    z = [F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0))
         for c in nums]
    hot = F.transform(
        F.sequence(F.lit(0), F.col("_nl") + F.col("_nt") - 1),
        lambda i: F.when((i == F.col("_li")) | (i == F.col("_nl") + F.col("_ti")), F.lit(1.0)).otherwise(F.lit(0.0)))
    return j.select("edge_id", F.concat(F.array(*z), hot).alias("feature_vector"))


# Classes for zone titles, chosen by keyword in the title (first match wins).
ZONE_CLASSES = [
    ("residential", ["residential", "dwelling", "housing", "family"]),
    ("commercial", ["commercial", "retail", "office", "mixed"]),
    ("industrial", ["industrial", "employment", "light industry"]),
]
# Service classes for healthcare types.
HEALTHCARE_CLASSES = {
    "hospital": "acute care",
    "clinic": "primary care",
    "doctor": "primary care",
    "pharmacy": "pharmacy",
    "dentist": "allied health",
    "optometrist": "allied health",
    "physiotherapist": "allied health",
    "laboratory": "diagnostics",
}


def zone_class(title):
    t = F.lower(F.trim(title))
    expr = F.when(t.isNull(), F.lit("unclassified"))
    for label, words in ZONE_CLASSES:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else cond | c
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("other"))


def reclassify_zoning(spark: SparkSession, base: str) -> DataFrame:
    """Zone titles as residential / commercial / industrial, healthcare types as service classes."""
    zones = read_table(spark, base, "zoning_areas").select(
        F.lit("zone").alias("source"), F.col("zone_seq").cast("string").alias("key"),
        F.col("title").alias("value"), zone_class(F.col("title")).alias("class"))
    mapping = spark.createDataFrame(list(HEALTHCARE_CLASSES.items()), "_t string, class string")
    hc = facilities.healthcare_for(spark, base).select(
        F.lit("healthcare").alias("source"), F.col("source_key").alias("key"),
        F.col("facility_type").alias("value"), F.lower(F.trim("facility_type")).alias("_t"))
    hc = hc.join(F.broadcast(mapping), "_t", "left").select(
        "source", "key", "value", F.coalesce("class", F.lit("other")).alias("class"))
    return zones.unionByName(hc)


# Weights of nearby facilities by type, for normal and crisis periods.
POI_WEIGHTS = {
    "school": (1.0, 0.5),
    "hospital": (2.0, 4.0),
    "clinic": (1.5, 2.5),
    "doctor": (1.0, 2.0),
    "pharmacy": (1.0, 2.0),
    "laboratory": (0.5, 1.5),
    "dentist": (0.5, 0.25),
    "optometrist": (0.5, 0.25),
    "physiotherapist": (0.5, 0.25),
}
# Weights of a facility whose type is missing or not listed.
OTHER_POI_WEIGHTS = (0.5, 0.5)
POI_RADIUS_M = 1000.0


def weighted_poi_score(spark: SparkSession, base: str) -> DataFrame:
    """Per stop: facilities within 1 km weighted by type, for normal and crisis periods."""
    hc = facilities.healthcare_targets(spark, base).select(
        F.lower(F.trim("facility_type")).alias("ptype"), "longitude", "latitude")
    sc = facilities.school_targets(spark, base).select(F.lit("school").alias("ptype"), "longitude", "latitude")
    weights = spark.createDataFrame([(k, a, b) for k, (a, b) in POI_WEIGHTS.items()],
                                    "ptype string, normal double, crisis double")
    pois = features.utm(hc.unionByName(sc), x="rx", y="ry").join(F.broadcast(weights), "ptype", "left")
    pois = pois.fillna(dict(zip(("normal", "crisis"), OTHER_POI_WEIGHTS)))
    stops = features.stops_for(spark, base)
    out = None
    for period in ("normal", "crisis"):
        tgt = pois.select(F.lit(period).alias("kind"), "rx", "ry", F.col(period).alias("w"))
        out = tgt if out is None else out.unionByName(tgt)
    # radius_sums adds weights as longs; scale to keep two decimals exact.
    scaled = out.withColumn("w", F.round(F.col("w") * 100).cast("long"))
    sums = features.radius_sums(stops, scaled, ["normal", "crisis"], [POI_RADIUS_M])
    r = int(POI_RADIUS_M)
    return sums.select("node_id", (F.col(f"normal_{r}") / 100.0).alias("normal_score"),
                       (F.col(f"crisis_{r}") / 100.0).alias("crisis_score"))
