"""Stop feature tables: demand, schools, healthcare, population and network
features for every stop, with a 0-100 ridership label.

Stops are the road graph's nodes. Every feature is a table-level job over
points in UTM zone 10N metres, written for any point table with a key column,
so that candidate sites are scored with exactly the same code:

* ``nearest_demand`` / ``nearest_demand_ties`` - exact nearest neighbour at any
  distance (``operators.spatial.nearest_k``);
* ``nearest_target_distances`` - one keyed search over all target kinds;
* ``radius_sums`` - one grid join at the largest radius, with the target
  side pre-aggregated by exact location (a location repeated a million times
  is one row with a weight) and every radius counted by a conditional sum;
* ``neighbour_density`` - the same join of stops with themselves.

Each component ends in an aggregation keyed by the point key, and the final
table is a chain of joins on that key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions import crs
from stopwise.operators.spatial import nearest_k, neighbour_pairs, within_polygon64
from stopwise.plans import census as census_plan
from stopwise.plans import demand as demand_plan
from stopwise.plans import facilities, network
from stopwise.plans.cache import reuse
from stopwise.session import materialize, scratch_path, written

RADII_M = (500, 1000, 2000)
DENSITY_RADIUS_M = 1000.0

# The ten demand scores a stop takes from its nearest area (Commute_AT_Demand
# is not used), in feature-table order.
STOP_SCORES = [
    "Population_Density_Demand", "Commute_PT_Demand", "Bus_Stop_Proximity", "Route_Coverage_Percent",
    "Bus_Stop_Density", "Income_Demand", "Overall_Demand", "Employment_Demand",
    "Commute_Duration_Demand", "Overall_Accessibility",
]
NEAREST_SCORES = [f"nearest_{s}" for s in STOP_SCORES]

# Demand-based label weights: 10 overall demand, 5 commute by transit, 3 density.
DEMAND_WEIGHTS = {
    "nearest_Overall_Demand": 10.0,
    "nearest_Commute_PT_Demand": 5.0,
    "nearest_Population_Density_Demand": 3.0,
}
# Accessibility-based label weights.
ACCESS_WEIGHTS = {
    "nearest_Overall_Accessibility": 10.0,
    "nearest_Commute_PT_Demand": 5.0,
    "nearest_Population_Density_Demand": 5.0,
    "nearest_Bus_Stop_Proximity": 3.0,
    "population_within_1000m": 2.0,
    "schools_within_500m": 1.0,
    "healthcare_within_500m": 1.0,
    "route_connections": 1.0,
}

STOP_FEATURE_COLUMNS = (
    ["node_id", "x", "y", "longitude", "latitude"] + NEAREST_SCORES + [
        "distance_to_nearest_da_km", "distance_to_nearest_school_km",
        "schools_within_500m", "schools_within_1000m", "schools_within_2000m",
        "distance_to_nearest_healthcare_km",
        "healthcare_within_500m", "healthcare_within_1000m", "healthcare_within_2000m",
        "distance_to_high_pop_area_km",
        "population_within_500m", "population_within_1000m", "population_within_2000m",
        "route_connections", "bus_stop_density_per_km2", "ridership_proxy",
    ]
)

ACCESS_RENAMES = {
    "distance_to_nearest_da_km": "nearest_demand_dist",
    "distance_to_nearest_school_km": "nearest_school_dist",
    "distance_to_nearest_healthcare_km": "nearest_healthcare_dist",
    "distance_to_high_pop_area_km": "nearest_pop_dist",
}


# ------------------------------------------------------------------ inputs
def utm(df: DataFrame, lon: str = "longitude", lat: str = "latitude",
        x: str = "ux", y: str = "uy") -> DataFrame:
    """Add UTM 10N metre columns for degree columns."""
    return crs.with_projected(df, lon, lat, x, y, "utm10")


def stops_for(spark: SparkSession, base: str) -> DataFrame:
    """node_id, x, y, longitude, latitude, ux, uy of every stop."""
    return network.stops_for(spark, base)


def demand_points(spark: SparkSession, base: str) -> DataFrame:
    """Demand areas at their centroid, in UTM metres (rx, ry)."""
    return utm(demand_plan.demand_for(spark, base), x="rx", y="ry")


def targets(spark: SparkSession, base: str, box_healthcare: bool = False) -> DataFrame:
    """Point targets tagged by kind: ``kind``, ``rx``, ``ry``, ``w`` (weight).

    Schools are the registry rows in the study box; healthcare is every
    facility with coordinates (also box-filtered in the access variant);
    ``pop`` is every clipped census centroid weighted by its population; and
    ``highpop`` the centroids at or above the population threshold.
    """
    hc = facilities.healthcare_targets(spark, base)
    if box_healthcare:
        hc = facilities.in_box(hc)
    sc = facilities.school_targets(spark, base)
    cen = census_plan.census_table_for(spark, base)
    high = census_plan.high_population(cen)
    parts = [
        sc.select(F.lit("school").alias("kind"), "longitude", "latitude", F.lit(1).cast("long").alias("w")),
        hc.select(F.lit("healthcare").alias("kind"), "longitude", "latitude", F.lit(1).cast("long").alias("w")),
        cen.select(F.lit("pop").alias("kind"), F.col("centroid_long").alias("longitude"),
                   F.col("centroid_lat").alias("latitude"), F.coalesce("pop", F.lit(0)).cast("long").alias("w")),
        high.select(F.lit("highpop").alias("kind"), F.col("centroid_long").alias("longitude"),
                    F.col("centroid_lat").alias("latitude"), F.lit(1).cast("long").alias("w")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return utm(out.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()),
               x="rx", y="ry").drop("longitude", "latitude")


def targets_for(spark: SparkSession, base: str, box_healthcare: bool = False) -> DataFrame:
    """``targets`` computed once per session and checkpointed (it is read by several searches)."""
    name = "targets_boxed" if box_healthcare else "targets"
    return reuse(spark, base, name, lambda: materialize(targets(spark, base, box_healthcare)))


# -------------------------------------------------------------- components
def nearest_demand(points: DataFrame, demand: DataFrame, key: str = "node_id") -> DataFrame:
    """Scores of the single nearest demand area (ties: smallest DAUID), any distance.

    ``points`` has ``key``, ``ux``, ``uy``; ``demand`` has ``DAUID``, the scores
    and ``rx``, ``ry``. One row per point; all null when there is no area.
    """
    right = demand.select("DAUID", *STOP_SCORES, "rx", "ry")
    hits = nearest_k(points.select(key, "ux", "uy"), right, [key], ["DAUID"], k=1,
                     left_xy=("ux", "uy"), right_xy=("rx", "ry"))
    picked = hits.select(
        key, F.col("DAUID").alias("nearest_DAUID"),
        *[F.col(s).alias(f"nearest_{s}") for s in STOP_SCORES],
        (F.col("distance") / 1000.0).alias("distance_to_nearest_da_km"),
    )
    return points.select(key).join(picked, key, "left")


def nearest_demand_ties(points: DataFrame, demand: DataFrame, key: str = "node_id") -> DataFrame:
    """Every demand area at each point's minimum distance."""
    hits = nearest_k(points.select(key, "ux", "uy"), demand.select("DAUID", "rx", "ry"), [key], ["DAUID"],
                     ties=True, left_xy=("ux", "uy"), right_xy=("rx", "ry"))
    return hits.select(key, "DAUID", (F.col("distance") / 1000.0).alias("distance_km"))


def nearest_target_distances(points: DataFrame, tgt: DataFrame, kinds: Sequence[str],
                             key: str = "node_id") -> DataFrame:
    """``<kind>`` = km to the nearest target of each kind; null if the kind has none.

    Targets are reduced to distinct locations first (repeats change nothing);
    one keyed search serves every kind that has targets.
    """
    locs = tgt.filter(F.col("kind").isin(list(kinds))).select("kind", "rx", "ry").distinct()
    present = [r["kind"] for r in locs.select("kind").distinct().collect()]
    out = points.select(key)
    if not present:
        return out.select(key, *[F.lit(None).cast("double").alias(k) for k in kinds])
    left = points.select(key, "ux", "uy").withColumn("kind", F.explode(F.array(*[F.lit(k) for k in present])))
    hits = nearest_k(left, locs, [key], ["rx", "ry"], k=1, left_xy=("ux", "uy"),
                     right_xy=("rx", "ry"), keys=["kind"])
    wide = hits.groupBy(key).agg(*[
        F.min(F.when(F.col("kind") == k, F.col("distance") / 1000.0)).alias(k) for k in kinds])
    return out.join(wide, key, "left")


def radius_sums(points: DataFrame, tgt: DataFrame, kinds: Sequence[str],
                radii: Sequence[float] = RADII_M, key: str = "node_id") -> DataFrame:
    """``<kind>_<r>`` = summed target weight within each radius by the 64-gon rule.

    One cell join at the largest radius serves every kind and radius; 0 when
    nothing is near. Targets at one location are merged into one weighted row
    before the join, so duplicated or hot locations do not multiply pairs.
    """
    weighted = (tgt.filter(F.col("kind").isin(list(kinds)))
                .groupBy("kind", "rx", "ry").agg(F.sum("w").alias("w")))
    reach = float(max(radii))
    pairs = neighbour_pairs(points.select(key, "ux", "uy"), weighted, reach, ("ux", "uy"), ("rx", "ry"))
    aggs = []
    for k in kinds:
        for r in radii:
            inside = (F.col("kind") == k) & within_polygon64(F.col("_dx"), F.col("_dy"), float(r))
            aggs.append(F.sum(F.when(inside, F.col("w")).otherwise(F.lit(0))).alias(f"{k}_{int(r)}"))
    sums = pairs.filter(F.col("_d") < reach).groupBy(key).agg(*aggs)
    names = [f"{k}_{int(r)}" for k in kinds for r in radii]
    return points.select(key).join(sums, key, "left").select(
        key, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def neighbour_density(stops: DataFrame, radius: float = DENSITY_RADIUS_M, key: str = "node_id") -> DataFrame:
    """Stops per km² around each stop: (stops within r, itself included, - 1) / (π r²)."""
    self_targets = stops.select(F.lit("stop").alias("kind"), F.col("ux").alias("rx"),
                                F.col("uy").alias("ry"), F.lit(1).cast("long").alias("w"))
    counts = radius_sums(stops, self_targets, ["stop"], [radius], key)
    area_km2 = math.pi * (radius / 1000.0) ** 2
    return counts.select(key, ((F.col(f"stop_{int(radius)}") - 1) / F.lit(area_km2))
                         .alias("bus_stop_density_per_km2"))


def weighted_raw(weights: dict[str, float], distance_col: str):
    """Σ weight·column / (1 + distance km); null if any input is null."""
    total = None
    for name, wgt in weights.items():
        term = F.col(name) * F.lit(wgt)
        total = term if total is None else total + term
    return total / (F.lit(1.0) + F.col(distance_col))


def minmax_scale(df: DataFrame, value: str, out: str, top: float = 100.0) -> DataFrame:
    """``top (v - min) / (max - min)`` over all non-null values; null when max = min.

    The one-row min/max aggregate is broadcast to every row, so the plan stays
    lazy and no value is brought back to the application.
    """
    stats = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    scaled = F.when(F.col("_hi") > F.col("_lo"),
                    (F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(top))
    return df.crossJoin(F.broadcast(stats)).withColumn(out, scaled).drop("_lo", "_hi")


# ----------------------------------------------------------- feature table
def feature_columns(spark: SparkSession, base: str, points: DataFrame, key: str = "node_id",
                    box_healthcare: bool = False) -> DataFrame:
    """All target-based features (demand, schools, healthcare, population) for points."""
    tgt = targets_for(spark, base, box_healthcare)
    demand = nearest_demand(points, demand_points(spark, base), key)
    dist = nearest_target_distances(points, tgt, ["school", "healthcare", "highpop"], key).select(
        key,
        F.col("school").alias("distance_to_nearest_school_km"),
        F.col("healthcare").alias("distance_to_nearest_healthcare_km"),
        F.col("highpop").alias("distance_to_high_pop_area_km"),
    )
    sums = radius_sums(points, tgt, ["school", "healthcare", "pop"], RADII_M, key)
    renamed = sums.select(key, *[
        F.col(f"{k}_{r}").alias(f"{label}_within_{r}m")
        for k, label in (("school", "schools"), ("healthcare", "healthcare"), ("pop", "population"))
        for r in RADII_M
    ])
    return demand.join(dist, key).join(renamed, key)


def build_stop_features(spark: SparkSession, base: str, variant: str = "demand") -> DataFrame:
    stops = stops_for(spark, base)
    access = variant == "access"
    feats = feature_columns(spark, base, stops, "node_id", box_healthcare=access)
    nodes, edges = network.graph_for(spark, base)
    table = (
        stops.select("node_id", "x", "y", "longitude", "latitude")
        .join(feats, "node_id")
        .join(network.node_degree(nodes, edges), "node_id")
        .join(neighbour_density(stops), "node_id")
    )
    if access:
        raw = weighted_raw(ACCESS_WEIGHTS, "distance_to_nearest_da_km")
    else:
        raw = weighted_raw(DEMAND_WEIGHTS, "distance_to_nearest_da_km")
    # Stored, because scaling reads it twice: first only the unscaled label, then everything.
    unscaled = written(table.withColumn("_raw", raw), "stop-features-unscaled")
    labelled = minmax_scale(unscaled, "_raw", "ridership_proxy")
    if not access:
        return labelled.select(*STOP_FEATURE_COLUMNS)
    cols = ["node_id", "x", "y", "longitude", "latitude", "nearest_DAUID"] + [
        F.col(c).alias(ACCESS_RENAMES.get(c, c)) for c in STOP_FEATURE_COLUMNS[5:]]
    return labelled.select(*cols)


def stop_features_for(spark: SparkSession, base: str) -> DataFrame:
    return reuse(spark, base, "stop_features", lambda: written(build_stop_features(spark, base), "stop-features-labelled"))


def stop_features(spark: SparkSession, base: str) -> DataFrame:
    """The 31-column stop feature table with the demand-based ridership label."""
    out = write_stop_features(spark, base, scratch_path(spark, "stop-features"))
    return spark.read.parquet(f"{out}/stop_features")


def stop_features_access(spark: SparkSession, base: str) -> DataFrame:
    """The 32-column variant with the nearest DAUID and the accessibility label."""
    return reuse(spark, base, "stop_features_access",
                 lambda: written(build_stop_features(spark, base, "access"), "stop-features-access"))


def write_stop_features(spark: SparkSession, base: str, out: str) -> str:
    """Write the stop feature table as Parquet and export it as CSV with a header."""
    table = stop_features_for(spark, base)
    table.write.mode("overwrite").parquet(f"{out.rstrip('/')}/stop_features")
    table.write.mode("overwrite").option("header", True).csv(f"{out.rstrip('/')}/stop_features_csv")
    return out


# ------------------------------------------------------- single components
def nearest_demand_area(spark: SparkSession, base: str) -> DataFrame:
    """Each stop's nearest demand area: its DAUID, ten scores and distance in km."""
    stops = stops_for(spark, base)
    return nearest_demand(stops, demand_points(spark, base)).select(
        "node_id", "nearest_DAUID", *NEAREST_SCORES, "distance_to_nearest_da_km")


def nearest_demand_ties_job(spark: SparkSession, base: str) -> DataFrame:
    """Every demand area at each stop's minimum distance, ties kept."""
    return nearest_demand_ties(stops_for(spark, base), demand_points(spark, base))


def nearest_facility_distance(spark: SparkSession, base: str) -> DataFrame:
    """km from each stop to the nearest school, healthcare site and high-population area."""
    stops = stops_for(spark, base)
    d = nearest_target_distances(stops, targets_for(spark, base), ["school", "healthcare", "highpop"])
    return d.select("node_id",
                    F.col("school").alias("distance_to_nearest_school_km"),
                    F.col("healthcare").alias("distance_to_nearest_healthcare_km"),
                    F.col("highpop").alias("distance_to_high_pop_area_km"))


def facility_radius_counts(spark: SparkSession, base: str) -> DataFrame:
    """Schools and healthcare sites within 0.5, 1 and 2 km of each stop."""
    sums = radius_sums(stops_for(spark, base), targets_for(spark, base), ["school", "healthcare"])
    return sums.select("node_id", *[
        F.col(f"{k}_{r}").alias(f"{label}_within_{r}m")
        for k, label in (("school", "schools"), ("healthcare", "healthcare")) for r in RADII_M])


def population_radius_sums(spark: SparkSession, base: str) -> DataFrame:
    """Summed census population within 0.5, 1 and 2 km of each stop."""
    sums = radius_sums(stops_for(spark, base), targets_for(spark, base), ["pop"])
    return sums.select("node_id", *[F.col(f"pop_{r}").alias(f"population_within_{r}m") for r in RADII_M])


def stop_neighbour_density(spark: SparkSession, base: str) -> DataFrame:
    """Other stops within 1 km per square km."""
    return neighbour_density(stops_for(spark, base))


def demand_proxy(spark: SparkSession, base: str) -> DataFrame:
    """Demand-based 0-100 ridership label per stop."""
    nd = nearest_demand(stops_for(spark, base), demand_points(spark, base))
    raw = nd.select("node_id", weighted_raw(DEMAND_WEIGHTS, "distance_to_nearest_da_km").alias("_raw"))
    return minmax_scale(written(raw, "ridership-unscaled"), "_raw", "ridership_proxy").select("node_id", "ridership_proxy")


def access_proxy(spark: SparkSession, base: str) -> DataFrame:
    """Accessibility-based 0-100 ridership label per stop."""
    return stop_features_access(spark, base).select("node_id", "ridership_proxy")


def radius_pairs(spark: SparkSession, base: str, radius: float = 1000.0) -> DataFrame:
    """Every stop-healthcare pair inside the 64-sided buffer of radius ``radius``."""
    hc = utm(facilities.healthcare_targets(spark, base), x="rx", y="ry").select("source_key", "rx", "ry")
    pairs = neighbour_pairs(stops_for(spark, base).select("node_id", "ux", "uy"), hc, radius,
                            ("ux", "uy"), ("rx", "ry"))
    return pairs.filter(within_polygon64(F.col("_dx"), F.col("_dy"), radius)).select(
        "node_id", "source_key", F.col("_d").alias("distance_m"))
