"""Road network jobs: road lines to a graph of end-point nodes and edges.

Only the end points of a line become nodes, so crossings are not split and
interior vertices make no node. Vertices are projected to Web Mercator and a
node is keyed by its coordinates rounded to 6 decimals; nodes are numbered
``N0, N1, ...`` by first appearance, reading lines by ascending
``feature_seq`` and each line's start before its end. Every qualifying line
(a LineString of two or more vertices) becomes the edge ``E<feature_seq>``;
copies and edits each give an edge, so parallel edges occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions import crs
from stopwise.functions.geometry import line_length, linestring_wkt
from stopwise.operators.stats import dense_index
from stopwise.plans.cache import reuse
from stopwise.session import materialize
from stopwise.sources.tables import read_table

NODE_DECIMALS = 6


def number_or_zero(c: Column) -> Column:
    """Text read as a number; null, NaN and text that does not parse give 0.0."""
    v = c.try_cast("double")
    return F.coalesce(F.when(~F.isnan(v), v), F.lit(0.0))


def _qualifying(roads: DataFrame) -> DataFrame:
    """LineString rows with two or more vertices, with the parsed degree vertices ``_raw``."""
    verts = F.from_json("coordinates", "array<array<double>>")
    return (
        roads.filter(F.col("geometry_type") == "LineString")
        .withColumn("_raw", verts)
        .filter(F.size("_raw") >= 2)
    )


def road_lines(roads: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Qualifying road lines with Mercator vertices ``mv``."""
    out = (
        _qualifying(roads)
        .withColumn(
            "_deg",
            F.transform("_raw", lambda v: F.struct(
                F.try_element_at(v, F.lit(1)).alias("x"), F.try_element_at(v, F.lit(2)).alias("y"))),
        )
        .withColumn("mv", crs.project_vertices(F.col("_deg"), "mercator"))
        .drop("_deg")
    )
    return out if keep_raw else out.drop("_raw")


def _node_key(p: Column) -> Column:
    return F.struct(F.round(p["x"], NODE_DECIMALS).alias("kx"), F.round(p["y"], NODE_DECIMALS).alias("ky"))


def _end_key(raw: Column, index: int) -> Column:
    """Rounded Mercator key of one end vertex of a raw ``array<array<double>>`` line."""
    v = F.element_at(raw, index)
    x, y = crs.mercator_forward(F.try_element_at(v, F.lit(1)), F.try_element_at(v, F.lit(2)))
    return _node_key(F.struct(x.alias("x"), y.alias("y")))


def graph_nodes(roads: DataFrame) -> DataFrame:
    """Distinct rounded end points, numbered by first appearance (start before end).

    Only the two end vertices of each line are projected.
    """
    ends = _qualifying(roads).select(
        "feature_seq",
        F.explode(F.array(
            F.struct(F.lit(0).alias("end"), _end_key(F.col("_raw"), 1).alias("k")),
            F.struct(F.lit(1).alias("end"), _end_key(F.col("_raw"), -1).alias("k")),
        )).alias("_p"),
    ).select(
        (F.col("feature_seq") * 2 + F.col("_p.end")).alias("_ord"),
        F.col("_p.k.kx").alias("x"), F.col("_p.k.ky").alias("y"),
    )
    # Stored, because numbering counts the rows first, and all lines would be parsed again for it.
    firsts = materialize(ends.groupBy("x", "y").agg(F.min("_ord").alias("_first")))
    return (
        dense_index(firsts, ["_first"], out="_k")
        .select(F.concat(F.lit("N"), F.col("_k").cast("string")).alias("node_id"), "x", "y")
    )


def graph_edges(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """One edge per qualifying line: end nodes, length, WKT and cleaned attributes."""
    # End keys use the very expression the nodes were keyed with.
    lines = road_lines(roads, keep_raw=True).select(
        "feature_seq", "mv", "street_name", "road_class", "speed_limit", "volume", "distance",
        "length", "last_edited",
        _end_key(F.col("_raw"), 1).alias("_s"), _end_key(F.col("_raw"), -1).alias("_e"),
    )
    start = nodes.select(F.col("node_id").alias("from_node"), F.col("x").alias("_sx"), F.col("y").alias("_sy"))
    end = nodes.select(F.col("node_id").alias("to_node"), F.col("x").alias("_ex"), F.col("y").alias("_ey"))
    return (
        lines.join(start, (F.col("_s.kx") == F.col("_sx")) & (F.col("_s.ky") == F.col("_sy")))
        .join(end, (F.col("_e.kx") == F.col("_ex")) & (F.col("_e.ky") == F.col("_ey")))
        .withColumn("_len", line_length("mv"))
        .select(
            F.concat(F.lit("E"), F.col("feature_seq").cast("string")).alias("edge_id"),
            "from_node", "to_node",
            F.coalesce(F.col("length"), F.col("_len")).alias("length"),
            linestring_wkt("mv").alias("geometry_wkt"),
            number_or_zero(F.col("volume")).alias("volume"),
            number_or_zero(F.col("distance")).alias("distance"),
            "street_name", "road_class", "speed_limit", "last_edited",
            "feature_seq",
        )
    )


def road_graph(roads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node_id, x, y) and edges of the road graph."""
    nodes = graph_nodes(roads)
    return nodes, graph_edges(roads, nodes)


def graph_for(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The road graph of the tables in ``base``, built once per session.

    Nodes are stored first, so building the edges reads them instead of
    numbering the end points again.
    """
    def build():
        roads = read_table(spark, base, "road_segments")
        nodes = materialize(graph_nodes(roads))
        return nodes, materialize(graph_edges(roads, nodes))
    return reuse(spark, base, "road_graph", build)


def road_graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct road end points as graph nodes, numbered by first appearance."""
    return graph_for(spark, base)[0]


def road_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """One edge per road line, with end nodes, length, WKT and cleaned attributes."""
    return graph_for(spark, base)[1].drop("feature_seq")


def with_stop_coordinates(nodes: DataFrame) -> DataFrame:
    """Stops are graph nodes: add degrees by inverse Mercator and UTM 10N metres."""
    lon, lat = crs.mercator_inverse(F.col("x"), F.col("y"))
    with_deg = nodes.withColumns({"longitude": lon, "latitude": lat})
    return crs.with_projected(with_deg, "longitude", "latitude", "ux", "uy", "utm10")


def stops_for(spark: SparkSession, base: str) -> DataFrame:
    """Stops with node_id, x, y, longitude, latitude, ux, uy; built once per session."""
    return reuse(spark, base, "stops",
                 lambda: materialize(with_stop_coordinates(graph_for(spark, base)[0])))


def node_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """route_connections: appearances of each node as from_node plus as to_node.

    Counted on the edge table (partial aggregation before the shuffle), then
    attached to every node, 0 for a node with no edge.
    """
    ends = edges.select(F.col("from_node").alias("node_id")).unionAll(
        edges.select(F.col("to_node").alias("node_id")))
    counts = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("route_connections"))
    return nodes.select("node_id").join(counts, "node_id", "left").select(
        "node_id", F.coalesce("route_connections", F.lit(0)).cast("long").alias("route_connections"))


def node_degree_job(spark: SparkSession, base: str) -> DataFrame:
    """Count road edges touching each stop (route_connections)."""
    nodes, edges = graph_for(spark, base)
    return node_degree(nodes, edges)


# Cross-check SQL (DuckDB): the road graph over the raw road_segments table as
# common table expressions. End points are projected to Web Mercator with the
# same constants, rounded to 6 decimals and numbered by first appearance;
# every qualifying line becomes the edge E<feature_seq>.
GRAPH_CTE_SQL = f"""
WITH lines AS (
  SELECT feature_seq, coordinates, json_array_length(coordinates) AS n
  FROM road_segments
  WHERE geometry_type = 'LineString' AND json_array_length(coordinates) >= 2
), ends AS (
  SELECT feature_seq, 0 AS e,
         TRY_CAST(json_extract(coordinates, '$[0][0]') AS DOUBLE) AS lon,
         TRY_CAST(json_extract(coordinates, '$[0][1]') AS DOUBLE) AS lat
  FROM lines
  UNION ALL
  SELECT feature_seq, 1,
         TRY_CAST(json_extract(coordinates, '$[' || (n - 1) || '][0]') AS DOUBLE),
         TRY_CAST(json_extract(coordinates, '$[' || (n - 1) || '][1]') AS DOUBLE)
  FROM lines
), keyed AS (
  SELECT feature_seq, e, feature_seq * 2 + e AS ord,
         round(lon * {crs._DEG * crs.EARTH_RADIUS_M!r}, 6) AS x,
         round(ln(tan(lat * {crs._DEG / 2.0!r} + {3.141592653589793 / 4.0!r})) * {crs.EARTH_RADIUS_M!r}, 6) AS y
  FROM ends
), nodes AS (
  SELECT 'N' || CAST(row_number() OVER (ORDER BY min(ord)) - 1 AS VARCHAR) AS node_id, x, y
  FROM keyed GROUP BY x, y
), edges AS (
  SELECT 'E' || CAST(s.feature_seq AS VARCHAR) AS edge_id, a.node_id AS from_node, b.node_id AS to_node
  FROM keyed s JOIN keyed t ON s.feature_seq = t.feature_seq AND s.e = 0 AND t.e = 1
  JOIN nodes a ON a.x = s.x AND a.y = s.y
  JOIN nodes b ON b.x = t.x AND b.y = t.y
)
"""

# Cross-check SQL (DuckDB) for the graph nodes.
ROAD_GRAPH_NODES_SQL = GRAPH_CTE_SQL + "SELECT node_id, x, y FROM nodes"

# Cross-check SQL (DuckDB) for node degree (route_connections).
NODE_DEGREE_SQL = GRAPH_CTE_SQL + """
, ends_of AS (SELECT from_node AS node_id FROM edges UNION ALL SELECT to_node FROM edges)
SELECT n.node_id, CAST(count(e.node_id) AS BIGINT) AS route_connections
FROM nodes n LEFT JOIN ends_of e ON e.node_id = n.node_id GROUP BY n.node_id
"""
