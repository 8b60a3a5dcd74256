"""Points of interest: the school registry and the facility tables.

Schools arrive as raw pages of a feature service, fetched in rounds. A page is
accepted when it is an HTTP 200 whose body is a JSON object with a
``features`` array; everything else is quarantined with a reason. Features
are merged into the registry by ``OBJECTID`` with one rule - the feature from
the most recently requested page wins, then the larger ``EDIT_DATE``, then
the larger ``response_id`` - written as a ``max_by`` aggregate. That rule is
associative and idempotent, so merging batches one after another, replaying a
page, or running once over everything all give the same registry, and Spark
can combine it map-side before the shuffle.

Healthcare features are GeoJSON points, some exported in Web Mercator metres;
they are converted to degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions import crs
from stopwise.plans.cache import reuse
from stopwise.session import materialize, scratch_path, written
from stopwise.sources.tables import read_table

# The study box: lon -123.45 to -123.30, lat 48.40 to 48.50, edges included.
STUDY_BOX = (-123.45, -123.30, 48.40, 48.50)

PAGE_SCHEMA = (
    "struct<features: array<struct<"
    "attributes: struct<OBJECTID: bigint, OCCUPANT_NAME: string, LOCALITY: string,"
    " SCHOOL_TYPE: string, ENROLMENT: bigint, EDIT_DATE: bigint>,"
    " geometry: struct<x: double, y: double>>>,"
    " error: string>"
)

SCHOOL_COLUMNS = [
    "OBJECTID", "OCCUPANT_NAME", "LOCALITY", "SCHOOL_TYPE", "ENROLMENT", "EDIT_DATE",
    "longitude", "latitude", "last_seen",
]


def classify_pages(responses: DataFrame) -> DataFrame:
    """Distinct pages with the parsed body and a ``reject_reason`` (null if accepted).

    Replayed pages (same ``response_id``) are exact copies and kept once.
    """
    pages = responses.dropDuplicates(["response_id"])
    parsed = pages.withColumn("_doc", F.from_json("body", PAGE_SCHEMA, {"mode": "PERMISSIVE"}))
    starts_object = F.ltrim("body").startswith("{")
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(F.trim(F.coalesce("body", F.lit(""))) == "", F.lit("empty body"))
        .when(~starts_object | F.col("_doc").isNull(), F.lit("body is not a JSON object"))
        .when(F.col("_doc.error").isNotNull(), F.lit("error object"))
        .when(F.col("_doc.features").isNull(), F.lit("no features array or cut-off body"))
    )
    return parsed.withColumn("reject_reason", reason)


def rejected_pages(responses: DataFrame) -> DataFrame:
    """Quarantine: pages that add nothing, with the reason."""
    return classify_pages(responses).filter(F.col("reject_reason").isNotNull()).select(
        "response_id", "request_url", "requested_at", "http_status", "reject_reason")


def page_features(responses: DataFrame) -> DataFrame:
    """One row per feature of every accepted page, with the page's time and id."""
    pages = classify_pages(responses).filter(F.col("reject_reason").isNull())
    feats = pages.select("response_id", "requested_at", F.explode("_doc.features").alias("f"))
    has_point = F.col("f.geometry.x").isNotNull() & F.col("f.geometry.y").isNotNull()
    return feats.select(
        F.col("f.attributes.OBJECTID").alias("OBJECTID"),
        F.col("f.attributes.OCCUPANT_NAME").alias("OCCUPANT_NAME"),
        F.col("f.attributes.LOCALITY").alias("LOCALITY"),
        F.col("f.attributes.SCHOOL_TYPE").alias("SCHOOL_TYPE"),
        F.col("f.attributes.ENROLMENT").alias("ENROLMENT"),
        F.timestamp_millis(F.col("f.attributes.EDIT_DATE")).alias("EDIT_DATE"),
        F.when(has_point, F.col("f.geometry.x")).alias("longitude"),
        F.when(has_point, F.col("f.geometry.y")).alias("latitude"),
        F.col("requested_at").alias("last_seen"),
        "response_id",
    ).filter(F.col("OBJECTID").isNotNull())


def merge_schools(records: DataFrame) -> DataFrame:
    """Latest record per OBJECTID: latest page, then larger EDIT_DATE, then larger response_id.

    ``records`` has the registry columns plus ``response_id``; an existing
    registry merges with new page features by unioning the two first.
    """
    order = F.struct("last_seen", "EDIT_DATE", "response_id")
    payload = F.struct(*[c for c in SCHOOL_COLUMNS if c != "OBJECTID"], "response_id")
    best = records.groupBy("OBJECTID").agg(F.max_by(payload, order).alias("_r"))
    return best.select("OBJECTID", "_r.*")


def school_registry(responses: DataFrame) -> DataFrame:
    return merge_schools(page_features(responses)).select(*SCHOOL_COLUMNS)


def upsert_registry(current: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge a batch of pages into an existing registry (with ``response_id``)."""
    return merge_schools(current.unionByName(page_features(responses)))


def schools_for(spark: SparkSession, base: str) -> DataFrame:
    return reuse(spark, base, "schools", lambda: materialize(
        school_registry(read_table(spark, base, "school_responses"))))


def school_registry_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Parse the school pages, set bad ones aside, keep the latest record per OBJECTID and store the registry."""
    written(rejected_pages(read_table(spark, base, "school_responses")), "rejected-school-pages")
    return written(schools_for(spark, base), "school-registry")


def in_box(df: DataFrame, box=STUDY_BOX, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows whose point lies in the box, all four edges inclusive; null or NaN fails."""
    x0, x1, y0, y1 = box
    return df.filter(
        F.col(lon).between(F.lit(x0), F.lit(x1)) & F.col(lat).between(F.lit(y0), F.lit(y1))
        & ~F.isnan(lon) & ~F.isnan(lat)
    )


def bbox_filter(spark: SparkSession, base: str) -> DataFrame:
    """Schools inside the study box."""
    return in_box(schools_for(spark, base))


# ---------------------------------------------------------------- healthcare
def healthcare_points(features: DataFrame) -> DataFrame:
    """Healthcare rows with longitude and latitude in degrees (null without a point)."""
    pt = F.from_json("coordinates", "array<double>")
    staged = features.withColumn("_p", F.when(
        (F.col("geometry_type") == "Point") & (F.size(pt) >= 2), pt))
    x, y = F.col("_p")[0], F.col("_p")[1]
    mlon, mlat = crs.mercator_inverse(x, y)
    return staged.withColumns({
        "longitude": F.when(F.col("crs") == "EPSG:4326", x).when(F.col("crs") == "EPSG:3857", mlon),
        "latitude": F.when(F.col("crs") == "EPSG:4326", y).when(F.col("crs") == "EPSG:3857", mlat),
    }).drop("_p")


def healthcare_table(features: DataFrame) -> DataFrame:
    return healthcare_points(features).select(
        F.lit("healthcare").alias("facility_kind"),
        F.col("feature_seq").cast("string").alias("source_key"),
        F.col("healthcare").alias("facility_type"),
        "name", "longitude", "latitude",
    )


def schools_table(schools: DataFrame) -> DataFrame:
    return schools.select(
        F.lit("school").alias("facility_kind"),
        F.col("OBJECTID").cast("string").alias("source_key"),
        F.col("SCHOOL_TYPE").alias("facility_type"),
        F.col("OCCUPANT_NAME").alias("name"),
        "longitude", "latitude",
    )


def healthcare_for(spark: SparkSession, base: str) -> DataFrame:
    return reuse(spark, base, "healthcare", lambda: materialize(
        healthcare_table(read_table(spark, base, "healthcare_features"))))


def facility_tables(spark: SparkSession, base: str) -> DataFrame:
    """Healthcare and school facilities: kind, key, type, name, degrees."""
    paths = write_facility_tables(spark, base, scratch_path(spark, "facilities"))
    return spark.read.parquet(paths["healthcare"]).unionByName(spark.read.parquet(paths["schools"]))


def write_facility_tables(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the healthcare and schools tables as Parquet after checking their columns."""
    tables = {"healthcare": healthcare_for(spark, base), "schools": schools_table(schools_for(spark, base))}
    paths = {}
    for name, df in tables.items():
        missing = {"facility_type", "name"} - set(df.columns)
        if missing:
            raise ValueError(f"{name} table lacks {sorted(missing)}")
        paths[name] = f"{out.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def healthcare_targets(spark: SparkSession, base: str) -> DataFrame:
    """Healthcare rows with coordinates: the targets of the stop features."""
    return healthcare_for(spark, base).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & ~F.isnan("longitude") & ~F.isnan("latitude"))


def school_targets(spark: SparkSession, base: str) -> DataFrame:
    """Schools kept by the study box, as facility rows."""
    return schools_table(in_box(schools_for(spark, base)))


def facility_value_counts(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The most frequent healthcare types and school localities, with counts."""
    from pyspark.sql import Window

    hc = healthcare_for(spark, base).select(F.lit("healthcare").alias("field"), F.col("facility_type").alias("value"))
    sc = schools_for(spark, base).select(F.lit("LOCALITY").alias("field"), F.col("LOCALITY").alias("value"))
    out = None
    for part in (hc, sc):
        counts = part.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(
            F.count(F.lit(1)).alias("count"))
        # A distributed top-k; only its `top` rows are numbered.
        best = counts.orderBy(F.desc("count"), F.asc("value")).limit(top)
        w = Window.partitionBy("field").orderBy(F.desc("count"), F.asc("value"))
        ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
        out = ranked if out is None else out.unionByName(ranked)
    return out.select("field", "value", "count", "rank")


# Cross-check SQL (DuckDB) for the school registry, over the raw school_responses table.
SCHOOL_REGISTRY_SQL = """
WITH pages AS (
  SELECT DISTINCT response_id, requested_at, http_status, body FROM school_responses
), ok AS (
  SELECT response_id, requested_at, body FROM pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.features')) = 'ARRAY' AND json_extract(body, '$.error') IS NULL
), feats AS (
  SELECT response_id, requested_at,
         unnest(from_json(json_extract(body, '$.features'), '["JSON"]')) AS f
  FROM ok
), rows AS (
  SELECT TRY_CAST(json_extract(f, '$.attributes.OBJECTID') AS BIGINT) AS OBJECTID,
         json_extract_string(f, '$.attributes.OCCUPANT_NAME') AS OCCUPANT_NAME,
         json_extract_string(f, '$.attributes.LOCALITY') AS LOCALITY,
         json_extract_string(f, '$.attributes.SCHOOL_TYPE') AS SCHOOL_TYPE,
         TRY_CAST(json_extract(f, '$.attributes.ENROLMENT') AS BIGINT) AS ENROLMENT,
         TRY_CAST(json_extract(f, '$.attributes.EDIT_DATE') AS BIGINT) AS edit_ms,
         TRY_CAST(json_extract(f, '$.geometry.x') AS DOUBLE) AS gx,
         TRY_CAST(json_extract(f, '$.geometry.y') AS DOUBLE) AS gy,
         requested_at, response_id
  FROM feats
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OBJECTID
                               ORDER BY requested_at DESC, edit_ms DESC NULLS LAST, response_id DESC) AS rn
  FROM rows WHERE OBJECTID IS NOT NULL
)
SELECT OBJECTID, OCCUPANT_NAME, LOCALITY, SCHOOL_TYPE, ENROLMENT, epoch_ms(edit_ms) AS EDIT_DATE,
       CASE WHEN gx IS NOT NULL AND gy IS NOT NULL THEN gx END AS longitude,
       CASE WHEN gx IS NOT NULL AND gy IS NOT NULL THEN gy END AS latitude,
       requested_at AS last_seen
FROM ranked WHERE rn = 1
"""

# Cross-check SQL (DuckDB) for the study-box filter of the school registry.
BBOX_FILTER_SQL = f"""
SELECT * FROM ({SCHOOL_REGISTRY_SQL})
WHERE longitude BETWEEN {STUDY_BOX[0]!r} AND {STUDY_BOX[1]!r} AND latitude BETWEEN {STUDY_BOX[2]!r} AND {STUDY_BOX[3]!r}
"""


# Cross-check SQL (DuckDB) for the facility tables: healthcare rows (Web Mercator
# points converted to degrees) and the school registry.
FACILITY_TABLES_SQL = f"""
WITH hc AS (
  SELECT feature_seq, healthcare, name, crs,
         CASE WHEN geometry_type = 'Point' AND json_array_length(coordinates) >= 2
              THEN TRY_CAST(json_extract(coordinates, '$[0]') AS DOUBLE) END AS px,
         CASE WHEN geometry_type = 'Point' AND json_array_length(coordinates) >= 2
              THEN TRY_CAST(json_extract(coordinates, '$[1]') AS DOUBLE) END AS py
  FROM healthcare_features
)
SELECT 'healthcare' AS facility_kind, CAST(feature_seq AS VARCHAR) AS source_key, healthcare AS facility_type, name,
       CASE WHEN crs = 'EPSG:4326' THEN px
            WHEN crs = 'EPSG:3857' THEN px / {crs.EARTH_RADIUS_M!r} / {crs._DEG!r} END AS longitude,
       CASE WHEN crs = 'EPSG:4326' THEN py
            WHEN crs = 'EPSG:3857'
            THEN atan((exp(py / {crs.EARTH_RADIUS_M!r}) - exp(-py / {crs.EARTH_RADIUS_M!r})) / 2) / {crs._DEG!r}
       END AS latitude
FROM hc
UNION ALL
SELECT 'school', CAST(OBJECTID AS VARCHAR), SCHOOL_TYPE, OCCUPANT_NAME, longitude, latitude
FROM ({SCHOOL_REGISTRY_SQL})
"""


# Cross-check SQL (DuckDB) for the most frequent healthcare types and school localities.
FACILITY_VALUE_COUNTS_SQL = f"""
WITH vals AS (
  SELECT 'healthcare' AS field, healthcare AS value FROM healthcare_features
  UNION ALL
  SELECT 'LOCALITY', LOCALITY FROM ({SCHOOL_REGISTRY_SQL})
), counts AS (
  SELECT field, value, count(*) AS count FROM vals WHERE value IS NOT NULL GROUP BY field, value
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, value ASC) AS INTEGER) AS rank
  FROM counts
)
SELECT field, value, count, rank FROM ranked WHERE rank <= 10
"""
