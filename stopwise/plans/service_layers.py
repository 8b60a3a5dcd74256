"""Current map layers from saved pages of feature services.

A layer is downloaded page by page; pages fail, are cut off, come twice or not at all. A download replaces a layer
only if it is complete: read from offset 0, each page leads to the next by its number of features, until one that
promises no more. Layers are written as GeoJSON folders, and a report says which download each holds. The
report is written last, and readers follow it, so they never see half a layer.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.session import materialize, scratch_path
from stopwise.sources.tables import read_table

DOWNLOAD = ["layer_url", "download_id"]
_BODY = "struct<features: array<string>, error: string, properties: struct<exceededTransferLimit: boolean>>"
_FEATURE = "struct<geometry: struct<type: string, coordinates: string>, properties: string, download_id: bigint>"
_LAYER_FILES = "value string, refresh string, layer_url string"
_REPORT = "layer_url string, download_id bigint, started timestamp, features bigint, failure string, refresh string"


def read_pages(pages: DataFrame) -> DataFrame:
    """Each page once, with its ``features`` (JSON texts), ``more`` and a ``reject_reason`` (null if accepted)."""
    doc = F.col("_doc")
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), F.concat(F.lit("http status "), F.coalesce(F.col("http_status").cast("string"), F.lit("missing"))))
        .when(F.trim(F.coalesce("body", F.lit(""))) == "", "empty body")
        .when(~F.ltrim("body").startswith("{"), "not a JSON object")
        .when(doc["features"].isNull() & doc["error"].isNotNull(), "error object")
        .when(doc["features"].isNull(), "no features array, or cut off")
    )
    return pages.dropDuplicates(["page_id"]).withColumn("_doc", F.from_json("body", _BODY)).select(
        "page_id", *DOWNLOAD, "result_offset", "requested_at", "http_status", reason.alias("reject_reason"),
        doc["features"].alias("features"), F.coalesce(doc["properties"]["exceededTransferLimit"], F.lit(False)).alias("more"))


def chained_pages(pages: DataFrame) -> DataFrame:
    """The pages that are read when a download is followed from offset 0: download, offset, ``page_id`` and ``more``.

    ``pages`` has one accepted page per download and offset, with ``next_offset``. Every round doubles the number of pages
    that a jump skips, so even long downloads take few rounds.
    """
    at = [*DOWNLOAD, "result_offset"]
    most = pages.groupBy(*DOWNLOAD).count().agg(F.max("count")).first()[0] or 1
    jumps = pages.where("more").select(*at, F.col("next_offset").alias("to"))
    reached = pages.where("result_offset = 0").select(*at)
    for _ in range(math.ceil(math.log2(most)) + 1):
        further = reached.join(jumps, at).select(*DOWNLOAD, F.col("to").alias("result_offset"))
        reached = materialize(reached.unionByName(further).distinct())
        onward = jumps.select(*DOWNLOAD, F.col("result_offset").alias("to"), F.col("to").alias("last"))
        jumps = materialize(jumps.join(onward, [*DOWNLOAD, "to"]).select(*at, F.col("last").alias("to")))
    return pages.join(reached, at, "left_semi").select(*at, "page_id", "more")


def newest_downloads(pages: DataFrame, chain: DataFrame) -> DataFrame:
    """Per layer the complete download that began last: ``layer_url``, ``download_id`` and ``started``; null without one."""
    began = pages.groupBy(*DOWNLOAD).agg(F.min("requested_at").alias("started"))
    ended = chain.where("NOT more").select(*DOWNLOAD, F.lit(True).alias("complete")).distinct()
    candidates = began.join(ended, DOWNLOAD, "left")
    order = F.when(F.col("complete"), F.struct("started", "download_id"))
    return candidates.groupBy("layer_url").agg(F.max(order).alias("_d")).select("layer_url", "_d.download_id", "_d.started")


def layer_features(pages: DataFrame, chain: DataFrame, downloads: DataFrame) -> DataFrame:
    """``layer_url``, ``download_id``, ``object_id`` and ``feature`` (JSON text); of repeated objects the last one read."""
    wanted = chain.join(downloads.select(*DOWNLOAD), DOWNLOAD, "left_semi").select("page_id")
    read = pages.join(wanted, "page_id", "left_semi").select(*DOWNLOAD, "result_offset", F.posexplode("features").alias("place", "feature"))
    key = F.from_json("feature", "struct<properties: struct<OBJECTID: bigint>>")["properties"]["OBJECTID"]
    return read.withColumn("object_id", key).where("object_id IS NOT NULL").groupBy(*DOWNLOAD, "object_id").agg(
        F.max_by("feature", F.struct("result_offset", "place")).alias("feature"))


def refresh_layers(pages: DataFrame, out: str) -> None:
    """Adds the newest complete download of every layer to the folder ``out``, with rejected pages and a report.

    The report has a row per layer: the features written, or why the layer stays as it was.
    """
    refresh = f"r{uuid.uuid4().hex[:12]}"
    pages = materialize(read_pages(pages))
    rejected = pages.where("reject_reason IS NOT NULL")
    rejected.drop("features", "more").write.parquet(f"{out}/quarantine/refresh={refresh}")
    latest = F.max(F.struct("requested_at", "page_id", "more", F.size("features").alias("n"))).alias("_p")
    accepted = pages.where("reject_reason IS NULL").groupBy(*DOWNLOAD, "result_offset").agg(latest).select(
        *DOWNLOAD, "result_offset", "_p.page_id", "_p.more", (F.col("result_offset") + F.col("_p.n")).alias("next_offset"))
    chain = materialize(chained_pages(materialize(accepted)))
    downloads = materialize(newest_downloads(pages, chain))
    features = materialize(layer_features(pages, chain, downloads))
    line = F.concat(F.lit('{"type":"Feature","download_id":'), F.col("download_id").cast("string"), F.lit(","), F.expr("substring(ltrim(feature), 2)"))
    features.select("layer_url", line.alias("value")).repartition("layer_url").write.partitionBy("layer_url").text(f"{out}/layers/refresh={refresh}")
    counts = features.groupBy("layer_url").agg(F.count(F.lit(1)).alias("n"))
    report = downloads.join(counts, "layer_url", "left").select(
        "layer_url", "download_id", "started", F.when(F.col("download_id").isNotNull(), F.coalesce("n", F.lit(0))).alias("features"),
        F.when(F.col("download_id").isNull(), F.lit("no complete download")).alias("failure"))
    report.write.parquet(f"{out}/report/refresh={refresh}")


def _rings(kind: Column, coordinates: Column) -> Column:
    """Every ring of every part in order."""
    part = "array<array<array<double>>>"
    return F.when(kind == "Polygon", F.from_json(coordinates, part)).when(
        kind == "MultiPolygon", F.flatten(F.from_json(coordinates, f"array<{part}>")))


def read_layers(spark: SparkSession, out: str) -> DataFrame:
    """The current features of all layers in ``out``: of each layer, the reported download that began last."""
    report = spark.read.schema(_REPORT).parquet(f"{out}/report").where("failure IS NULL")
    newest = F.max(F.struct("started", "download_id", "refresh")).alias("_d")
    current = report.groupBy("layer_url").agg(newest).select("layer_url", "_d.refresh")
    files = spark.read.schema(_LAYER_FILES).text(f"{out}/layers").join(current, ["layer_url", "refresh"], "left_semi")
    f = F.col("f")
    kind = f["geometry"]["type"]
    return files.select("layer_url", F.from_json("value", _FEATURE).alias("f")).select(
        "layer_url", F.from_json(f["properties"], "struct<OBJECTID: bigint>")["OBJECTID"].alias("object_id"), f["download_id"].alias("download_id"),
        kind.alias("geometry_type"), _rings(kind, f["geometry"]["coordinates"]).alias("rings"), f["properties"].alias("properties"))


def service_layer_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The current map layers of all services whose saved pages are in ``base``."""
    out = scratch_path(spark, "service-layers")
    refresh_layers(read_table(spark, base, "feature_service_pages"), out)
    return read_layers(spark, out)
