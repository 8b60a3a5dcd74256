"""Feature-service ingest: page through ArcGIS-style ``/query`` endpoints.

Two parts:

* ``FeatureServiceSource`` - a PySpark Python data source (``spark.read.format
  ("feature_service")``) with one input partition per layer URL; each task
  pages through its layer with ``resultOffset`` until the service stops
  reporting ``exceededTransferLimit``, and emits one row per page (url,
  offset, status, body). The HTTP call is a pluggable function, so saved
  pages can be replayed.
* ``ingest_pages`` - the Spark job over stored raw pages: replays are
  removed, pages are grouped by service layer and ordered by offset, and
  every layer gets its page, acceptance and feature counts and whether its
  paging reached the last page.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stopwise.session import scratch_path
from stopwise.sources.tables import read_table

PAGE_SCHEMA = "request_url string, page_offset bigint, http_status int, body string"


def http_fetch(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """GET ``url``; returns (status, body). Errors become their status with an empty body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, ""
    except OSError:
        return 0, ""


def page_url(base: str, offset: int, page_size: int, where: str = "1=1", out_sr: int = 4326) -> str:
    query = urllib.parse.urlencode({"where": where, "outFields": "*", "f": "json", "outSR": out_sr,
                                    "resultOffset": offset, "resultRecordCount": page_size})
    return f"{base.rstrip('/')}/query?{query}"


def iterate_pages(base: str, fetch: Callable[[str], tuple[int, str]], page_size: int = 1000) -> Iterator[tuple[str, int, int, str]]:
    """Pages of one layer until the service says the transfer is complete.

    A page that promises more but holds no features would be asked for for ever; it is an error.
    """
    offset = 0
    while True:
        url = page_url(base, offset, page_size)
        status, body = fetch(url)
        yield url, offset, status, body
        try:
            doc = json.loads(body) if status == 200 else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not doc.get("exceededTransferLimit"):
            return
        if not doc.get("features"):
            raise ValueError(f"{url}: more pages are promised, but this one is empty")
        offset += len(doc["features"])


class _LayerPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _Reader(DataSourceReader):
    def __init__(self, options: dict, fetch: Callable[[str], tuple[int, str]]):
        self.urls = json.loads(options.get("urls", "[]"))
        self.page_size = int(options.get("page_size", "1000"))
        self.fetch = fetch

    def partitions(self):
        return [_LayerPartition(u) for u in self.urls]

    def read(self, partition: _LayerPartition):
        for url, offset, status, body in iterate_pages(partition.url, self.fetch, self.page_size):
            yield url, offset, status, body


class FeatureServiceSource(DataSource):
    """``spark.read.format("feature_service").option("urls", json_list).load()``."""

    fetch: Callable[[str], tuple[int, str]] = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "feature_service"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options, type(self).fetch)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeatureServiceSource)


# --------------------------------------------------------------- stored pages
def ingest_pages(pages: DataFrame) -> DataFrame:
    """Per service layer: pages, accepted pages, features and paging completeness.

    ``pages`` has ``response_id``, ``request_url``, ``http_status`` and
    ``body``; replays (same ``response_id``) count once.
    """
    one = pages.dropDuplicates(["response_id"])
    layer = F.regexp_extract("request_url", r"^([^?]*?)/query", 1)
    offset = F.coalesce(F.regexp_extract("request_url", r"resultOffset=(\d+)", 1).try_cast("long"), F.lit(0))
    more = "exceededTransferLimit: boolean"
    doc = F.from_json("body", f"struct<features: array<string>, {more}, properties: struct<{more}>, error: string>")
    parsed = one.select(
        F.when(layer == "", F.col("request_url")).otherwise(layer).alias("layer_url"),
        offset.alias("page_offset"), "http_status", doc.alias("_d"))
    ok = (F.col("http_status") == 200) & F.col("_d.features").isNotNull() & F.col("_d.error").isNull()
    return parsed.groupBy("layer_url").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(ok).alias("accepted_pages"),
        F.sum(F.when(ok, F.size("_d.features")).otherwise(F.lit(0))).cast("long").alias("features"),
        F.max(F.when(ok, F.col("page_offset"))).alias("last_offset"),
        F.bool_or(ok & ~F.coalesce("_d.exceededTransferLimit", "_d.properties.exceededTransferLimit", F.lit(False))).alias("reached_last_page"),
    )


def saved_pages(spark: SparkSession, base: str) -> DataFrame:
    """The saved pages of all services in ``base``: those of the schools and those of the map layers."""
    schools = read_table(spark, base, "school_responses").select(
        F.concat(F.lit("school-"), F.col("response_id").cast("string")).alias("response_id"), "request_url", "requested_at", "http_status", "body")
    url = F.concat("layer_url", F.lit("/query?resultOffset="), F.col("result_offset").cast("string"))
    layers = read_table(spark, base, "feature_service_pages").select(
        F.concat(F.lit("layer-"), F.col("page_id").cast("string")).alias("response_id"), url.alias("request_url"), "requested_at", "http_status", "body")
    return schools.unionByName(layers)


def write_raw_pages(pages: DataFrame, out: str) -> str:
    """Store raw pages as a Parquet table with a folder for each service layer."""
    layer = F.regexp_extract("request_url", r"^([^?]*?)/query", 1)
    pages.dropDuplicates(["response_id"]).withColumn("layer_url", layer).write.partitionBy("layer_url").parquet(out)
    return out


def feature_service_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stores the pages of every service layer as a raw table and reports on what was stored."""
    stored = write_raw_pages(saved_pages(spark, base), scratch_path(spark, "raw-layers"))
    return ingest_pages(spark.read.parquet(stored).drop("layer_url"))
