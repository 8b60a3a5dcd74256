"""Prepares a folder of documents for language-model training, stage by stage.

Junk goes first, then near copies, then documents that repeat benchmark questions. What is
left is mixed to the target weights and packed into rows of token ids. Each stage reads the
Parquet table that the one before it wrote, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.llm import leaks, mixing, packing, quality, similar
from stopwise.llm.storage import stored, without_keys


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return quality.kept_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    groups = similar.similar_groups(docs, size=5, percent=80)
    return without_keys(docs, groups.where("doc_id != component_id").select("doc_id"), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark question, also with other names or numbers."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_keys(docs, found.select("doc_id"), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings domains, languages and sources to their target weights; scarce ones repeat."""
    return mixing.mix_documents(docs).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into fixed-length rows of token ids."""
    return packing.pack_documents(docs, packing.read_ranks())


STAGES = [
    ("quality_rules", drop_junk),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("packed_tokens", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training rows from the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
