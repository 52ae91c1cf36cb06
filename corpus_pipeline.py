"""Corpus pipeline: from raw documents to the mix that a language model is trained on.

Each stage takes the documents that the one before it has kept; its result is written as Parquet in the
cluster's shared folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import similar_documents
from tidemark.llm.line_rules import apply_quality_rules
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.positional_index import benchmark_hits
from tidemark.llm.secret_scan import redact_secrets
from tidemark.llm.staging import content_key, staged


def measured(docs: DataFrame) -> DataFrame:
    """Bring the length of changed texts up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents of a source share, and documents that fail the quality rules."""
    return measured(apply_quality_rules(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Different documents with one id, or without an id, are judged each by itself; a document without an id
    is kept only if none of its near copies has one.  Rows that are equal in all columns are one document.
    """
    keyed = docs.withColumn("_key", content_key(*docs.columns))
    ranked = keyed.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_key").alias("_rank"), "text")
    firsts = (similar_documents(ranked, id="_rank").filter("_rank._key = component_id._key")
              .select("_rank._key").distinct())
    return keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark, whatever their ids."""
    keyed = docs.withColumn("_key", content_key(*docs.columns))
    found = benchmark_hits(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id="_key")
    return keyed.join(found.filter(F.size("hits") > 0).select("_key"), "_key", "left_anti").select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return measured(redact_secrets(docs))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; repeated ones carry the number of the copy."""
    return mixed_documents(docs)


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("benchmark decontamination", decontamination),
          ("secrets", secrets), ("source mixing", mixing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
