"""Corpus jobs over a folder of ``<table>.parquet`` files, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunk_dedup import repeated_passages
from .jaccard_join import similar_documents
from .line_rules import quality_rules
from .mixing import mix_sources
from .page_text import extract_text
from .personal_data import find_personal_data
from .positional_index import benchmark_hits
from .quality_model import score_quality
from .secret_scan import find_secrets
from .spans import counted, listed, of_kinds
from .token_alignment import align_tokenizers
from .token_files import read_token_files, write_token_files
from .warc_zip import archive_pages, read_packages
from .whitening import whiten


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(read(spark, root, "documents")).drop("key")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of a Jaccard similarity of at least 0.9 over three-word shingles."""
    return similar_documents(read(spark, root, "documents"), size=3, similarity=0.9)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items."""
    found = benchmark_hits(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near").cast("bigint").alias("n_near_items"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus, sources weighted 5, 2, 1."""
    return mix_sources(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of each kind and where."""
    base = ("assign", "access", "hex")
    return find_secrets(read(spark, root, "documents")).select(
        "doc_id", *(counted(F.col("_found"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kinds(F.col("_found"), base)), 256).alias("base_sha256"), listed(F.col("_found")).alias("spans"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents have in common, with the document that keeps each."""
    return repeated_passages(read(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(read(spark, root, "documents"), read(spark, root, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from freshly written archives."""
    payload = F.col("type") == "response"
    return read_packages(archive_pages(read(spark, root, "pages"))).select(
        F.col("id").cast("bigint").alias("page_id"),
        F.when(payload, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(payload, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much of each kind and where."""
    base = ("email", "ip", "card", "phone")
    return find_personal_data(read(spark, root, "documents")).select(
        "doc_id", *(counted(F.col("_found"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kinds(F.col("_found"), base)), 256).alias("base_sha256"), listed(F.col("_found")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(
        read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"),
        groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))).withColumnRenamed("groups", "groups_sha256")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, as read back from freshly written files: where they start, how many, and a checksum."""
    files = write_token_files(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))
    return read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four main components of all embeddings."""
    return whiten(read(spark, root, "embeddings"))
