"""Mixing of sources to target weights by systematic sampling.

Each document is expected to be taken target / size of its source times.  These expected copies are
summed up along the documents of a source, one random offset is added, and a document is emitted
once for each whole number that the sum crosses within it.  Documents are lined up by size, so
that short and long ones are taken alike and the words taken come near the target.

The sum runs over parts of a source (documents of about one size), each with the number of
documents before it, so that a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import content_key, staged

#: Expected copies are counted in whole units, so that sums are exact.
UNIT = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take of each source (``source``, ``source_size``, ``n``): shares by weight, none above its limit.

    What a source can't give is shared by the others by weight.  The weights repeat along the sources in
    the order of their code points, null last.  There is one row for each source.
    """
    every, by_limit = Window.partitionBy(), Window.orderBy("limit_ratio", "number")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = (sizes.withColumn("number", number).withColumn("weight", weight)
               .withColumn("limit", most * F.col("source_size"))
               .withColumn("limit_ratio", F.col("limit") / F.col("weight"))
               .withColumn("goal", share * F.sum("source_size").over(every)))
    # The total if every source got as much for its weight as this one at its limit.
    total = (F.sum("limit").over(by_limit)
             + F.col("limit_ratio") * (F.sum("weight").over(every) - F.sum("weight").over(by_limit)))
    sources = sources.withColumn("full", total <= F.col("goal"))
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(every)
    left = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return sources.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", (F.col("goal") - spent) * F.col("weight") / left))).select(
        "source", "source_size", "n", "target")


def mix_sources(documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0, part_rows: int = 1_000_000) -> DataFrame:
    """How often to take each document, one row for each input row.

    The mix has ``share`` times the words of all documents; no source and no document is taken more
    than ``most`` (up to 2) times.  Returns ``id``, ``key`` (hash of the row's content), ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (words).  Equal input and ``seed`` give an equal mix.
    Null texts have size 0; a null source is a source; equal rows share the copies between them.
    """
    rows = staged(documents.select(
        F.col(id).alias("id"), F.col(source).alias("source"), content_key(id, source, text).alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rate = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) * UNIT), F.lit(0))
    sources = source_targets(sizes, weights, share, most).select(
        content_key("source").alias("place"), "source_size", "target", rate.alias("rate"),
        (1 + F.floor(F.col("n") / part_rows)).alias("parts"))
    placed = (rows.withColumn("place", content_key("source")).join(sources, "place")
              .withColumn("part", F.struct(F.floor(4 * F.log2(F.col("size") + 1)).alias("magnitude"),
                                           F.pmod(F.xxhash64("key", F.lit(seed)), "parts").alias("slice"))))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that the rows are then dealt by part and not by source alone.
    parts = staged(placed.groupBy("place", "part").agg(F.count("*").alias("rows")).select(
        "place", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")), "parts")
    order = Window.partitionBy("place", "part").orderBy("size", F.xxhash64("key", F.lit(seed)), "key")
    upto = (F.col("before") + F.row_number().over(order)) * F.col("rate") + F.pmod(
        F.xxhash64("place", F.lit(seed)), F.lit(UNIT))
    copies = F.floor(F.col("upto") / UNIT) - F.floor((F.col("upto") - F.col("rate")) / UNIT)
    return (placed.join(parts, ["place", "part"]).withColumn("upto", upto).withColumn("copies", copies)
            .select(F.col("id").alias(id), "key", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
                    **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the number of the ``copy`` from 1."""
    taken = (mix_sources(documents, id, source, text, **options).groupBy("key")
             .agg(F.sum("copies").alias("_copies")).filter("_copies > 0").withColumnRenamed("key", "_key"))
    names = [c for c in documents.columns if c != "copy"]
    return (documents.withColumn("_key", content_key(id, source, text)).dropDuplicates(["_key"]).join(taken, "_key")
            .select(*names, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy")))
