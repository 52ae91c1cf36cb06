"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: bigint) so that connected nodes share a label.

    Returns ``node`` and ``label`` (one of the component's nodes).  In each round every node joins
    the neighbour that comes first in a random order, and the joined nodes become the nodes of a
    smaller graph.  The order changes with the round, so that long chains halve as well: the number
    of rounds grows with the logarithm of the longest chain.  Each round is written to the
    cluster's shared folder.  Null ends and loops are ignored; repeated edges are harmless.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    ends = edges.select(F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b"))
    left = kept(ends.filter("a != b").distinct(), "edges-0")
    labels, turn = None, 0
    while not left.isEmpty():
        turn += 1
        both = left.select("a", "b").union(left.select(F.col("b"), F.col("a")))
        order, own = (F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id")) for c in "ba")
        step = kept(both.groupBy("a").agg(F.min(order).alias("best"))
                    .select(F.col("a").alias("node"), F.least("best", own)["id"].alias("label")), f"step-{turn}")
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = kept(labels.join(moved, "label", "left")
                          .select("node", F.coalesce("next", "label").alias("label")), f"labels-{turn}")
        first = step.select(F.col("node").alias("a"), F.col("label").alias("x"))
        second = step.select(F.col("node").alias("b"), F.col("label").alias("y"))
        left = kept(left.join(first, "a").join(second, "b").filter("x != y")
                    .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                    f"edges-{turn}")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
