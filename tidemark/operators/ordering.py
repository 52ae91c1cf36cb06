"""Order-dependent building blocks that stay parallel.

A running maximum over a global order (e.g. "greatest cursor among all rows
inserted before this one") would need one task if written as an unpartitioned
window.  Instead the key range is cut into buckets at approximate quantiles:
each bucket computes its running maximum in its own task, and the maxima of
all earlier buckets come from a one-row-per-bucket summary.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def one_row_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse whole-row copies that share ``key``."""
    return df.dropDuplicates([key])


def range_buckets(df: DataFrame, key: str, buckets: int, out: str = "_bucket",
                  sample: DataFrame | None = None) -> DataFrame:
    """Add a bucket number that rises with ``key`` (approximate equal-size ranges).

    The cut points are approximate quantiles of ``key``, taken from
    ``sample`` when given (e.g. the raw column before a de-duplication, which
    has the same distribution and needs no shuffle to read).
    """
    buckets = max(1, buckets)
    probs = [i / buckets for i in range(1, buckets)]
    source = sample if sample is not None else df
    cuts = sorted(set(source.approxQuantile(key, probs, 0.25 / buckets))) if probs else []
    splits = [-float("inf")] + [float(c) for c in cuts] + [float("inf")]
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    if len(splits) < 3:
        return keyed.withColumn(out, F.lit(0.0)).drop("_bucket_key")
    bucketizer = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol=out,
                            handleInvalid="keep")
    return bucketizer.transform(keyed).drop("_bucket_key")


def prior_max(df: DataFrame, order_key: str, value: str, out: str = "prior_max",
              buckets: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """For each row, the greatest ``value`` among rows with a smaller ``order_key``.

    ``order_key`` must be unique (one row per key).  Null values are ignored.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    bucketed = range_buckets(df, order_key, buckets, sample=sample)
    within = Window.partitionBy("_bucket").orderBy(order_key).rowsBetween(
        Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local_prior", F.max(value).over(within))
    summary = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carried", F.max("_bucket_max").over(earlier)).select(
        "_bucket", "_carried")
    return (local.join(carried, "_bucket", "left")
            .withColumn(out, F.greatest(F.col("_local_prior"), F.col("_carried")))
            .drop("_bucket", "_local_prior", "_carried"))


def latest_by(ordering: list[str], value: Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``ordering`` tuple (nulls skipped)."""
    return F.max_by(value, F.struct(*[F.col(c) for c in ordering]))


def next_and_position(df: DataFrame, group: str, time: str, tiebreak: str,
                      chunk: str = "1 day") -> DataFrame:
    """Add ``_next`` (the next row's ``time`` in its group) and ``_position`` (1-based).

    Rows are ordered by ``time`` then ``tiebreak`` within ``group``.  Windows
    run per (group, time chunk), so one group holding a large share of the
    rows is still spread over many tasks; the last row of a chunk takes its
    successor, and every row its offset, from a per-(group, chunk) summary.
    ``time`` must not be null.
    """
    chunked = df.withColumn("_chunk", F.window(F.col(time), chunk).start)
    within = Window.partitionBy(group, "_chunk").orderBy(time, tiebreak)
    local = (chunked.withColumn("_local_next", F.lead(time).over(within))
             .withColumn("_local_pos", F.row_number().over(within)))
    chunks = Window.partitionBy(group).orderBy("_chunk")
    summary = (chunked.groupBy(group, "_chunk")
               .agg(F.min(time).alias("_first"), F.count(F.lit(1)).alias("_n"))
               .withColumn("_following", F.lead("_first").over(chunks))
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(group, "_chunk", "_following", "_before"))
    return (local.join(summary, [group, "_chunk"])
            .withColumn("_next", F.coalesce("_local_next", "_following"))
            .withColumn("_position", (F.col("_local_pos") + F.col("_before")).cast("int"))
            .drop("_chunk", "_local_next", "_local_pos", "_following", "_before"))
