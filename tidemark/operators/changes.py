"""Change handling between snapshots and targets: diffs, merges and idempotent inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots, with the changed columns.

    One full outer join on the key; columns are compared null-safely (null
    equals null) and text exactly.
    """
    columns = [c for c in after.columns if c != key]
    shared = [c for c in columns if c in before.columns]
    a = before.select(F.col(key).alias("_k"), F.lit(True).alias("_in_a"),
                      *[F.col(c).alias(f"a_{c}") for c in shared])
    b = after.select(F.col(key).alias("_k"), F.lit(True).alias("_in_b"),
                     *[F.col(c).alias(f"b_{c}") for c in shared])
    joined = a.join(b, "_k", "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in sorted(shared)]))
    change = (F.when(F.col("_in_a").isNull(), F.lit("insert"))
              .when(F.col("_in_b").isNull(), F.lit("delete")).otherwise(F.lit("update")))
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    return (joined.select(F.col("_k").alias(key), change.alias("change"),
                          F.when(both, differing).otherwise(
                              F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("change") != "update") | (F.size("changed_columns") > 0)))


def merge_snapshot(target: DataFrame, source: DataFrame, key: str = "id",
                   delete_missing: bool = False) -> DataFrame:
    """The target after an upsert of ``source`` by ``key``.

    Source rows replace matching target rows and new keys are inserted; with
    ``delete_missing`` keys absent from the source are dropped.  Applying the
    same source twice gives the same result.
    """
    aligned = source.select(*target.columns)
    if delete_missing:
        return aligned
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(aligned)


def new_ids_only(delta: DataFrame, target: DataFrame | None, key: str = "id") -> DataFrame:
    """Rows of ``delta`` whose key the target lacks, one row per key."""
    rows = delta.dropDuplicates([key])
    if target is None:
        return rows
    return rows.join(target.select(key), key, "left_anti").select(*delta.columns)
