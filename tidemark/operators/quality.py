"""Data-quality audits of synced tables: references, reconciliation, schemas, types, PII."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import email_like, phone_like
from tidemark.sinks.warehouse import schema_changes


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_references(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """For each ``(name, referring, column, referred, key)``: checked, orphans, distinct orphans.

    Referring values are counted per value first, so a value repeated on many
    rows crosses the shuffle once; one outer join with the referred keys then
    marks each value as found or not, and a single aggregate gives all three
    counts.
    """
    parts = []
    zero = F.lit(0).cast("bigint")
    for name, referring, column, referred, key in checks:
        values = (referring.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
        keys = referred.select(F.col(key).alias("_value")).distinct().withColumn(
            "_found", F.lit(True))
        marked = values.join(keys, "_value", "left")
        missing = F.col("_found").isNull()
        parts.append(marked.agg(
            F.coalesce(F.sum("_n"), zero).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(missing, F.col("_n"))), zero).cast("bigint").alias("orphans"),
            F.count(F.when(missing, F.lit(1))).cast("bigint").alias("distinct_orphans"),
        ).select(F.lit(name).alias("reference"), "checked", "orphans", "distinct_orphans"))
    return _union(parts)


def reconcile(name: str, source: DataFrame, target: DataFrame) -> DataFrame:
    """Whole-row multiset comparison of a source table with its target.

    ``missing`` counts source rows without an equal target row and
    ``surplus`` target rows beyond the source's count of the same row (nulls
    equal to nulls).  Both sides are counted per distinct row before the
    comparison, so repeated rows cost one shuffled row each.
    """
    columns = source.columns
    src = source.groupBy(*columns).agg(F.count(F.lit(1)).alias("_s"))
    tgt = target.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_t"))
    condition = reduce(lambda a, b: a & b,
                       [src[c].eqNullSafe(tgt[c]) for c in columns])
    both = src.join(tgt, condition, "full_outer").select(
        F.coalesce("_s", F.lit(0)).alias("_s"), F.coalesce("_t", F.lit(0)).alias("_t"))
    totals = both.agg(F.sum("_s").alias("source_rows"), F.sum("_t").alias("target_rows"),
                      F.sum(F.greatest(F.col("_s") - F.col("_t"), F.lit(0))).alias("missing"),
                      F.sum(F.greatest(F.col("_t") - F.col("_s"), F.lit(0))).alias("surplus"))
    zero = F.lit(0).cast("bigint")
    return totals.select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("source_rows", "target_rows", "missing", "surplus")]
    ).withColumn("matches", (F.col("missing") == 0) & (F.col("surplus") == 0))


def schema_drift(spark: SparkSession, target: T.StructType, batch: T.StructType) -> DataFrame:
    """Per column of either schema: both types, the change, and whether an append is allowed."""
    rows = schema_changes(target, batch)
    append_ok = all(change == "same" for *_, change in rows) and \
        [f.name for f in target.fields] == [f.name for f in batch.fields]
    return spark.createDataFrame(
        [(name, t, b, change, append_ok) for name, t, b, change in rows],
        "column_name string, target_type string, batch_type string, change string, "
        "append_ok boolean")


def _typed_text(column: str, data_type: T.DataType):
    """A lossless text form of a value, tagged with its type."""
    value = F.col(f"`{column}`")
    if isinstance(data_type, T.BinaryType):
        value = F.hex(value)
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        value = F.to_json(value)
    return F.concat(F.lit(data_type.simpleString() + ":"), value.cast("string"))


def _numbered_hashes(df: DataFrame, key: str, columns: list[str], side: str) -> DataFrame:
    """One 64-bit hash per value; rows with an equal key are told apart by a number.

    They are numbered in the order of their hashes, so identical copies meet their counterparts.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    hashes = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(_typed_text(c, types[c]))).alias(f"{side}{i}")
              if c in types else F.lit(None).cast("bigint").alias(f"{side}{i}") for i, c in enumerate(columns)]
    order = [f"{side}{i}" for i in range(len(columns))]
    return (df.select(F.col(f"`{key}`").alias("_key"), *hashes)
            .withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy(*order)))
            .withColumn(f"{side}_there", F.lit(True)))


def type_fidelity(name: str, source: DataFrame, landed: DataFrame, key: str = "id") -> DataFrame:
    """Per column: source and landed types, rows whose value changed, and bigints above 2^53.

    Rows are matched on ``key``, so a value that moved to another row counts as changed.  Only hashes of
    the values (tagged with their types) are shuffled.  A row that one side lacks counts in every column.
    """
    landed_types = {f.name: f.dataType for f in landed.schema.fields}
    columns = source.columns
    both = _numbered_hashes(source, key, columns, "s").join(
        _numbered_hashes(landed, key, columns, "l"), ["_key", "_copy"], "full")
    lacking = F.col("s_there").isNull() | F.col("l_there").isNull()
    changed = both.agg(*[F.count_if(lacking | ~F.col(f"s{i}").eqNullSafe(F.col(f"l{i}"))).alias(f"c{i}")
                         for i in range(len(columns))])
    counted = changed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("changed")) for i, c in enumerate(columns)]))
        .alias("c")).select("c.*")
    limit = 1 << 53
    big = source.agg(*[
        F.sum((F.abs(F.col(f"`{f.name}`").cast("decimal(20,0)")) > limit).cast("long"))
        .alias(f.name) for f in source.schema.fields if isinstance(f.dataType, T.LongType)])
    big_rows = big.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias("above_2_53"))
        for c in big.columns])).alias("b")).select("b.*") if big.columns else None
    spark = source.sparkSession
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(),
          landed_types[f.name].simpleString() if f.name in landed_types else None, i)
         for i, f in enumerate(source.schema.fields)],
        "column_name string, source_type string, landed_type string, _pos int")
    result = types.join(counted, "column_name", "left")
    if big_rows is not None:
        result = result.join(big_rows, "column_name", "left")
    else:
        result = result.withColumn("above_2_53", F.lit(None).cast("bigint"))
    return result.select(F.lit(name).alias("table_name"), "column_name", "source_type",
                         "landed_type", F.coalesce(F.col("changed"), F.lit(0)).cast("bigint")
                         .alias("changed"), "above_2_53")


def pii_scan(name: str, df: DataFrame) -> DataFrame:
    """Per string column: non-null values, e-mail-like and phone-like values (one scan)."""
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_columns:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, non_null bigint, emails bigint, "
                "phones bigint")
    aggs = []
    for c in text_columns:
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"n_{c}"),
                 F.sum(F.coalesce(email_like(col), F.lit(False)).cast("long")).alias(f"e_{c}"),
                 F.sum(F.coalesce(phone_like(col), F.lit(False)).cast("long")).alias(f"p_{c}")]
    counts = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"`n_{c}`").cast("bigint").alias("non_null"),
                              F.coalesce(F.col(f"`e_{c}`"), zero).cast("bigint").alias("emails"),
                              F.coalesce(F.col(f"`p_{c}`"), zero).cast("bigint").alias("phones"))
                     for c in text_columns])
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(name).alias("table_name"), "r.*")


def table_fingerprint(name: str, df: DataFrame) -> DataFrame:
    """Row count and an order-independent content fingerprint of a table.

    Each row is hashed (null positions included) and the hashes are summed
    exactly as decimals, so the fingerprint is the same for any order or
    partitioning, adds up across partitions without a shuffle of rows, and
    two copies of a table (source and landed or loaded target) can be
    compared without joining them.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(0x5EED), *parts).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("_a"), F.sum(h2).alias("_b")) \
        .select(F.lit(name).alias("table_name"), "rows",
                F.concat_ws(":", F.coalesce(F.col("_a"), F.lit(0)).cast("string"),
                            F.coalesce(F.col("_b"), F.lit(0)).cast("string")).alias("fingerprint"))
