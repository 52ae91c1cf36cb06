"""Streaming jobs: append, de-duplicate and keep running aggregates of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import fs


def _read(spark: SparkSession, source_dir: str, schema: T.StructType,
          max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


#: State that holds every key ever seen outgrows memory.  It is kept on disk, each batch saves only what it changed,
#: and rows aren't counted, which would take another lookup for every write.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(spark: SparkSession, writer):
    """Start a query with ``STATE_CONF``; it keeps these settings, the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(spark: SparkSession, writer, available_now: bool = True, timeout_seconds: int | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = _start(spark, writer)
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query


def append_files(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Append every new landed file's rows to ``target_dir``; each file is taken once."""
    stream = _read(spark, source_dir, schema, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(spark, writer, available_now)


def dedup_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                 checkpoint_dir: str, key: str = "id", max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Stream a log into a target holding each key once, across restarts.

    Every key ever seen is kept in the state store, so a copy arriving much
    later (or after a restart) is still dropped.
    """
    stream = _read(spark, source_dir, schema, max_files_per_trigger).dropDuplicates([key])
    writer = (stream.writeStream.format("parquet").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(spark, writer, available_now)


def _write_epoch(output_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{output_dir}/epoch={epoch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
    return write


def read_partials(spark: SparkSession, output_dir: str) -> DataFrame:
    """The per-epoch outputs of a running aggregate, with their ``epoch`` column."""
    return spark.read.option("basePath", output_dir).parquet(output_dir)


def _partial_sums(spark, source_dir, schema, output_dir, checkpoint_dir, where, keys, values, aggs,
                  max_files_per_trigger, available_now):
    """De-duplicate by id, then write per-epoch partial sums.

    Every id ever seen is kept in the state store, so files may arrive in any
    order and copies at any distance: no row is late.  Each epoch's sums are written under the epoch id, so a replay
    after a failure replaces them; the result is the sum over epochs.
    """
    # Only what the sums need is shuffled by id.
    columns = {"id": F.col("id"), **keys, **values}
    stream = _read(spark, source_dir, schema, max_files_per_trigger).where(where)
    deduped = stream.select(*(value.alias(name) for name, value in columns.items())).dropDuplicates(["id"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(*aggs)
        partial.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id:012d}")

    writer = (deduped.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(spark, writer, available_now)


def activity_hourly(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                    checkpoint_dir: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Keep distinct-row counts per clock hour and action of a streaming activity log."""
    return _partial_sums(
        spark, source_dir, schema, output_dir, checkpoint_dir,
        F.col("created_at").isNotNull(),
        {"window_start": F.window("created_at", "1 hour").start, "action": F.col("action")}, {},
        [F.count(F.lit(1)).alias("events")], max_files_per_trigger, available_now)


def hourly_result(spark: SparkSession, output_dir: str) -> DataFrame:
    if not fs.exists(spark, output_dir):
        raise FileNotFoundError(output_dir)
    return (read_partials(spark, output_dir).groupBy("window_start", "action")
            .agg(F.sum("events").cast("bigint").alias("events")))


def payment_totals(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                   checkpoint_dir: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Keep succeeded-payment counts and exact sums per day and currency."""
    currency = F.upper(F.regexp_replace(F.col("currency"), r"^\s+|\s+$", ""))
    return _partial_sums(
        spark, source_dir, schema, output_dir, checkpoint_dir,
        (F.col("event") == "succeeded") & F.col("created_at").isNotNull(),
        {"day": F.to_date("created_at"), "currency": currency}, {"amount": F.col("amount")},
        [F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_total")],
        max_files_per_trigger, available_now)


def payment_totals_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return (read_partials(spark, output_dir).groupBy("day", "currency")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 F.sum("amount_total").cast("decimal(22,2)").alias("amount_total")))


def status_counts(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Keep each claim's latest status row as state; write the claims it changed per epoch.

    The streaming aggregation holds one row per claim (its latest status by
    time, then id); in update mode each epoch emits the claims whose latest
    row changed, written under the epoch id.
    """
    stream = _read(spark, source_dir, schema, max_files_per_trigger).where(
        F.col("created_at").isNotNull())
    latest = stream.groupBy("claim_id").agg(
        F.max_by(F.struct("created_at", "id", "to_status_id"),
                 F.struct("created_at", "id")).alias("latest"))
    writer = (latest.writeStream.foreachBatch(_write_epoch(output_dir))
              .option("checkpointLocation", checkpoint_dir).outputMode("update"))
    return _run(spark, writer, available_now)


def status_counts_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Claims per current status, from the newest emitted state of each claim."""
    current = (read_partials(spark, output_dir).groupBy("claim_id")
               .agg(F.max_by("latest", "epoch").alias("latest")))
    return (current.groupBy(F.col("latest.to_status_id").alias("status_id"))
            .agg(F.count(F.lit(1)).alias("claims")))
