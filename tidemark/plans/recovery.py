"""Recovering targets from the landing area and the stored manifests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.plans.sync import SyncLayout
from tidemark.sinks.warehouse import Warehouse
from tidemark.state.contents import paths_to_read
from tidemark.state.manifests import ManifestStore


def batches_to_replay(manifests: ManifestStore, table: str) -> list[dict]:
    """The deltas that make up a log target, one per batch id, in order.

    A retried run re-lands its delta under a new run id but the same batch id
    (its starting watermark); the latest attempt wins.  The chain is checked:
    the first batch must start from nothing and each next one where the
    previous ended, otherwise rows would be missing.
    """
    entries = (manifests.read().where((F.col("table_name") == table) & F.col("incremental"))
               .select("batch_id", "mark", "run_ts", "path", "row_count"))
    latest = (entries.groupBy("batch_id")
              .agg(F.max_by(F.struct("mark", "run_ts", "path", "row_count"), "run_ts").alias("b"))
              .select("batch_id", "b.*"))
    rows = [r.asDict() for r in latest.orderBy(F.col("mark").asc_nulls_first()).collect()]
    if not rows:
        raise FileNotFoundError(f"no landed deltas of {table} are recorded")
    previous_end = None
    for position, row in enumerate(rows):
        if position == 0 and row["mark"] is not None:
            raise ValueError(f"the first delta of {table} does not start from the beginning")
        if position > 0 and row["mark"] != previous_end:
            raise ValueError(f"gap in the deltas of {table} before {row['batch_id']}")
        previous_end = row["run_ts"]
    return rows


def rebuild_log_target(spark: SparkSession, layout: SyncLayout, table: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild a log's target from every delta kept in the landing area.

    Fails, rather than return a partial target, when a delta is missing (for
    example because its files expired) or when the rows written differ from
    the row counts the manifests recorded at landing.  All batches are read in
    one scan and written in one job, each under its batch id; a batch is marked
    committed only after the whole rebuild checked out.
    """
    warehouse = warehouse or layout.warehouse(spark)
    batches = batches_to_replay(layout.manifest_store(spark), table)
    for batch in batches:
        if not fs.is_committed(spark, batch["path"]):
            raise FileNotFoundError(f"delta {batch['batch_id']} of {table} is gone: {batch['path']}")
    # The next folder of each batch: whatever is left of the damaged target stays behind it.
    names = [warehouse.next_folder(table, b["batch_id"]).removeprefix("batch_id=") for b in batches]
    mapping = spark.createDataFrame(
        [(fs.uri_path(spark, b["path"]), name) for b, name in zip(batches, names)],
        "_folder string, batch_id string")
    data = spark.read.parquet(*[path for b in batches for path in paths_to_read(spark, b["path"])])
    columns = data.columns
    # The folder of each file, as the path part of its URI (no scheme or host).
    folder = F.regexp_replace(
        F.regexp_replace(F.col("_metadata.file_path"), r"(/files-[^/]+)?/[^/]+$", ""),
        r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    tagged = (data.withColumn("_folder", folder)
              .join(mapping, "_folder")
              .select(*columns, "batch_id"))
    expected = sum(int(b["row_count"]) for b in batches)
    observation = Observation(f"rebuild_{uuid.uuid4().hex[:8]}")
    target = warehouse.table_dir(table)
    (tagged.observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").partitionBy("batch_id").parquet(target))
    written = int(observation.get.get("rows", 0))
    if written != expected:
        raise RuntimeError(f"rebuilding {table} wrote {written} rows; its deltas hold {expected}")
    for name in names:
        fs.touch(spark, f"{target}/batch_id={name}/_SUCCESS")
    return warehouse.read(table)
