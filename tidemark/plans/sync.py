"""Whole sync runs: extract, load, then advance watermarks.

Layout below one root folder::

    <root>/raw/...                 landing area (see tidemark.sinks.landing)
    <root>/warehouse/<table>/...   warehouse tables (see tidemark.sinks.warehouse)
    <root>/state/watermarks/       watermark versions, never expired
    <root>/state/manifests/        one manifest per run

A log's watermark moves to the run time only after its delta has been
appended, so a run that stops between the two replays the delta next time;
the delta's batch id (its starting watermark) makes the replay replace the
batch instead of adding it twice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.functions.times import whole_seconds
from tidemark.functions.watermarks import parse_watermark
from tidemark.plans.extract import extract_tables, run_id_for
from tidemark.plans.load import load_entry
from tidemark.plans.policies import TableSpec
from tidemark.sinks.names import PublishedTables
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.database import SourceDatabase
from tidemark.state.manifests import ManifestStore
from tidemark.state.watermarks import WatermarkStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncLayout:
    """Where a sync keeps its files, and the catalog database that names its targets (``None``: no names)."""
    root: str
    database: str | None = None

    @property
    def landing(self) -> str:
        return self.root.rstrip("/")

    @property
    def warehouse_root(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse"

    @property
    def watermarks(self) -> str:
        return f"{self.root.rstrip('/')}/state/watermarks"

    @property
    def manifests(self) -> str:
        return f"{self.root.rstrip('/')}/state/manifests"

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.warehouse_root)

    def watermark_store(self, spark: SparkSession, seed: DataFrame | None = None) -> WatermarkStore:
        return WatermarkStore(spark, self.watermarks, seed)

    def manifest_store(self, spark: SparkSession) -> ManifestStore:
        return ManifestStore(spark, self.manifests)


def sync_database(spark: SparkSession, source: SourceDatabase, specs: list[TableSpec],
                  layout: SyncLayout, run_ts, seed_watermarks: DataFrame | None = None,
                  bounded: bool = True, fail_before_watermark: set[str] | None = None,
                  parallel: int = 1) -> DataFrame:
    """Sync every table of ``specs`` once and return the run's stored manifest.

    Tables are landed in order (or up to ``parallel`` at once), the manifest is stored,
    targets are loaded one by one in manifest order (the first failure stops
    the load, leaving later targets untouched), and finally the watermarks of
    the loaded logs are recorded in one write.  ``fail_before_watermark``
    names logs after whose load the run stops before any watermark is stored,
    the way a crash would; it exists to exercise recovery.
    """
    run = whole_seconds(run_ts)
    run_id = run_id_for(run)
    store = layout.watermark_store(spark, seed_watermarks)
    manifests = layout.manifest_store(spark)
    warehouse = layout.warehouse(spark)
    logs = [s.name for s in specs if s.incremental]
    stored = store.marks(logs, as_of=run) if logs else {}
    if logs and fs.exists(spark, layout.manifests):
        for row in unfinished_runs(spark, layout, logs, store).collect():
            log.warning("run %s loaded %s (batch %s) without recording its watermark; "
                        "this run re-reads that delta and replaces the batch",
                        row["run_id"], row["table_name"], row["batch_id"])
    entries = extract_tables(source, specs, layout.landing, run, stored, run_id, bounded,
                             parallel)
    manifests.save(entries, run_id)
    loaded_logs = []
    for entry in entries:
        load_entry(spark, entry, warehouse)
        if layout.database is not None:
            PublishedTables(warehouse, layout.database).publish(entry.table_name)
        if entry.incremental:
            if fail_before_watermark and entry.table_name in fail_before_watermark:
                raise RuntimeError(f"run {run_id} stopped after loading {entry.table_name}")
            loaded_logs.append((entry.table_name, stored[entry.table_name]["seq"]))
    if loaded_logs:
        store.advance(loaded_logs, run)
    return (manifests.run(run_id)
            .select("table_name", "mode", "row_count", "run_ts", "path"))


def sync_table(spark: SparkSession, source: SourceDatabase, spec: TableSpec, layout: SyncLayout,
               run_ts) -> DataFrame:
    """Land one full or allow-listed table and replace its target; returns the target."""
    if spec.incremental:
        raise ValueError("use sync_log for an incremental table")
    sync_database(spark, source, [spec], layout, run_ts)
    return layout.warehouse(spark).read(spec.name)


def sync_log(spark: SparkSession, source: SourceDatabase, spec: TableSpec, layout: SyncLayout,
             run_ts, seed_watermarks: DataFrame | None = None) -> DataFrame:
    """One incremental run of one log; returns the run's manifest (empty when no new rows)."""
    return sync_database(spark, source, [spec], layout, run_ts, seed_watermarks)


def unfinished_runs(spark: SparkSession, layout: SyncLayout, logs: list[str] | None = None,
                    store: WatermarkStore | None = None) -> DataFrame:
    """Log batches whose run stored a manifest but never recorded the watermark.

    Such a batch was landed (and maybe appended) by an interrupted run; the
    next run re-reads it from the same watermark and replaces the batch.
    """
    manifest = layout.manifest_store(spark).read().where("incremental")
    if logs is not None:
        manifest = manifest.where(F.col("table_name").isin(logs))
    versions = (store or layout.watermark_store(spark)).versions()
    recorded = versions.groupBy("table_name").agg(
        F.max(parse_watermark(F.col("watermark"))).alias("_recorded"))
    # A later watermark covers the batch as well: the run was resumed.
    return manifest.join(recorded, "table_name", "left").where(
        F.col("_recorded").isNull() | (F.col("_recorded") < F.col("run_ts"))).select(
        "run_id", "run_ts", "table_name", "batch_id", "path")
