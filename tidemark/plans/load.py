"""Loading landed batches into the warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.sinks.warehouse import Warehouse
from tidemark.state.contents import changed_ms, paths_to_read
from tidemark.state.manifests import ManifestEntry


def load_entry(spark: SparkSession, entry: ManifestEntry, warehouse: Warehouse) -> str | None:
    """Replace a snapshot's target, or append a delta under its batch id.

    Returns the folder written, or ``None`` when the target already holds this landing of the batch.
    """
    load_id = f"{entry.run_id}-{changed_ms(spark, entry.path)}"
    if warehouse.loaded(entry.table_name, load_id, entry.batch_id if entry.incremental else None):
        return None
    df = spark.read.parquet(*paths_to_read(spark, entry.path))
    if entry.incremental:
        return warehouse.append(entry.table_name, df, entry.batch_id, load_id)
    return warehouse.replace(entry.table_name, df, load_id)


def load_manifest(spark: SparkSession, entries: list[ManifestEntry], warehouse: Warehouse,
                  after_each=None) -> list[str | None]:
    """Load entries in manifest order; the first failure stops the load.

    Loading the same manifest twice writes nothing the second time.
    """
    loaded = []
    for entry in sorted(entries, key=lambda e: (e.run_ts, e.position)):
        loaded.append(load_entry(spark, entry, warehouse))
        if after_each is not None:
            after_each(entry)
    return loaded
