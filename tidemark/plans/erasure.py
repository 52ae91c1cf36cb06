"""Erasing people's data from every stored copy of a table."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.plans.sync import SyncLayout
from tidemark.sources.landed import landed_dates
from tidemark.state.contents import batch_folders, current_files, paths_to_read, prepare, relative, switch

KEY = "_requested_key"


def erase_copy(spark: SparkSession, folders: list[str], keys: DataFrame, column: str, where: Column | None = None,
               clear: str | None = None) -> dict:
    """Erase the rows whose ``column`` is one of the ``keys`` (first column) from one copy of a table.

    Only files that hold such rows are written anew; all folders of the copy switch to the new files at once.
    ``where`` narrows the rows down.  With ``clear`` the rows stay and that column becomes null.  Returns how many
    rows (or values) were ``erased``, the ``row_count`` that is left, and files of earlier runs that still hold
    erased data and must be removed by their owner (``left``).
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    candidate = F.col(column).isNotNull()
    if where is not None:
        candidate &= F.coalesce(where, F.lit(False))
    if clear is not None:
        candidate &= F.col(clear).isNotNull()

    current = {folder: paths_to_read(spark, folder) for folder in folders}
    every = [path for paths in current.values() for path in paths]
    # Counted by file and key before the join: a frequent key, or none, is then one row for each file.
    counts = spark.read.parquet(*every).groupBy(
        F.col("_metadata.file_path").alias("file"), F.when(candidate, F.col(column)).alias("key")).agg(F.count("*").alias("rows"))
    # One row for each file of the copy.
    files = counts.join(wanted, F.col("key") == F.col(KEY), "left").groupBy("file").agg(
        F.sum(F.when(F.col(KEY).isNotNull(), F.col("rows")).otherwise(0)).alias("erased"), F.sum("rows").alias("rows")).collect()
    erased, rows = sum(f["erased"] for f in files), sum(f["rows"] for f in files)
    hit = {fs.plain(unquote(f["file"])) for f in files if f["erased"]}
    rewrites = []
    for folder in folders:
        names = {relative(folder, f.path): f.path for f in current_files(spark, folder)}
        touched = [path for path in names.values() if fs.plain(path) in hit]
        if not touched:
            continue
        found = spark.read.parquet(*touched)
        asked, same = found.where(candidate), F.col(column) == F.col(KEY)
        if clear is None:
            asked = asked.join(wanted, same, "left_anti")
        else:
            kept = F.when(F.col(KEY).isNull(), F.col(clear)).alias(clear)
            asked = asked.join(wanted, same, "left").select(*(kept if c == clear else F.col(c) for c in found.columns))
        # Rows that can't be meant stay out of the join, where all of them would meet in one task.
        found = found.where(~candidate).union(asked)
        rewrites.append(prepare(spark, folder, found, [name for name, path in names.items() if path not in touched]))
    left = []
    if rewrites:
        marker = f"{folders[0].rstrip('/')}/_switched-{uuid.uuid4().hex}" if len(rewrites) > 1 else None
        left = switch(spark, rewrites, marker)
    return {"erased": erased, "row_count": rows - (erased if clear is None else 0), "left": left}


def erase_everywhere(spark: SparkSession, layout: SyncLayout, table: str, keys: DataFrame, column: str,
                     where: Column | None = None, clear: str | None = None) -> DataFrame:
    """Erase from every landed date of a table and from its warehouse target; see :func:`erase_copy`.

    Returns one row per copy: ``table_name``, ``layer`` ('landed' or 'target'), ``ingest_date`` (null for targets),
    ``erased``, ``row_count`` and ``left``.
    """
    root = f"{layout.landing}/raw/{table}"
    copies = [("landed", day, batch_folders(spark, f"{root}/ingest_date={day.isoformat()}")) for day in landed_dates(spark, root)]
    targets = layout.warehouse(spark).folders(table)
    if targets:
        copies.append(("target", None, targets))
    rows = []
    for layer, day, folders in copies:
        found = erase_copy(spark, folders, keys, column, where, clear)
        rows.append((table, layer, day, found["erased"], found["row_count"], found["left"]))
    return spark.createDataFrame(rows, "table_name string, layer string, ingest_date date, erased bigint, "
                                       "row_count bigint, left array<string>")
