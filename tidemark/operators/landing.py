"""The landing area as a listing: inventory and expiry of raw files.

A listing has one row per object: ``path, modificationTime, length``.  It
can come from a stored inventory or from :func:`list_files`, which lists a
folder tree in parallel with Spark's ``binaryFile`` source without reading
file contents.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import ntz
from tidemark.session import ship_by_value

RETENTION_DAYS = 90


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root``: ``path, modificationTime, length`` (contents are not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").cast("timestamp_ntz")
                    .alias("modificationTime"), "length"))


def _after_raw(path):
    return F.regexp_extract(path, r"/raw/(.*)$", 1)


def inventory(listing: DataFrame) -> DataFrame:
    """Files, bytes and newest time per raw table, landing date and folder layout."""
    rest = _after_raw(F.col("path"))
    raw = listing.where(F.col("path").contains("/raw/"))
    table = F.regexp_extract(rest, r"^([^/]+)", 1)
    tail = F.regexp_extract(rest, r"^[^/]+(/.*)$", 1)
    partitioned = F.regexp_extract(tail, r"/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 1)
    dated = F.regexp_extract(tail, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 1)
    layout = (F.when(partitioned != "", F.lit("partitioned"))
              .when(dated != "", F.lit("dated")).otherwise(F.lit("other")))
    day_text = F.when(partitioned != "", partitioned).when(dated != "", dated)
    return (raw.select(table.alias("table_name"), F.try_to_date(day_text).alias("ingest_date"),
                       layout.alias("layout"), "length", "modificationTime")
            .groupBy("table_name", "ingest_date", "layout")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.max("modificationTime").alias("newest")))


def expiring(listing: DataFrame, now, days: int = RETENTION_DAYS) -> DataFrame:
    """Raw files at least ``days`` old by modification time; state and warehouse never expire."""
    path = F.col("path")
    age_ok = F.col("modificationTime") <= ntz(now) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (listing.where(path.contains("/raw/") & ~path.contains("/state/")
                          & ~path.contains("/warehouse/") & age_ok)
            .select("path", "modificationTime", "length"))


def _delete_partition(rows):
    """Delete the listed files from inside a task, through Arrow's file systems.

    Paths with a scheme are URIs (percent-encoded, as Spark lists them) and
    are decoded; paths without one are taken as plain local paths.
    """
    from urllib.parse import unquote, urlsplit

    from pyarrow import fs as pafs

    for row in rows:
        parts = urlsplit(row["path"])
        if not parts.scheme:
            filesystem, path = pafs.LocalFileSystem(), row["path"]
        elif parts.scheme == "file":
            filesystem, path = pafs.LocalFileSystem(), unquote(parts.path)
        else:
            scheme = "s3" if parts.scheme == "s3a" else parts.scheme
            filesystem, path = pafs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")
        info = filesystem.get_file_info(path)
        if info.type == pafs.FileType.File:
            filesystem.delete_file(path)


def expire(listing: DataFrame, now, dry_run: bool = True, days: int = RETENTION_DAYS) -> DataFrame:
    """The files that expire at ``now``; unless ``dry_run``, delete exactly those files.

    Deletion runs in the executors, partition by partition, so the list of
    files never passes through the driver.  Before deleting, the chosen files
    are checkpointed to the shared checkpoint folder: the deletion and the
    returned report then use the same list, even when ``listing`` is a live
    listing that would no longer show the deleted files.
    """
    doomed = expiring(listing, now, days)
    if not dry_run:
        doomed = doomed.checkpoint(eager=True)
        doomed.select("path").foreachPartition(_delete_partition)
    return doomed


ship_by_value(sys.modules[__name__])
