"""Landing-area housekeeping over a listing of the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import LOGS, T1, T2, source, table
from tidemark.operators import landing as ops
from tidemark.plans.policies import TableSpec
from tidemark.plans.sync import SyncLayout, sync_database
from tidemark.session import new_work_dir

EXPIRY_NOW = "2024-10-01 00:00:00"


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and newest time per table, landing date and layout."""
    return ops.inventory(table(spark, root, "landed_files"))


LANDING_INVENTORY_SQL = """
WITH r AS (SELECT length, modificationTime, regexp_extract(path, '/raw/(.*)$', 1) AS rest
           FROM landed_files WHERE contains(path, '/raw/')),
p AS (SELECT *, regexp_extract(rest, '^([^/]+)', 1) AS table_name,
             regexp_extract(rest, '^[^/]+(/.*)$', 1) AS tail FROM r),
q AS (SELECT *, regexp_extract(tail, '/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS pd,
             regexp_extract(tail, '/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS dd FROM p)
SELECT table_name,
       try_cast(CASE WHEN pd <> '' THEN pd WHEN dd <> '' THEN dd END AS DATE) AS ingest_date,
       CASE WHEN pd <> '' THEN 'partitioned' WHEN dd <> '' THEN 'dated' ELSE 'other' END AS layout,
       count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes, max(modificationTime) AS newest
FROM q GROUP BY 1, 2, 3
"""


def landing_inventory_live(spark: SparkSession, root: str, runs: tuple[str, ...] = (T1, T2),
                           work_root: str | None = None) -> DataFrame:
    """Sync the claims and the logs at each run time, then take the inventory of a live listing.

    The listing comes from the landing folder itself (file metadata only, no
    contents read), so it shows what the syncs actually wrote: one dated
    folder per table and run, with the files and bytes of each.
    """
    layout = SyncLayout(work_root or new_work_dir(spark, "landing_inventory_live"))
    specs = [TableSpec("tbl_claim")] + [TableSpec(log, "incremental") for log in LOGS]
    for run in runs:
        sync_database(spark, source(spark, root), specs, layout, run)
    return ops.inventory(ops.list_files(spark, f"{layout.landing}/raw"))


def expire_landed_files(spark: SparkSession, root: str, now: str = EXPIRY_NOW,
                        dry_run: bool = True) -> DataFrame:
    """Raw files 90 days old or older at ``now``; deleted only when ``dry_run`` is off."""
    return ops.expire(table(spark, root, "landed_files"), now, dry_run)


EXPIRED_RAW_FILES_SQL = f"""
SELECT path, modificationTime, length FROM landed_files
WHERE contains(path, '/raw/') AND NOT contains(path, '/state/')
  AND NOT contains(path, '/warehouse/')
  AND modificationTime <= TIMESTAMP '{EXPIRY_NOW}' - INTERVAL 90 DAY
"""
