"""Removing versions of warehouse tables that no reader needs any more.

Each load writes a new version beside the current one, so readers never lose the files they are on.  What
was replaced, or left by a load that stopped, is removed after a grace period that outlasts any reader.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from tidemark import fs
from tidemark.functions.times import as_utc_naive
from tidemark.plans.sync import SyncLayout
from tidemark.sinks.warehouse import Warehouse

#: The end of a folder's name if a sync wrote it: the run's id, and when the batch was landed.
_LOADED_BY_RUN = re.compile(r"@((\d{8}T\d{6})-\d+)$")


@dataclass(frozen=True)
class StoredVersion:
    """A version of a replaced table, or one writing of a log's batch.

    ``state`` is 'current' (its table shows it), 'replaced' or 'abandoned' (never shown), the latter two
    since ``since``.  ``run_ts`` is the run that wrote it, ``None`` if no sync did.
    """
    table_name: str
    path: str
    run_ts: datetime | None
    state: str
    since: datetime


def _run_time(path: str) -> datetime | None:
    match = _LOADED_BY_RUN.search(path.rstrip("/"))
    return datetime.strptime(match[2], "%Y%m%dT%H%M%S") if match else None


def stored_versions(warehouse: Warehouse, table: str) -> list[StoredVersion]:
    """Every version of a table that is still stored, oldest first (of a log: by batch)."""
    def written(path: str) -> datetime:
        changed = fs.modification_time(warehouse.spark, path) / 1000
        return _run_time(path) or datetime.fromtimestamp(changed, timezone.utc).replace(tzinfo=None)

    found = []
    for _, series in groupby(warehouse.writings(table), key=lambda writing: writing[0]):
        replaced_at = None  # when the next finished version took over
        states = []
        for _, _, path, committed in sorted(series, reverse=True):
            if not committed:
                state, since = "abandoned", written(path)
            elif replaced_at is None:
                state, since = "current", written(path)
            else:
                state, since = "replaced", replaced_at
            if committed:
                replaced_at = written(path)
            states.append(StoredVersion(table, path, _run_time(path), state, since))
        found += reversed(states)
    return found


def remove_old_versions(spark: SparkSession, layout: SyncLayout, now, grace: timedelta = timedelta(days=7)) -> DataFrame:
    """Remove what was replaced or abandoned at least ``grace`` ago.

    Returns every version that a sync wrote: ``table_name, run_ts, row_count`` (as landed), ``state, due,
    removed, path``.  Only folders that this process wrote are deleted.  Others that are ``due`` are listed
    for their owner to delete; no reader of the tables uses them.  Versions that no sync wrote stay.
    """
    warehouse, limit = layout.warehouse(spark), as_utc_naive(now) - grace
    rows = []
    for table in warehouse.tables(unfinished=True):
        for version in stored_versions(warehouse, table):
            if version.run_ts is None:
                continue
            due = version.state != "current" and version.since <= limit
            rows.append((table, version.run_ts, version.state, due, due and fs.remove_own(spark, version.path), version.path))
    listed = spark.createDataFrame(
        rows, "table_name string, run_ts timestamp_ntz, state string, due boolean, removed boolean, path string")
    landed = layout.manifest_store(spark).read().select("table_name", "run_ts", "row_count")
    return (listed.join(landed, ["table_name", "run_ts"], "left")
            .select("table_name", "run_ts", "row_count", "state", "due", "removed", "path"))
