"""The three ways the sync reads a source table.

* full refresh: every row and column of a mutable table;
* allow-list: only approved columns, pruned at the source read;
* incremental: rows of an append-only log whose cursor lies after a stored
  watermark, optionally up to an upper bound (the run time), so that rows
  committed while the run is in progress are left for the next run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import after, at_or_before
from tidemark.sources.database import SourceDatabase

Moment = str | datetime | date


def scan_full(source: SourceDatabase, table: str, split_column: str | None = "id",
              num_splits: int | None = None) -> DataFrame:
    """Every row and column of ``table`` exactly as stored.

    For a JDBC source the read is split into ``num_splits`` key ranges; for
    a Parquet source Spark already splits the files by row group.
    """
    return source.table(table, split_column=split_column, num_splits=num_splits)


def project_allowlist(df: DataFrame, columns: list[str]) -> DataFrame:
    """Only ``columns``, in this order and with exactly these names.

    A listed column missing from the source (compared case-sensitively) is an
    error.  Selecting before any action lets Spark prune the other columns
    from the scan, so they are never read.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"allow-listed columns missing from the source: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def log_delta(df: DataFrame, cursor: str = "created_at", mark: Moment | None = None,
              upper: Moment | None = None, source_tz: str | None = None) -> DataFrame:
    """Rows with ``mark < cursor <= upper``, both bounds in UTC.

    The cursor is stored in UTC, or in the local time of ``source_tz``; the bounds are then moved to that
    zone, so stored values are compared as they are and the filter still reaches the source.

    With no mark the delta starts at the beginning and also holds rows whose
    cursor is null (they can only be read on a bootstrap).  Literals are
    zone-less, so the session time zone does not change the rows selected.
    """
    c = F.col(cursor)
    condition = None
    if mark is not None:
        condition = after(c, mark, source_tz)
    if upper is not None:
        bounded = at_or_before(c, upper, source_tz)
        if mark is None:
            bounded = c.isNull() | bounded
        condition = bounded if condition is None else condition & bounded
    return df if condition is None else df.where(condition)


def scan_incremental(df: DataFrame, mark: Moment, upper: Moment | None = None,
                     cursor: str = "created_at") -> DataFrame:
    """Log rows created strictly after ``mark`` (and at or before ``upper``)."""
    if mark is None:
        raise ValueError("an incremental scan needs a watermark; use scan_bootstrap")
    return log_delta(df, cursor, mark, upper)


def scan_bootstrap(df: DataFrame, stored_watermark: str | None = None,
                   upper: Moment | None = None, cursor: str = "created_at") -> DataFrame:
    """A log's whole history, for a first run (no stored or a blank watermark)."""
    if stored_watermark is not None and stored_watermark.strip() != "":
        raise ValueError("a watermark is stored; read the increment instead")
    return log_delta(df, cursor, None, upper)
