"""Warehouse tables kept as Parquet folders.

* A replaced table is a series of versions, ``<root>/<table>/v=<n>/``.  A new
  version is written beside the current one and becomes current only once
  Spark has committed it (its ``_SUCCESS`` marker exists), so a load that
  fails midway leaves the previous contents in place, and readers never see a
  mix.  The version also carries the new schema.
* An appended table is a set of batches, ``<root>/<table>/batch_id=<b>@<n>/``.
  Writing the same id again (a retried load) writes folder ``n + 1`` beside
  the current one, which stays current until Spark has committed the new one.
  Appends are refused when the batch's columns or types differ from the table's.
* Either name may end in ``@<load id>``, which tells what was loaded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import fs
from tidemark.state.contents import paths_to_read

_VERSION = re.compile(r"^v=(\d+)(?:@.+)?$")
_BATCH = re.compile(r"^batch_id=([^@]+)(?:@(\d+)(?:@.+)?)?$")
_SAFE_ID = re.compile(r"^[A-Za-z0-9_.:-]+$")


@dataclass(frozen=True)
class BatchFolder:
    batch_id: str
    number: int
    path: str
    committed: bool
    modified_ms: int


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the target's."""


def schema_changes(target: T.StructType | None, batch: T.StructType) -> list[tuple]:
    """``(column, target_type, batch_type, change)`` for every column of either schema.

    Names are compared exactly (case included); nullability is ignored.
    """
    target_types = {f.name: f.dataType.simpleString() for f in (target.fields if target else [])}
    batch_types = {f.name: f.dataType.simpleString() for f in batch.fields}
    rows = []
    for name in list(target_types) + [n for n in batch_types if n not in target_types]:
        t, b = target_types.get(name), batch_types.get(name)
        change = ("added" if t is None else "removed" if b is None
                  else "same" if t == b else "retyped")
        rows.append((name, t, b, change))
    return rows


def _suffix(load_id: str | None) -> str:
    if load_id is None:
        return ""
    if not _SAFE_ID.match(load_id):
        raise ValueError(f"unsafe load id {load_id!r}")
    return f"@{load_id}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    # versions of replaced tables --------------------------------------
    def _committed(self, table: str, prefix: str) -> set[str]:
        """Names of sub-folders ``<prefix>...`` holding a ``_SUCCESS`` marker (one glob call)."""
        markers = fs.glob(self.spark, f"{self.table_dir(table)}/{prefix}*/_SUCCESS")
        return {m.rstrip("/").rsplit("/", 2)[-2] for m in markers}

    def _versions(self, table: str) -> list[tuple[int, str, bool]]:
        committed = self._committed(table, "v=")
        found = []
        for entry in fs.list_dir(self.spark, self.table_dir(table)):
            name = entry.path.rstrip("/").rsplit("/", 1)[-1]
            match = _VERSION.match(name)
            if entry.is_dir and match:
                found.append((int(match.group(1)), entry.path, name in committed))
        return sorted(found)

    def _batch_folders(self, table: str) -> list[BatchFolder]:
        """Every folder of every batch, unfinished ones included."""
        committed = self._committed(table, "batch_id=")
        found = []
        for entry in fs.list_dir(self.spark, self.table_dir(table)):
            name = entry.path.rstrip("/").rsplit("/", 1)[-1]
            match = _BATCH.match(name)
            if entry.is_dir and match:
                found.append(BatchFolder(match.group(1), int(match.group(2) or 0), entry.path,
                                         name in committed, entry.modification_time_ms))
        return found

    def _batches(self, table: str) -> dict[str, BatchFolder]:
        """The current folder of each batch: the newest that Spark has committed."""
        done = [f for f in self._batch_folders(table) if f.committed]
        return {f.batch_id: f for f in sorted(done, key=lambda f: f.number)}

    def writings(self, table: str) -> list[tuple[str, int, str, bool]]:
        """Every stored folder as ``(batch, number, path, committed)``, in this order; ``batch`` is empty for a replaced table."""
        versions = [("", number, path, committed) for number, path, committed in self._versions(table)]
        return versions or sorted((f.batch_id, f.number, f.path, f.committed) for f in self._batch_folders(table))

    def current_version(self, table: str) -> str | None:
        committed = [path for _, path, done in self._versions(table) if done]
        return committed[-1] if committed else None

    def kind(self, table: str) -> str | None:
        if self.current_version(table):
            return "replace"
        if self._batches(table):
            return "append"
        return None

    def exists(self, table: str) -> bool:
        return self.kind(table) is not None

    def read(self, table: str, exclude_batch: str | None = None) -> DataFrame:
        """The table's current rows (optionally without one batch of an appended table)."""
        version = self.current_version(table)
        if version:
            return self.spark.read.parquet(*paths_to_read(self.spark, version))
        batches = [b.path for b in self._batches(table).values() if b.batch_id != exclude_batch]
        if not batches:
            raise FileNotFoundError(f"warehouse table {table} does not exist")
        return self.spark.read.parquet(*(p for b in batches for p in paths_to_read(self.spark, b)))

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table's current rows: its newest version, or one for each batch."""
        version = self.current_version(table)
        return [version] if version else sorted(b.path for b in self._batches(table).values())

    def tables(self, unfinished: bool = False) -> list[str]:
        """Names of all tables that have contents, or (``unfinished``) that anything was ever written for."""
        names = [e.path.rstrip("/").rsplit("/", 1)[-1] for e in fs.list_dir(self.spark, self.root) if e.is_dir]
        return sorted(name for name in names if unfinished or self.exists(name))

    def schema(self, table: str) -> T.StructType | None:
        """The table's schema, read from one folder's footers (its newest version or batch)."""
        version = self.current_version(table)
        if version:
            return self.spark.read.parquet(*paths_to_read(self.spark, version)).schema
        batches = self._batches(table)
        if not batches:
            return None
        newest = max(batches.values(), key=lambda b: b.modified_ms)
        return self.spark.read.parquet(*paths_to_read(self.spark, newest.path)).schema

    def next_folder(self, table: str, batch_id: str) -> str:
        """The name of the folder that the next write of a batch goes to."""
        if not _SAFE_ID.match(batch_id):
            raise ValueError(f"unsafe batch id {batch_id!r}")
        number = 1 + max((f.number for f in self._batch_folders(table) if f.batch_id == batch_id), default=0)
        return f"batch_id={batch_id}@{number:08d}"

    def replace(self, table: str, df: DataFrame, load_id: str | None = None) -> str:
        """Make ``df`` the table's contents and schema; earlier versions stay readable."""
        if self._batches(table):
            raise ValueError(f"{table} is an appended table; it cannot be replaced")
        versions = self._versions(table)
        number = versions[-1][0] + 1 if versions else 1
        return self._write(df, f"{self.table_dir(table)}/v={number:08d}{_suffix(load_id)}")

    def append(self, table: str, df: DataFrame, batch_id: str, load_id: str | None = None) -> str:
        """Add ``df`` as batch ``batch_id`` after checking it has the table's schema."""
        if self.current_version(table):
            raise ValueError(f"{table} is a replaced table; it cannot be appended to")
        target = self.schema(table)
        if target is not None:
            differences = [c for c in schema_changes(target, df.schema) if c[3] != "same"]
            order_differs = [f.name for f in target.fields] != [f.name for f in df.schema.fields]
            if differences or order_differs:
                raise SchemaMismatch(f"append to {table} refused: {differences or 'column order'}")
        path = f"{self.table_dir(table)}/{self.next_folder(table, batch_id)}{_suffix(load_id)}"
        return self._write(df, path)

    def _write(self, df: DataFrame, path: str) -> str:
        df.write.mode("errorifexists").parquet(path)
        fs.remember(path)
        return path

    def insert_new_keys(self, table: str, df: DataFrame, batch_id: str, key: str = "id") -> str:
        """Append only rows whose ``key`` the table lacks (one row per key).

        Keys are compared with the table without this batch, so retrying the
        same batch id gives the same result, and a delta applied again under
        a new batch id adds nothing.  Log ids rise in insert order, so only
        target rows at or above the delta's smallest key can match; that bound
        is pushed into the target scan, where Parquet statistics skip the
        older row groups instead of reading the whole history.
        """
        rows = df.dropDuplicates([key])
        if set(self._batches(table)) - {batch_id}:
            lowest = df.agg(F.min(key)).first()[0]
            existing = self.read(table, exclude_batch=batch_id).select(key)
            if lowest is not None:
                existing = existing.where(F.col(key) >= F.lit(lowest))
            rows = rows.join(existing, key, "left_anti").select(*df.columns)
        return self.append(table, rows, batch_id)

    def loaded(self, table: str, load_id: str, batch_id: str | None = None) -> bool:
        """True when the table's current contents, or those of one batch, were written under ``load_id``."""
        if batch_id is None:
            path = self.current_version(table)
        else:
            batch = self._batches(table).get(batch_id)
            path = batch.path if batch else None
        return path is not None and path.rstrip("/").endswith(f"@{load_id}")

    def count(self, table: str) -> int:
        return self.read(table).count()
