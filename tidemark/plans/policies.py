"""How each source table is synced.

Policies can be kept in a JSON file: a list with one object for each table, in run order::

    [{"table": "tbl_claim", "mode": "full"},
     {"table": "tbl_admin", "mode": "allowlist", "columns": ["id", "role"]},
     {"table": "tbl_payment_log", "mode": "incremental", "cursor": "created_at"}]

``source_tz``, ``split_column`` and ``num_splits`` may follow, as in ``TableSpec``.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark import fs
from tidemark.sources.database import SourceDatabase

# The staff table's approved columns, in the order they are published.
# Credentials (email, password hash, auth token) are deliberately absent.
STAFF_COLUMNS = [
    "id",
    "organization_id",
    "firstName",
    "lastName",
    "role",
    "permission",
    "isActive",
    "created_at",
    "last_login",
]


MODES = ("full", "allowlist", "incremental")


@dataclass(frozen=True)
class TableSpec:
    """One table's policy.

    ``mode`` is 'full' (every row and column, target replaced), 'allowlist'
    (only ``columns``, target replaced) or 'incremental' (rows after the
    stored watermark on ``cursor``, appended to the target).  ``source_tz`` is the
    zone of the cursor's times where the source doesn't store UTC.
    """
    name: str
    mode: str = "full"
    columns: tuple[str, ...] | None = None
    cursor: str = "created_at"
    split_column: str | None = "id"
    num_splits: int | None = None
    source_tz: str | None = None

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown sync mode {self.mode!r}")
        if self.mode == "allowlist" and not self.columns:
            raise ValueError("an allow-listed table needs its columns")

    @property
    def incremental(self) -> bool:
        return self.mode == "incremental"


def database_policies(full: list[str], incremental: list[str],
                      allowlisted: dict[str, list[str]] | None = None) -> list[TableSpec]:
    """Specs in run order: full refreshes, then allow-listed tables, then logs."""
    specs = [TableSpec(name) for name in full]
    specs += [TableSpec(name, "allowlist", tuple(cols))
              for name, cols in (allowlisted or {}).items()]
    specs += [TableSpec(name, "incremental") for name in incremental]
    return specs


class PolicyError(ValueError):
    """A policy file that can't be followed; ``faults`` names every faulty entry."""

    def __init__(self, path: str, faults: list[str]):
        super().__init__(f"{path}: " + "; ".join(faults))
        self.faults = faults


#: Settings of an entry and the type of each.
_SETTINGS = {"table": str, "mode": str, "columns": list, "cursor": str, "source_tz": str,
             "split_column": str, "num_splits": int}


def _entry_faults(source: SourceDatabase, entry: dict) -> list[str]:
    """What is wrong with one entry, by its own words and by the source's schema (no rows are read)."""
    faults = [f"unknown setting {key!r}" for key in entry if key not in _SETTINGS]
    faults += [f"{key} must be a {kind.__name__}" for key, kind in _SETTINGS.items()
               if key in entry and (not isinstance(entry[key], kind) or isinstance(entry[key], bool))]
    if "table" not in entry:
        faults.append("no table")
    if faults:
        return faults
    mode, columns = entry.get("mode"), entry.get("columns")
    if mode not in MODES:
        faults.append(f"unknown mode {mode!r}")
    if mode == "allowlist" and not columns:
        faults.append("an allow-list needs columns")
    if mode in ("full", "incremental") and columns is not None:
        faults.append(f"columns have no use in mode {mode!r}")
    if "source_tz" in entry:
        try:
            ZoneInfo(entry["source_tz"])
        except (ValueError, OSError, KeyError):
            faults.append(f"unknown time zone {entry['source_tz']!r}")
    schema = source.schema(entry["table"])
    if schema is None:
        return [*faults, "unknown table"]
    types = {field.name: field.dataType for field in schema.fields}
    faults += [f"unknown column {c!r}" for c in columns or [] if not isinstance(c, str) or c not in types]
    faults += [f"column {c!r} listed {n} times" for c, n in Counter(map(str, columns or [])).items() if n > 1]
    if "split_column" in entry and entry["split_column"] not in types:
        faults.append(f"unknown column {entry['split_column']!r}")
    if mode == "incremental":
        cursor = entry.get("cursor", TableSpec.cursor)
        if cursor not in types:
            faults.append(f"unknown cursor {cursor!r}")
        elif not isinstance(types[cursor], (T.TimestampNTZType, T.TimestampType)):
            faults.append(f"cursor {cursor!r} holds no times")
    return faults


def read_policies(spark: SparkSession, path: str, source: SourceDatabase) -> list[TableSpec]:
    """The policies stored at ``path``, in the file's order, all checked against the source.

    Names match exactly, case included.  Raises ``PolicyError`` with every fault of every entry, so a file
    can be mended at once, and before anything has been landed.
    """
    try:
        entries = json.loads(fs.read_text(spark, path))
    except ValueError as error:
        raise PolicyError(path, [f"not JSON: {error}"]) from error
    if not isinstance(entries, list) or not entries:
        raise PolicyError(path, ["not a list of tables"])
    faults, seen = [], set()
    for position, entry in enumerate(entries, 1):
        if not isinstance(entry, dict):
            faults.append(f"entry {position}: not an object")
            continue
        name = entry.get("table")
        found = _entry_faults(source, entry)
        if isinstance(name, str):
            found += ["listed twice"] if name in seen else []
            seen.add(name)
        faults += [f"entry {position} ({name}): {fault}" for fault in found]
    if faults:
        raise PolicyError(path, faults)
    return [TableSpec(entry["table"], **{key: tuple(value) if key == "columns" else value
                                         for key, value in entry.items() if key != "table"})
            for entry in entries]


def write_policies(spark: SparkSession, path: str, specs: list[TableSpec]) -> None:
    """Store policies as a new file."""
    def entry(spec: TableSpec) -> dict:
        found = {"table": spec.name, "mode": spec.mode, "columns": spec.columns and list(spec.columns),
                 "cursor": spec.cursor if spec.incremental else None, "source_tz": spec.source_tz,
                 "split_column": spec.split_column if spec.num_splits else None, "num_splits": spec.num_splits}
        return {key: value for key, value in found.items() if value is not None}

    fs.create_text(spark, path, json.dumps([entry(spec) for spec in specs], indent=1))
