"""Readers: source tables (Parquet folders or JDBC) and the landing area."""

from tidemark.sources.database import SourceDatabase
from tidemark.sources.scans import (log_delta, project_allowlist, scan_bootstrap, scan_full,
                                    scan_incremental)
from tidemark.sources.landed import (read_landed, read_landed_range, read_legacy_landing,
                                     read_snapshot_asof)

__all__ = [
    "SourceDatabase", "log_delta", "project_allowlist", "scan_bootstrap", "scan_full",
    "scan_incremental", "read_landed", "read_landed_range", "read_legacy_landing",
    "read_snapshot_asof",
]
