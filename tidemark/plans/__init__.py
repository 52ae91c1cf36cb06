"""Multi-table sync plans: extraction, loading and whole runs."""

from tidemark.plans.policies import STAFF_COLUMNS, TableSpec, database_policies, read_policies
from tidemark.plans.extract import extract_tables, run_id_for
from tidemark.plans.load import load_manifest
from tidemark.plans.sync import SyncLayout, sync_database, sync_log, sync_table, unfinished_runs
from tidemark.plans.recovery import rebuild_log_target

__all__ = ["STAFF_COLUMNS", "TableSpec", "database_policies", "read_policies", "extract_tables", "run_id_for",
           "load_manifest", "SyncLayout", "sync_database", "sync_log", "sync_table",
           "unfinished_runs", "rebuild_log_target"]
