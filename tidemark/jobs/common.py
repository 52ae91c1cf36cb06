"""Shared settings of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.policies import STAFF_COLUMNS, TableSpec, database_policies
from tidemark.sources.database import SourceDatabase

LOGS = ["tbl_activity_log", "tbl_claim_status_log", "tbl_payment_log"]
FULL_TABLES = ["tbl_customer", "tbl_policy", "tbl_claim", "tbl_payments", "tbl_organization",
               "tbl_claimstatus"]
STAFF_TABLE = "tbl_admin"

# Default times of the example runs: three sync cut-offs and a run after
# every stored watermark version.
T1 = "2024-06-30 00:00:00"
T2 = "2024-09-30 00:00:00"
T3 = "2024-12-31 00:00:00"
AFTER_ALL_VERSIONS = "2025-01-01 00:00:00"
STATE_AS_OF = "2024-07-01 00:00:00"


def source(spark: SparkSession, root: str) -> SourceDatabase:
    return SourceDatabase.parquet(spark, root)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return source(spark, root).table(name)


def policies() -> list[TableSpec]:
    """The database's sync policies: staff allow-listed, logs incremental, the rest full."""
    return database_policies(FULL_TABLES, LOGS, {STAFF_TABLE: STAFF_COLUMNS})
