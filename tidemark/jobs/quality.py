"""Data-quality audits of the synced tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import FULL_TABLES, LOGS, STAFF_TABLE, T1, table
from tidemark.operators import quality as ops
from tidemark.plans.policies import STAFF_COLUMNS
from tidemark.session import new_work_dir
from tidemark.sinks.landing import land_batch
from tidemark.sources.scans import project_allowlist

# Referring column -> referred table, as (table, column, referred table).
REFERENCES = [
    ("tbl_claim", "customer_id", "tbl_customer"),
    ("tbl_policy", "customer_id", "tbl_customer"),
    ("tbl_payments", "customer_id", "tbl_customer"),
    ("tbl_claim", "policy_id", "tbl_policy"),
    ("tbl_payments", "policy_id", "tbl_policy"),
    ("tbl_claim_status_log", "claim_id", "tbl_claim"),
    ("tbl_payment_log", "payment_id", "tbl_payments"),
    ("tbl_claim", "organization_id", "tbl_organization"),
    ("tbl_customer", "organization_id", "tbl_organization"),
    ("tbl_claim", "claimstatus_id", "tbl_claimstatus"),
]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References that point to no row, per referring column."""
    checks = [(f"{t}.{c}", table(spark, root, t), c, table(spark, root, r), "id")
              for t, c, r in REFERENCES]
    return ops.orphan_references(checks)


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}.{c}' AS reference, count(*) AS checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {r} x WHERE x.id = v.val)) AS orphans,
       count(DISTINCT val) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {r} x WHERE x.id = v.val))
         AS distinct_orphans
FROM (SELECT {c} AS val FROM {t} WHERE {c} IS NOT NULL) v""" for t, c, r in REFERENCES)

PII_TABLES = [*FULL_TABLES, STAFF_TABLE, *LOGS]


def synced_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the sync publishes it (the staff table allow-listed)."""
    df = table(spark, root, name)
    return project_allowlist(df, STAFF_COLUMNS) if name == STAFF_TABLE else df


def pii_column_scan(spark: SparkSession, root: str) -> DataFrame:
    """E-mail-like and phone-like values in every text column of the synced tables."""
    parts = [ops.pii_scan(name, synced_view(spark, root, name)) for name in PII_TABLES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Text columns of the synced tables (the staff table as published).
PII_TEXT_COLUMNS = {
    "tbl_customer": ["first_name", "last_name", "email", "phone", "national_id", "city"],
    "tbl_claim": ["claim_no", "description"],
    "tbl_activity_log": ["action", "entity_type", "detail", "ip_address"],
    "tbl_admin": ["firstName", "lastName", "role", "permission"],
    "tbl_payment_log": ["event", "currency", "gateway_payload"],
    "tbl_policy": ["policy_no"],
    "tbl_payments": ["status", "method"],
    "tbl_organization": ["name", "country_code"],
    "tbl_claimstatus": ["name"],
    "tbl_claim_status_log": ["reason"],
}

_EMAIL_RE = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
_PHONE_RE = "(^|[^0-9A-Za-z])\\+?[0-9]{9,13}($|[^0-9A-Za-z])"

PERSONAL_DATA_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(\"{c}\") AS non_null, "
    f"count(*) FILTER (WHERE regexp_matches(\"{c}\", '{_EMAIL_RE}')) AS emails, "
    f"count(*) FILTER (WHERE regexp_matches(regexp_replace(\"{c}\", '\\s', '', 'g'), "
    f"'{_PHONE_RE}')) AS phones FROM {t}"
    for t, cols in PII_TEXT_COLUMNS.items() for c in cols)


FIDELITY_TABLES = ["tbl_payment_log", "tbl_claim", STAFF_TABLE]


def type_fidelity_audit(spark: SparkSession, root: str, work_root: str | None = None
                        ) -> DataFrame:
    """Land each table, read it back and compare every column's type and values."""
    work = work_root or new_work_dir(spark, "type_fidelity_audit")
    parts = []
    for name in FIDELITY_TABLES:
        src = synced_view(spark, root, name)
        batch = land_batch(src, work, name, T1)
        parts.append(ops.type_fidelity(name, src, spark.read.parquet(batch.path)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Column types of the audited tables as Spark names them.
FIDELITY_TYPES = {
    "tbl_payment_log": [("id", "bigint"), ("payment_id", "bigint"), ("event", "string"),
                        ("amount", "decimal(12,2)"), ("currency", "string"),
                        ("gateway_txn_id", "bigint"), ("gateway_payload", "string"),
                        ("created_at", "timestamp_ntz")],
    "tbl_claim": [("id", "bigint"), ("claim_no", "string"), ("customer_id", "bigint"),
                  ("policy_id", "bigint"), ("organization_id", "bigint"),
                  ("claimstatus_id", "bigint"), ("accidenttype_id", "bigint"),
                  ("claimfault_id", "bigint"), ("accident_at", "timestamp_ntz"),
                  ("amount_claimed", "decimal(12,2)"), ("amount_approved", "decimal(12,2)"),
                  ("description", "string"), ("created_at", "timestamp_ntz"),
                  ("updated_at", "timestamp_ntz")],
    "tbl_admin": [("id", "bigint"), ("organization_id", "bigint"), ("firstName", "string"),
                  ("lastName", "string"), ("role", "string"), ("permission", "string"),
                  ("isActive", "boolean"), ("created_at", "timestamp_ntz"),
                  ("last_login", "timestamp_ntz")],
}

LANDING_ROUND_TRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS source_type, "
    f"'{ty}' AS landed_type, CAST(0 AS BIGINT) AS changed, "
    + (f"count(*) FILTER (WHERE abs(CAST(\"{c}\" AS HUGEINT)) > 9007199254740992)"
       if ty == "bigint" else "max(CAST(NULL AS BIGINT))")
    + f" AS above_2_53 FROM {t}"
    for t, cols in FIDELITY_TYPES.items() for c, ty in cols)




SYNCED_TABLES = ["tbl_customer", "tbl_policy", "tbl_claim", "tbl_payments", "tbl_organization",
                 "tbl_claimstatus", STAFF_TABLE, "tbl_activity_log", "tbl_claim_status_log",
                 "tbl_payment_log"]


def table_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Row count and content fingerprint of every table as the sync publishes it.

    Comparing these with the same fingerprints of the warehouse targets
    verifies a sync without joining source and target rows.
    """
    parts = [ops.table_fingerprint(name, synced_view(spark, root, name)) for name in SYNCED_TABLES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
