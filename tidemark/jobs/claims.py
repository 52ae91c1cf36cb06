"""Claim reports from the claim table and its status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import T1, table
from tidemark.operators import claims as ops


def claim_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 status history of every claim."""
    return ops.status_history(table(spark, root, "tbl_claim_status_log"))


_TIMED_LOG = "SELECT DISTINCT * FROM tbl_claim_status_log WHERE created_at IS NOT NULL"

CLAIM_STATUS_INTERVALS_SQL = f"""
WITH r AS ({_TIMED_LOG})
SELECT claim_id, CAST(row_number() OVER w AS INTEGER) AS version, to_status_id AS status_id,
       created_at AS valid_from, lead(created_at) OVER w AS valid_to,
       lead(created_at) OVER w IS NULL AS is_current
FROM r WINDOW w AS (PARTITION BY claim_id ORDER BY created_at, id)
"""


def claim_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Each claim's status from its log compared with the status on the claim row."""
    return ops.current_status_check(table(spark, root, "tbl_claim"),
                                    table(spark, root, "tbl_claim_status_log"))


def _latest_sql(where: str = "") -> str:
    return f"""
SELECT claim_id, to_status_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC, id DESC) AS rn
  FROM ({_TIMED_LOG}) r {where}) WHERE rn = 1"""


CLAIM_STATUS_AGREEMENT_SQL = f"""
WITH l AS ({_latest_sql()})
SELECT c.id AS claim_id, l.to_status_id AS log_status, c.claimstatus_id AS claim_status,
       l.created_at AS changed_at, coalesce(l.to_status_id = c.claimstatus_id, false) AS agrees
FROM tbl_claim c LEFT JOIN l ON l.claim_id = c.id
"""


def claim_status_asof(spark: SparkSession, root: str, as_of: str = T1) -> DataFrame:
    """Every claim's status as it stood at ``as_of``."""
    return ops.status_asof(table(spark, root, "tbl_claim_status_log"),
                           table(spark, root, "tbl_claimstatus"), as_of)


CLAIM_STATUS_AT_T1_SQL = f"""
WITH l AS ({_latest_sql(f"WHERE created_at <= TIMESTAMP '{T1}'")})
SELECT l.claim_id, l.to_status_id AS status_id, s.name AS status_name, l.created_at AS since
FROM l LEFT JOIN tbl_claimstatus s ON s.id = l.to_status_id
"""


def claim_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Closed time spent in each status."""
    return ops.status_durations(table(spark, root, "tbl_claim_status_log"))


STATUS_DURATIONS_SQL = f"""
WITH r AS (SELECT *, lead(created_at) OVER (PARTITION BY claim_id ORDER BY created_at, id) AS nxt
           FROM ({_TIMED_LOG}) t),
d AS (SELECT to_status_id, CAST(floor(date_diff('microsecond', created_at, nxt) / 1000000) AS BIGINT) AS secs
      FROM r WHERE nxt IS NOT NULL)
SELECT to_status_id AS status_id, count(*) AS intervals, CAST(sum(secs) AS BIGINT) AS total_seconds,
       sum(secs) / count(*) AS mean_seconds
FROM d GROUP BY to_status_id
"""


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recorded status transitions with their log rows and claims."""
    return ops.transition_counts(table(spark, root, "tbl_claim_status_log"))


STATUS_TRANSITIONS_SQL = """
SELECT from_status_id, to_status_id, count(DISTINCT id) AS transitions,
       count(DISTINCT claim_id) AS claims
FROM tbl_claim_status_log GROUP BY from_status_id, to_status_id
"""


def org_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Claim counts and amounts rolled up the organisation hierarchy."""
    return ops.hierarchy_rollup(table(spark, root, "tbl_organization"),
                                table(spark, root, "tbl_claim"))


ORGANIZATION_ROLLUP_SQL = """
WITH RECURSIVE
orgs AS (SELECT id, CASE WHEN parent_id IN (SELECT id FROM tbl_organization) THEN parent_id END AS parent
         FROM tbl_organization),
up(org, anc, dist) AS (
  SELECT id, id, 0 FROM orgs
  UNION ALL
  SELECT up.org, o.parent, up.dist + 1 FROM up JOIN orgs o ON o.id = up.anc WHERE o.parent IS NOT NULL),
own AS (SELECT organization_id, count(*) AS n, sum(amount_claimed) AS amt FROM tbl_claim GROUP BY 1),
depth AS (SELECT org, CAST(max(dist) AS INTEGER) AS depth, arg_max(anc, dist) AS root_id FROM up GROUP BY org),
rolled AS (SELECT up.anc AS org, coalesce(sum(own.n), 0) AS total_claims,
                  CAST(coalesce(sum(own.amt), 0) AS DECIMAL(22,2)) AS total_claimed
           FROM up LEFT JOIN own ON own.organization_id = up.org GROUP BY up.anc)
SELECT d.org AS organization_id, d.depth, d.root_id, coalesce(own.n, 0) AS own_claims,
       r.total_claims, r.total_claimed
FROM depth d JOIN rolled r ON r.org = d.org LEFT JOIN own ON own.organization_id = d.org
"""


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile claimed amounts per accident type."""
    return ops.amount_quantiles(table(spark, root, "tbl_claim"))
