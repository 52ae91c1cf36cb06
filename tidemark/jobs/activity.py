"""Reports over the staff activity log and the staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import ntz
from tidemark.jobs.common import STAFF_TABLE, T3, table
from tidemark.operators import activity as ops
from tidemark.plans.policies import STAFF_COLUMNS
from tidemark.sources.scans import project_allowlist

_ACTIVITY = "tbl_activity_log"


def activity_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Edits per entity type and changed field, from update details."""
    return ops.field_changes(table(spark, root, _ACTIVITY))


FIELD_EDITS_SQL = """
WITH r AS (SELECT DISTINCT * FROM tbl_activity_log
           WHERE starts_with(action, 'update_') OR action = 'adjust_payment'),
j AS (SELECT entity_type, entity_id, try_cast(detail AS JSON) AS d FROM r),
t AS (SELECT entity_type, entity_id,
        CASE WHEN d IS NULL THEN 'unparsed'
             WHEN json_type(d) = 'OBJECT' AND json_type(d, '$.field') = 'VARCHAR' THEN 'edit' END AS kind,
        CASE WHEN json_type(d) = 'OBJECT' AND json_type(d, '$.field') = 'VARCHAR'
             THEN d ->> '$.field' END AS field,
        json_extract(d, '$.old') IS NOT NULL AND json_extract(d, '$.new') IS NOT NULL
          AND CAST(json_extract(d, '$.old') AS VARCHAR) <> CAST(json_extract(d, '$.new') AS VARCHAR)
          AS differs
      FROM j)
SELECT entity_type, field, count(*) AS edits,
       count(*) FILTER (WHERE kind = 'edit' AND differs) AS changed,
       count(DISTINCT entity_id) AS entities
FROM t WHERE kind IS NOT NULL GROUP BY entity_type, field
"""


def admin_activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each staff member's activity split into sessions."""
    return ops.sessions(table(spark, root, _ACTIVITY), gap_minutes)


ADMIN_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT id, admin_id, action, created_at FROM tbl_activity_log
           WHERE created_at IS NOT NULL AND admin_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR date_diff('microsecond', lag(created_at) OVER w, created_at) > 1800000000
                     THEN 1 ELSE 0 END AS starts
      FROM r WINDOW w AS (PARTITION BY admin_id ORDER BY created_at)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY admin_id ORDER BY created_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT admin_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS events, count(DISTINCT action) AS distinct_actions
FROM n GROUP BY admin_id, k
"""


def activity_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per organisation in one-hour windows sliding every fifteen minutes."""
    return ops.sliding_counts(table(spark, root, _ACTIVITY))


SLIDING_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT id, organization_id, created_at FROM tbl_activity_log
           WHERE created_at IS NOT NULL),
w AS (SELECT organization_id,
             time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(CAST(k * 15 AS BIGINT)) AS window_start
      FROM r, range(4) t(k))
SELECT organization_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS events
FROM w GROUP BY organization_id, window_start
"""


def top_active_admins(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten most active staff accounts of each month."""
    return ops.top_admins_by_month(table(spark, root, _ACTIVITY), top)


MONTHLY_TOP_ADMINS_SQL = """
WITH r AS (SELECT DISTINCT id, admin_id, created_at FROM tbl_activity_log
           WHERE created_at IS NOT NULL AND admin_id IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, admin_id, count(*) AS events
      FROM r GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY events DESC, admin_id) AS INTEGER)
                AS rank FROM c)
SELECT month, rank, admin_id, events FROM k WHERE rank <= 10
"""


def hot_entity_report(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The hundred entities touched by the most logged actions."""
    return ops.hot_entities(table(spark, root, _ACTIVITY), top)


HOTTEST_ENTITIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM tbl_activity_log WHERE entity_id IS NOT NULL),
s AS (SELECT entity_type, entity_id, count(*) AS events, count(DISTINCT admin_id) AS admins,
             min(created_at) AS first_seen, max(created_at) AS last_seen
      FROM r GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY events DESC, entity_type, entity_id) AS INTEGER) AS rank,
       entity_type, entity_id, events, admins, first_seen, last_seen
FROM s ORDER BY events DESC, entity_type, entity_id LIMIT 100
"""


def approx_distinct_daily(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Daily rows with estimated distinct staff and entities."""
    return ops.approx_distinct_daily(table(spark, root, _ACTIVITY), lg_config_k)


def approx_heavy_entities(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Entities receiving at least half a percent of all logged actions."""
    return ops.heavy_entities(table(spark, root, _ACTIVITY), share)


HEAVY_ENTITIES_SQL = """
WITH r AS (SELECT entity_type, entity_id FROM tbl_activity_log WHERE entity_id IS NOT NULL)
SELECT entity_type, entity_id, count(*) AS events FROM r GROUP BY 1, 2
HAVING count(*) >= 0.005 * (SELECT count(*) FROM r)
"""


def sample_rows_for_review(spark: SparkSession, root: str, fraction: float = 0.05,
                           seed: int = 20240630) -> DataFrame:
    """A repeatable sample of each action's rows for manual review."""
    return ops.stratified_sample(table(spark, root, _ACTIVITY), fraction, seed)


def staff_last_login(spark: SparkSession, root: str, as_of: str = T3) -> DataFrame:
    """Staff, active and dormant accounts per organisation, from allow-listed columns."""
    staff = project_allowlist(table(spark, root, STAFF_TABLE), STAFF_COLUMNS)
    active = F.coalesce(F.col("isActive"), F.lit(False))
    cutoff = ntz(as_of) - F.expr("INTERVAL 90 DAYS")
    dormant = active & (F.col("last_login").isNull() | (F.col("last_login") < cutoff))
    return staff.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("staff"), F.sum(active.cast("long")).alias("active"),
        F.max("last_login").alias("last_login"), F.sum(dormant.cast("long")).alias("dormant"))


STAFF_LOGINS_SQL = f"""
SELECT organization_id, count(*) AS staff, count(*) FILTER (WHERE isActive) AS active,
       max(last_login) AS last_login,
       count(*) FILTER (WHERE isActive AND (last_login IS NULL
                        OR last_login < TIMESTAMP '{T3}' - INTERVAL 90 DAY)) AS dormant
FROM tbl_admin GROUP BY organization_id
"""
