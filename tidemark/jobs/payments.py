"""Payment reports from the payments table and the gateway's payment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import table
from tidemark.operators import payments as ops


def payment_latest_event(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's latest gateway event."""
    return ops.latest_event(table(spark, root, "tbl_payment_log"))


_LATEST_EVENT = """
SELECT payment_id, id, event, amount, currency, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY created_at DESC, id DESC) AS rn
  FROM tbl_payment_log WHERE created_at IS NOT NULL) WHERE rn = 1"""

LATEST_PAYMENT_EVENTS_SQL = f"""
WITH l AS ({_LATEST_EVENT}),
n AS (SELECT payment_id, count(DISTINCT id) AS events FROM tbl_payment_log GROUP BY payment_id)
SELECT l.payment_id, l.id AS log_id, l.event, l.amount, l.currency, l.created_at AS event_at,
       n.events
FROM l JOIN n USING (payment_id)
"""


def payment_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose stored status disagrees with the latest gateway event."""
    return ops.status_mismatch(table(spark, root, "tbl_payments"),
                               table(spark, root, "tbl_payment_log"))


PAYMENT_STATUS_DISAGREEMENTS_SQL = f"""
WITH l AS ({_LATEST_EVENT}),
j AS (
  SELECT p.id, p.status AS stored_status,
         CASE l.event WHEN 'succeeded' THEN 'paid' WHEN 'failed' THEN 'failed'
                      WHEN 'refunded' THEN 'refunded' WHEN 'chargeback' THEN 'refunded'
                      WHEN 'initiated' THEN 'pending' WHEN 'authorized' THEN 'pending' END
           AS expected_status,
         l.event AS last_event
  FROM tbl_payments p LEFT JOIN l ON l.payment_id = p.id)
SELECT * FROM j
WHERE expected_status IS NULL
   OR expected_status <> lower(regexp_replace(stored_status, '^\\s+|\\s+$', '', 'g'))
"""


def payment_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Gateway events and exact amounts per day, event and currency."""
    return ops.daily_totals(table(spark, root, "tbl_payment_log"))


PAYMENT_TOTALS_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS day, event,
       upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency,
       count(*) AS events, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
FROM (SELECT DISTINCT * FROM tbl_payment_log) GROUP BY 1, 2, 3
"""
