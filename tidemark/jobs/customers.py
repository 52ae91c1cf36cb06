"""Customer identity jobs."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import table
from tidemark.operators import customers as ops

log = logging.getLogger(__name__)

# Name of the environment variable holding the pseudonym key of published tables.
PSEUDONYM_KEY_VARIABLE = "TIDEMARK_PSEUDONYM_KEY"


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers sharing a normalised e-mail address."""
    return ops.duplicate_customers(table(spark, root, "tbl_customer"))


SHARED_EMAILS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm,
       list_sort(list(id)) AS ids, count(*) AS customers
FROM tbl_customer WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def mask_customer_pii(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Customers without personal data, with a keyed e-mail pseudonym.

    The key comes from the argument, the environment or the session setting
    ``spark.tidemark.pseudonymKey``.  Without one, a random key is drawn for
    this run: pseudonyms then still match within the output but not across runs.
    """
    key = key or os.environ.get(PSEUDONYM_KEY_VARIABLE) or spark.conf.get(
        "spark.tidemark.pseudonymKey", None)
    if not key:
        log.warning("no pseudonym key configured; pseudonyms are stable within this run only")
        key = secrets.token_hex(32)
    return ops.mask_customers(table(spark, root, "tbl_customer"), key)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One identity per person, linking records that share an e-mail or a phone."""
    return ops.identity_clusters(table(spark, root, "tbl_customer"))


IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
links AS (
  SELECT id, 'e:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS token
  FROM tbl_customer WHERE email IS NOT NULL
  UNION
  SELECT id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 9)
  FROM tbl_customer WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b USING (token)),
reach(id, label) AS (
  SELECT id, id FROM tbl_customer
  UNION
  SELECT e.dst, reach.label FROM reach JOIN edges e ON e.src = reach.id),
labels AS (SELECT id, min(label) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""
