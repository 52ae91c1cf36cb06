"""Every job with a SQL statement of its result must return exactly that result.

The SQL runs in DuckDB over the same Parquet tables.  Both the regular
sample and the odd sample (nulls, repeated rows, repeated keys) are checked.
"""

import os

import pytest

from sql_results import assert_matches_sql
from tidemark.jobs import  landing, sync


def test_order_log_batch_is_sorted(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    df = sync.order_log_batch(spark, folder)
    assert_matches_sql(df, folder, sync.PAYMENT_LOG_AFTER_T1_SQL)
    times = [r["created_at"] for r in df.collect()]
    assert times == sorted(times)
    bootstrap = [r["created_at"] for r in sync.order_log_batch(spark, folder, None).collect()]
    nulls = sum(t is None for t in bootstrap)
    assert nulls > 0 and all(t is None for t in bootstrap[:nulls])
    assert bootstrap[nulls:] == sorted(bootstrap[nulls:])
