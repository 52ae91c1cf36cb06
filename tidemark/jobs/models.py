"""Models over the synced logs and payments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import LOGS, table
from tidemark.operators import models as ops

log = logging.getLogger(__name__)


def volume_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume of each log against its weekday-and-trend model, with flagged days."""
    return ops.volume_anomalies({name: table(spark, root, name) for name in LOGS})


def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with a gateway event scored by a classifier of "ends failed"; the held-out AUC is logged."""
    _, scored, auc = ops.train_failure_model(table(spark, root, "tbl_payments"),
                                             table(spark, root, "tbl_payment_log"))
    log.info("payment failure model: held-out AUC %.3f", auc)
    return scored
