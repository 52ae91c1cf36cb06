"""Payments reconciled with the gateway's payment log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import one_row_per_id

# Payment status implied by a gateway event.
EVENT_STATUS = {
    "succeeded": "paid",
    "failed": "failed",
    "refunded": "refunded",
    "chargeback": "refunded",
    "initiated": "pending",
    "authorized": "pending",
}


def expected_status(event):
    mapping = F.create_map(*[F.lit(x) for pair in EVENT_STATUS.items() for x in pair])
    return mapping[event]


def latest_event(payment_log: DataFrame) -> DataFrame:
    """Each payment's latest gateway event (greatest time, then id) and its event count.

    One aggregation per payment: the latest row is a mergeable ``max_by`` over
    rows with a time, and ``events`` counts distinct log ids, times or not.
    """
    order = F.when(F.col("created_at").isNotNull(), F.struct("created_at", "id"))
    picked = F.struct("id", "event", "amount", "currency", "created_at")
    return (payment_log.groupBy("payment_id")
            .agg(F.max_by(picked, order).alias("_last"), F.count_distinct("id").alias("events"))
            .where(F.col("_last").isNotNull())
            .select("payment_id", F.col("_last.id").alias("log_id"),
                    F.col("_last.event").alias("event"), F.col("_last.amount").alias("amount"),
                    F.col("_last.currency").alias("currency"),
                    F.col("_last.created_at").alias("event_at"), "events"))


def status_mismatch(payments: DataFrame, payment_log: DataFrame) -> DataFrame:
    """Payments whose stored status disagrees with their latest event, or that have none."""
    last = latest_event(payment_log).select("payment_id", F.col("event").alias("last_event"))
    joined = (payments.select("id", F.col("status").alias("stored_status"))
              .join(last, F.col("id") == F.col("payment_id"), "left")
              .withColumn("expected_status", expected_status(F.col("last_event"))))
    stored = F.lower(F.regexp_replace(F.col("stored_status"), r"^\s+|\s+$", ""))
    return (joined.where(F.col("expected_status").isNull()
                         | (F.col("expected_status") != stored)
                         | F.col("stored_status").isNull())
            .select("id", "stored_status", "expected_status", "last_event"))


def daily_totals(payment_log: DataFrame) -> DataFrame:
    """Events and exact decimal amounts per day, event and normalised currency."""
    rows = one_row_per_id(payment_log)
    currency = F.upper(F.regexp_replace(F.col("currency"), r"^\s+|\s+$", ""))
    return (rows.groupBy(F.to_date("created_at").alias("day"), "event",
                         currency.alias("currency"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("amount").cast("decimal(22,2)").alias("amount_total")))
