"""Streaming jobs resume from saved progress and never count a row twice."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.streaming import jobs as streams

SCHEMA = ("id bigint, claim_id bigint, to_status_id bigint, event string, currency string, "
          "amount decimal(12,2), action string, created_at timestamp_ntz")
BASE = datetime(2024, 1, 1, 10, 0, 0)


def rows(ids, hours=0):
    return [(i, i % 3, i % 4, "succeeded" if i % 2 else "failed", " kes" if i % 5 else "KES",
             None if i % 7 == 0 else Decimal(i), "view", BASE + timedelta(hours=hours, minutes=i))
            for i in ids]


def drop(spark, folder, name, data):
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{folder}/{name}")


def test_append_resumes_and_stops_when_done(spark, work):
    schema = spark.createDataFrame([], SCHEMA).schema
    incoming, target, cp = f"{work}/in", f"{work}/out", f"{work}/cp"
    drop(spark, incoming, "d1", rows(range(10)))
    streams.append_files(spark, f"{incoming}/*", schema, target, cp)
    assert spark.read.parquet(target).count() == 10
    drop(spark, incoming, "d2", rows(range(10, 15)) + rows([3]))
    streams.append_files(spark, f"{incoming}/*", schema, target, cp)
    streams.append_files(spark, f"{incoming}/*", schema, target, cp)
    assert spark.read.parquet(target).count() == 16


def test_dedup_and_running_totals_count_each_id_once(spark, work):
    schema = spark.createDataFrame([], SCHEMA).schema
    incoming = f"{work}/in"
    first, second = rows(range(20)), rows(range(15, 30)) + rows([1, 2], hours=0)
    drop(spark, incoming, "d1", first)

    def run():
        streams.dedup_stream(spark, f"{incoming}/*", schema, f"{work}/dedup", f"{work}/cp1")
        streams.activity_hourly(spark, f"{incoming}/*", schema, f"{work}/hourly", f"{work}/cp2")
        streams.payment_totals(spark, f"{incoming}/*", schema, f"{work}/pay", f"{work}/cp3")
        streams.status_counts(spark, f"{incoming}/*", schema, f"{work}/status", f"{work}/cp4")

    run()
    drop(spark, incoming, "d2", second)
    run()
    run()
    assert sorted(r["id"] for r in spark.read.parquet(f"{work}/dedup").collect()) == list(range(30))
    hourly = streams.hourly_result(spark, f"{work}/hourly")
    assert hourly.agg(F.sum("events")).first()[0] == 30
    expected_paid = [i for i in range(30) if i % 2]
    totals = streams.payment_totals_result(spark, f"{work}/pay").collect()
    assert {r["currency"] for r in totals} == {"KES"}
    assert sum(r["payments"] for r in totals) == len(expected_paid)
    assert sum(r["amount_total"] for r in totals) == sum(i for i in expected_paid if i % 7)
    counts = {r["status_id"]: r["claims"] for r in
              streams.status_counts_result(spark, f"{work}/status").collect()}
    assert sum(counts.values()) == 3


def test_ids_are_kept_on_disk_whatever_the_session_uses(spark, work):
    name = "spark.sql.streaming.stateStore.providerClass"
    memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    schema, before = spark.createDataFrame([], SCHEMA).schema, spark.conf.get(name)
    drop(spark, f"{work}/in", "d1", rows(range(10)))
    try:
        spark.conf.set(name, memory)
        streams.activity_hourly(spark, f"{work}/in/*", schema, f"{work}/hourly", f"{work}/cp")
        assert spark.conf.get(name) == memory
    finally:
        spark.conf.set(name, before)
    with open(f"{work}/cp/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert streams.hourly_result(spark, f"{work}/hourly").agg(F.sum("events")).first()[0] == 10
