"""Replace, append and keyed inserts into warehouse tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans.load import load_manifest
from tidemark.sinks.landing import land_batch
from tidemark.sinks.warehouse import SchemaMismatch, Warehouse
from tidemark.state.manifests import ManifestEntry

SCHEMA = "id bigint, customer_id bigint, amount decimal(12,2), status string, note string"
SNAPSHOT_A = [(1, 9007199254740993, Decimal("100.10"), "open", None),
              (2, None, Decimal("0.30"), "open", None)]
SNAPSHOT_B = [(1, 9007199254740993, Decimal("100.10"), "paid", "ok"),
              (3, 7, Decimal("5.00"), "open", None), (3, 7, Decimal("5.00"), "open", None)]


def test_replace_adopts_rows_and_keeps_types(spark, work):
    warehouse = Warehouse(spark, work)
    warehouse.replace("t", spark.createDataFrame(SNAPSHOT_A, SCHEMA))
    warehouse.replace("t", spark.createDataFrame(SNAPSHOT_B, SCHEMA))
    rows = sorted(tuple(r) for r in warehouse.read("t").collect())
    assert rows == sorted(SNAPSHOT_B)
    assert warehouse.read("t").schema.simpleString() == \
        spark.createDataFrame([], SCHEMA).schema.simpleString()


def test_failed_replace_keeps_previous_contents(spark, work):
    warehouse = Warehouse(spark, work)
    warehouse.replace("t", spark.createDataFrame(SNAPSHOT_A, SCHEMA))
    failing = spark.createDataFrame(SNAPSHOT_B, SCHEMA).withColumn(
        "amount", F.when(F.col("id") == 3, F.raise_error("source went away"))
        .otherwise(F.col("amount")).cast("decimal(12,2)"))
    with pytest.raises(Exception):
        warehouse.replace("t", failing)
    assert sorted(tuple(r) for r in warehouse.read("t").collect()) == sorted(SNAPSHOT_A)


def test_empty_snapshot_empties_target_and_keeps_schema(spark, work):
    warehouse = Warehouse(spark, work)
    warehouse.replace("t", spark.createDataFrame(SNAPSHOT_A, SCHEMA))
    warehouse.replace("t", spark.createDataFrame([], SCHEMA + ", closed_on date"))
    target = warehouse.read("t")
    assert target.count() == 0
    assert target.columns[-1] == "closed_on"


def test_append_rejects_other_schema_and_keeps_target(spark, work):
    warehouse = Warehouse(spark, work)
    warehouse.append("log", spark.createDataFrame(SNAPSHOT_A, SCHEMA), "a")
    wider = spark.createDataFrame(SNAPSHOT_B, SCHEMA).withColumn("closed_on", F.current_date())
    with pytest.raises(SchemaMismatch):
        warehouse.append("log", wider, "b")
    retyped = spark.createDataFrame(SNAPSHOT_B, SCHEMA).withColumn(
        "amount", F.col("amount").cast("double"))
    with pytest.raises(SchemaMismatch):
        warehouse.append("log", retyped, "b")
    assert warehouse.count("log") == 2


def test_append_keeps_duplicates_and_a_retry_replaces_its_batch(spark, work):
    warehouse = Warehouse(spark, work)
    batch = spark.createDataFrame(SNAPSHOT_B, SCHEMA)
    warehouse.append("log", spark.createDataFrame(SNAPSHOT_A, SCHEMA), "a")
    warehouse.append("log", batch, "b")
    warehouse.append("log", batch, "b")
    assert warehouse.count("log") == 5


def test_failed_reload_keeps_the_batch(spark, work):
    warehouse = Warehouse(spark, work)
    rows = spark.createDataFrame(SNAPSHOT_B, SCHEMA)
    warehouse.append("log", rows, "a")
    failing = rows.withColumn("note", F.when(F.col("id") == 3, F.raise_error("source went away").cast("string"))
                              .otherwise(F.col("note")))
    with pytest.raises(Exception, match="source went away"):
        warehouse.append("log", failing, "a")
    assert warehouse.count("log") == 3
    warehouse.append("log", rows.limit(1), "a")
    assert warehouse.count("log") == 1


def test_loading_a_manifest_again_writes_nothing(spark, work):
    rows, run = spark.createDataFrame(SNAPSHOT_B, SCHEMA), datetime(2024, 1, 15)
    warehouse = Warehouse(spark, f"{work}/warehouse")
    entries = []
    for position, (name, batch_id) in enumerate([("t", None), ("log", "from_start")]):
        landed = land_batch(rows, work, name, run, "r1" if batch_id else None)
        entries.append(ManifestEntry(run_id="r1", run_ts=run, position=position, table_name=name,
                                     mode="incremental" if batch_id else "full", path=landed.path,
                                     incremental=batch_id is not None, batch_id=batch_id, mark=None, row_count=3))
    assert all(load_manifest(spark, entries, warehouse))
    assert load_manifest(spark, entries, warehouse) == [None, None]
    assert warehouse.count("t") == warehouse.count("log") == 3


def test_insert_new_keys_is_idempotent(spark, work):
    warehouse = Warehouse(spark, work)
    first = spark.createDataFrame(SNAPSHOT_A, SCHEMA)
    second = spark.createDataFrame(SNAPSHOT_B, SCHEMA)
    warehouse.insert_new_keys("log", first, "a")
    warehouse.insert_new_keys("log", second, "b")
    warehouse.insert_new_keys("log", second, "b")
    warehouse.insert_new_keys("log", second, "b_again")
    rows = sorted(tuple(r) for r in warehouse.read("log").collect())
    assert [r[0] for r in rows] == [1, 2, 3]
    assert rows[0][3] == "open"
