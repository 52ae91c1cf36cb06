"""Runs that fail partway and are rerun leave the targets equal to the source."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.plans import recovery
from tidemark.plans.policies import TableSpec
from tidemark.plans.sync import SyncLayout, sync_database
from tidemark.sinks import warehouse as warehouse_module
from tidemark.sources.database import SourceDatabase
from tidemark.sources.scans import log_delta

BASE = datetime(2024, 1, 1)
SCHEMA = "id bigint, created_at timestamp_ntz, note string"


def make_source(spark, work):
    log = [(i, None if i % 17 == 0 else BASE + timedelta(hours=i % 50, seconds=i % 3), f"n{i}")
           for i in range(200)]
    log += log[:5]  # repeated rows, as retried inserts leave them
    spark.createDataFrame(log, SCHEMA).write.parquet(f"{work}/db/events.parquet")
    spark.createDataFrame([(i, BASE, "x") for i in range(30)], SCHEMA).write.parquet(
        f"{work}/db/things.parquet")
    return SourceDatabase.parquet(spark, f"{work}/db"), log


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_load_then_rerun(spark, work, monkeypatch):
    source, log = make_source(spark, work)
    layout = SyncLayout(f"{work}/sync")
    specs = [TableSpec("things"), TableSpec("events", "incremental")]
    original_append = warehouse_module.Warehouse.append

    def broken_append(*args):
        raise OSError("storage unavailable")

    monkeypatch.setattr(warehouse_module.Warehouse, "append", broken_append)
    with pytest.raises(OSError):
        sync_database(spark, source, specs, layout, BASE + timedelta(hours=20))
    monkeypatch.setattr(warehouse_module.Warehouse, "append", original_append)
    sync_database(spark, source, specs, layout, BASE + timedelta(hours=20))
    sync_database(spark, source, specs, layout, BASE + timedelta(days=5))
    target = layout.warehouse(spark).read("events")
    assert rows(target) == sorted(log)
    assert layout.warehouse(spark).count("things") == 30


def test_rebuild_refuses_a_gap(spark, work):
    source, _ = make_source(spark, work)
    layout = SyncLayout(f"{work}/sync")
    spec = [TableSpec("events", "incremental")]
    for hours in (10, 20, 30):
        sync_database(spark, source, spec, layout, BASE + timedelta(hours=hours))
    manifests = layout.manifest_store(spark)
    kept = manifests.read().where("batch_id != 'from_20240101100000'")
    layout_gap = SyncLayout(f"{work}/gap")
    kept.coalesce(1).write.parquet(f"{layout_gap.manifests}/run=all")
    with pytest.raises(ValueError):
        recovery.batches_to_replay(layout_gap.manifest_store(spark), "events")


def test_rebuild_finds_batches_given_a_qualified_root_with_a_space(spark, work):
    source, log = make_source(spark, work)
    layout = SyncLayout(f"file://{work}/sync root")
    spec = [TableSpec("events", "incremental")]
    for hours in (10, 30, 24 * 5):
        sync_database(spark, source, spec, layout, BASE + timedelta(hours=hours))
    rebuilt = recovery.rebuild_log_target(spark, layout, "events")
    assert rows(rebuilt) == sorted(log)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=4, unique=True))
def test_bounded_deltas_read_each_row_once(spark, cuts):
    times = [BASE + timedelta(hours=h) for h in sorted(cuts)]
    data = [(i, None if i % 11 == 0 else BASE + timedelta(hours=i % 60), "r") for i in range(120)]
    df = spark.createDataFrame(data, SCHEMA)
    seen, mark = [], None
    for t in times:
        seen += [r["id"] for r in log_delta(df, "created_at", mark, t).collect()]
        mark = t
    expected = [i for i, c, _ in data if c is None or c <= times[-1]]
    assert sorted(seen) == sorted(expected)


def test_unfinished_run_is_detected(spark, work):
    from tidemark.plans.sync import unfinished_runs

    source, _ = make_source(spark, work)
    layout = SyncLayout(f"{work}/sync")
    spec = [TableSpec("events", "incremental")]
    sync_database(spark, source, spec, layout, BASE + timedelta(hours=10))
    with pytest.raises(RuntimeError):
        sync_database(spark, source, spec, layout, BASE + timedelta(hours=20),
                      fail_before_watermark={"events"})
    pending = unfinished_runs(spark, layout, ["events"]).collect()
    assert [(r["table_name"], r["batch_id"]) for r in pending] == [("events", "from_20240101100000")]


def test_command_line_sync(spark, work):
    from tidemark.__main__ import main

    make_source(spark, work)
    assert main(["sync", "--source", f"{work}/db", "--root", f"{work}/cli",
                 "--run-ts", "2024-01-05 00:00:00", "--full", "things",
                 "--incremental", "events"]) == 0
    warehouse = SyncLayout(f"{work}/cli").warehouse(spark)
    assert warehouse.count("things") == 30 and warehouse.count("events") == 205


def test_empty_delta_and_empty_table(spark, work):
    from tidemark import fs

    source, _ = make_source(spark, work)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{work}/db/nothing.parquet")
    layout = SyncLayout(f"{work}/sync")
    specs = [TableSpec("nothing"), TableSpec("events", "incremental")]
    sync_database(spark, source, specs, layout, BASE + timedelta(days=5))
    versions_before = layout.watermark_store(spark).versions().count()
    manifest = sync_database(spark, source, specs, layout, BASE + timedelta(days=6)).collect()
    # The empty table is still landed and loaded; the log had nothing new.
    assert [(r["table_name"], r["row_count"]) for r in manifest] == [("nothing", 0)]
    assert layout.watermark_store(spark).versions().count() == versions_before
    assert fs.list_dir(spark, f"{layout.landing}/raw/events/ingest_date=2024-01-07") == []
    target = layout.warehouse(spark).read("nothing")
    assert target.count() == 0 and target.columns == ["id", "created_at", "note"]
