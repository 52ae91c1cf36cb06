"""Stored copies of a table: switching files, published names, erasure, history, and local times."""

import json
import os
import subprocess
import sys
from collections import Counter
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.functions.times import local_bound
from tidemark.operators.history import snapshot_history
from tidemark.plans.erasure import erase_copy, erase_everywhere
from tidemark.plans.policies import TableSpec
from tidemark.plans.recovery import rebuild_log_target
from tidemark.plans.sync import SyncLayout, sync_database
from tidemark.sinks.landing import compact_folder, land_batch
from tidemark.sinks.names import PublishedTables
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.database import SourceDatabase
from tidemark.sources.landed import landed_dates, read_landed, read_landed_range
from tidemark.sources.scans import log_delta
from tidemark.state import contents


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_readers_see_old_or_new_files_at_every_step(spark, work, monkeypatch):
    batch = land_batch(spark.range(10).repartition(4), work, "t", "2024-01-01")
    seen = []
    for step in ("create_text", "remove_own"):
        real = getattr(fs, step)

        def watched(*args, real=real):
            seen.append(ids(read_landed(spark, batch.path)))
            result = real(*args)
            seen.append(ids(read_landed(spark, batch.path)))
            return result

        monkeypatch.setattr(fs, step, watched)
    land_batch(spark.range(100, 103), work, "t", "2024-01-01")
    old, new = list(range(10)), [100, 101, 102]
    assert len(seen) == 2 * 2 + 2 * 4 and seen == [old] * 3 + [new] * 9
    assert ids(spark.read.parquet(batch.path, recursiveFileLookup=True)) == new


def test_an_unfinished_list_is_passed_over_and_blocks_no_later_one(spark, work):
    batch = land_batch(spark.range(3), work, "t", "2024-01-01")
    with open(f"{batch.path}/_current-00000001.json", "w") as handle:
        handle.write('{"files": ["fil')
    assert ids(read_landed(spark, batch.path)) == [0, 1, 2]
    compact_folder(spark, batch.path, 1 << 30)
    assert ids(read_landed(spark, batch.path)) == [0, 1, 2]
    assert json.load(open(f"{batch.path}/_current-00000003.json"))["with"] is None


def test_files_of_earlier_runs_are_reported_and_stay(spark, work, monkeypatch):
    batch = land_batch(spark.range(20).repartition(3), work, "t", "2024-01-01")
    monkeypatch.setattr(fs, "_own", set())
    left = compact_folder(spark, batch.path, 1 << 30)["left"]
    assert len(left) == 3 and all(os.path.exists(path.removeprefix("file:")) for path in left)
    assert ids(read_landed(spark, batch.path)) == list(range(20))


def test_two_writers_of_one_folder_do_not_overwrite_each_other(spark, work):
    batch = land_batch(spark.range(3), work, "t", "2024-01-01")
    first, second = (contents.prepare(spark, batch.path, spark.range(n)) for n in (5, 6))
    contents.switch(spark, [first])
    with pytest.raises(Exception, match="exist"):
        contents.switch(spark, [second])
    assert ids(read_landed(spark, batch.path)) == list(range(5))


def test_names_follow_their_tables_and_come_back_in_a_later_session(spark, work):
    warehouse = Warehouse(spark, f"{work}/warehouse")
    names = PublishedTables(warehouse, "published_test")
    warehouse.replace("things", spark.range(3))
    names.publish("things")
    running = spark.table("published_test.things")
    warehouse.replace("things", spark.range(5).selectExpr("id", "'new' AS note"))
    assert ids(spark.table("published_test.things")) == [0, 1, 2]  # until the switch
    names.publish("things")
    assert ids(running) == [0, 1, 2]
    assert spark.table("published_test.things").columns == ["id", "note"]
    for batch in ("a", "b"):
        warehouse.append("log", spark.range(2), batch)
        names.publish("log")
    assert ids(spark.sql("SELECT * FROM published_test.log")) == [0, 0, 1, 1]
    code = ("import sys; from tidemark.session import build_session; from tidemark.sinks import PublishedTables, Warehouse\n"
            "spark = build_session('later', 'local[1]')\n"
            "print(PublishedTables(Warehouse(spark, sys.argv[1]), 'later').publish_all())\n"
            "print('rows', spark.table('later.things').count(), spark.table('later.log').count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code, f"{work}/warehouse"], capture_output=True, text=True, timeout=120,
                          cwd=work, env={**os.environ, "PYTHONPATH": root})
    assert "rows 5 4" in done.stdout, done.stderr[-2000:]


def test_rebuilding_replaces_a_damaged_batch(spark, work):
    start = datetime(2024, 1, 1)
    rows = [(k, start + timedelta(hours=k)) for k in range(40)]
    spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz").write.parquet(f"{work}/db/events.parquet")
    layout, source = SyncLayout(f"{work}/sync"), SourceDatabase.parquet(spark, f"{work}/db")
    for hours in (10, 50):
        sync_database(spark, source, [TableSpec("events", "incremental")], layout, start + timedelta(hours=hours))
    folder = layout.warehouse(spark).folders("events")[0].removeprefix("file:")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.remove(f"{folder}/{name}")
    assert ids(rebuild_log_target(spark, layout, "events")) == list(range(40))


def test_erasing_rewrites_only_files_with_requested_rows(spark, work):
    layout = SyncLayout(f"{work}/sync")
    rows = spark.range(100).selectExpr("id", "concat('name', id) AS name", "CAST(NULL AS string) AS note")
    batch = land_batch(rows.repartitionByRange(5, "id"), layout.landing, "people", "2024-01-01")
    land_batch(rows.where("id < 50"), layout.landing, "people", "2024-01-02")
    layout.warehouse(spark).replace("people", rows)
    before = {f.path: f.modification_time_ms for f in contents.current_files(spark, batch.path)}
    keys = spark.createDataFrame([(3,), (3,), (77,), (1000,), (None,)], "customer bigint")
    found = sorted(map(tuple, erase_everywhere(spark, layout, "people", keys, "id").collect()), key=str)
    assert found == [("people", "landed", date(2024, 1, 1), 2, 98, []), ("people", "landed", date(2024, 1, 2), 1, 49, []),
                     ("people", "target", None, 2, 98, [])]
    after = {f.path: f.modification_time_ms for f in contents.current_files(spark, batch.path)}
    assert len(set(before.items()) & set(after.items())) == 3
    assert ids(read_landed(spark, batch.path)) == [k for k in range(100) if k not in (3, 77)]
    stored = [os.path.join(top, name) for top, _, names in os.walk(work) for name in names if name.endswith(".parquet")]
    assert not set(ids(spark.read.parquet(*stored))) & {3, 77}
    assert all(r["erased"] == 0 for r in erase_everywhere(spark, layout, "people", keys, "id").collect())


def test_clearing_a_column_switches_all_batches_at_once(spark, work, monkeypatch):
    warehouse = Warehouse(spark, work)
    rows = [(1, "customer", "secret"), (2, "customer", None), (1, "claim", "kept"), (1, "customer", "secret"), (None, "customer", "kept")]
    log = spark.createDataFrame(rows, "entity bigint, kind string, detail string")
    for batch in ("a", "b"):
        warehouse.append("log", log, batch)
    seen, real = [], fs.create_text

    def watched(*args):
        real(*args)
        seen.append(warehouse.read("log").where("detail = 'secret'").count())

    monkeypatch.setattr(fs, "create_text", watched)
    keys = spark.createDataFrame([(1,), (2,)], "id bigint")
    found = erase_copy(spark, warehouse.folders("log"), keys, "entity", F.col("kind") == "customer", clear="detail")
    assert found == {"erased": 4, "row_count": 10, "left": []} and seen == [4, 4, 4, 4, 0]
    expected = [(a, b, None if c == "secret" else c) for a, b, c in rows] * 2
    assert Counter(map(tuple, warehouse.read("log").collect())) == Counter(expected)


def test_rows_that_cannot_be_meant_do_not_meet_in_one_task(spark, work):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "IF(id % 100 = 0, 'customer', 'claim') AS kind", "id AS entity", "'x' AS detail")
    folder = land_batch(rows, work, "log", "2024-01-01", "a").path
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        erase_copy(spark, [folder], rows.select("id"), "entity", F.col("kind") == "customer")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    left = read_landed(spark, folder)
    # Each task writes one file.
    sizes = [r["count"] for r in left.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert sum(sizes) == 3960 and max(sizes) < 1000


def test_history_gives_back_every_snapshot(spark, work):
    days = [date(2024, 1, k) for k in (1, 2, 5, 9)]
    snapshots = {days[0]: [(1, "a"), (2, None), (3, "x")], days[1]: [(1, "b"), (2, None)], days[2]: [(1, "a"), (3, "x")],
                 days[3]: [(1, "a"), (2, None), (3, "X"), (4, "new")]}
    for day, rows in snapshots.items():
        land_batch(spark.createDataFrame(rows, "id bigint, value string"), work, "t", day)
    root = f"{work}/raw/t"
    found = snapshot_history(read_landed_range(spark, root, days[0], days[-1]), landed_dates(spark, root)).collect()
    for day, rows in snapshots.items():
        held = [(r.id, r.value) for r in found if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]
        assert Counter(held) == Counter(rows)
    assert len(found) == 9 and (1, "a", days[2], None) in map(tuple, found) and (2, None, days[0], days[2]) in map(tuple, found)


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin", "Australia/Lord_Howe", "Asia/Kolkata"])
@pytest.mark.parametrize("change", ["2024-03-10 07:00", "2024-11-03 06:00", "2024-03-31 01:00", "2024-10-27 01:00",
                                    "2024-04-06 15:00", "2024-10-05 15:30"])
def test_runs_around_clock_changes_read_each_local_row_once(spark, zone, change):
    """A row is committed at a true time, stored in local time, and must reach a later run exactly once."""
    start = datetime.fromisoformat(change) - timedelta(hours=3)
    true = [start + timedelta(minutes=10 * k, seconds=k % 2) for k in range(36)]
    stored = [t.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo(zone)).replace(tzinfo=None, fold=0) for t in true]
    runs = [start + timedelta(minutes=25 * k) for k in range(20)]
    reads, mark = Counter(), None
    for run in runs:
        bounds = [local_bound(moment, zone) if moment else None for moment in (mark, run)]
        for k, (committed, local) in enumerate(zip(true, stored)):
            past = [b is not None and (local <= b[0] if b[1] else local < b[0]) for b in bounds]
            if committed <= run and past[1] and not past[0]:
                reads[k] += 1
        mark = run
    assert reads == Counter(range(36))


def test_local_bounds_reach_the_source_as_filters(spark, work):
    spark.createDataFrame([(datetime(2024, 1, 1, 12),)], "created_at timestamp_ntz").write.parquet(f"{work}/t")
    delta = log_delta(spark.read.parquet(f"{work}/t"), "created_at", "2024-01-01 08:00", "2024-01-01 09:00", "Africa/Nairobi")
    plan = delta._jdf.queryExecution().toString()
    assert "GreaterThan(created_at,2024-01-01T11:00)" in plan and "LessThanOrEqual(created_at,2024" in plan
    assert delta.count() == 1
