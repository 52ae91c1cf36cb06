"""Old versions go after the grace period; tables and running readers keep their rows."""

import os
from datetime import timedelta

from tidemark import fs
from tidemark.plans.cleanup import remove_old_versions
from tidemark.plans.policies import TableSpec
from tidemark.plans.sync import SyncLayout, sync_database
from tidemark.sources.database import SourceDatabase


def _synced(spark, work, days):
    spark.sql("SELECT id, TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(cast(id AS int)) AS created_at "
              "FROM range(9)").write.parquet(f"{work}/db/log.parquet")
    spark.range(5).write.parquet(f"{work}/db/t.parquet")
    layout = SyncLayout(f"{work}/lake")
    specs = [TableSpec("t"), TableSpec("log", "incremental")]
    for day in days:
        sync_database(spark, SourceDatabase.parquet(spark, f"{work}/db"), specs, layout, f"2024-01-{day:02d}")
    return layout


def _states(df):
    return {(r["table_name"], r["run_ts"].day): (r["row_count"], r["state"], r["due"], r["removed"]) for r in df.collect()}


def test_only_versions_replaced_before_the_grace_period_go(spark, work):
    layout = _synced(spark, work, (2, 4, 8))
    warehouse = layout.warehouse(spark)
    reader = warehouse.read("t")  # started on the newest version
    got = _states(remove_old_versions(spark, layout, "2024-01-09", timedelta(days=5)))
    assert got == {("t", 2): (5, "replaced", True, True), ("t", 4): (5, "replaced", False, False),
                   ("t", 8): (5, "current", False, False), ("log", 2): (1, "current", False, False),
                   ("log", 4): (2, "current", False, False), ("log", 8): (4, "current", False, False)}
    assert reader.count() == 5 and warehouse.count("t") == 5 and warehouse.count("log") == 7
    assert len(warehouse.writings("t")) == 2
    # Nothing more is due until the grace period of the next one ends.
    assert ("t", 2) not in _states(remove_old_versions(spark, layout, "2024-01-09", timedelta(days=5)))


def test_folders_of_other_runs_are_listed_and_those_of_other_writers_left_alone(spark, work, monkeypatch):
    layout = _synced(spark, work, (2, 4))
    warehouse = layout.warehouse(spark)
    warehouse.replace("t", spark.range(2))  # not by a sync
    warehouse.replace("t", spark.range(3))
    monkeypatch.setattr(fs, "_own", set())
    listed = remove_old_versions(spark, layout, "2100-01-01")
    assert {k: v[1:] for k, v in _states(listed).items() if k[0] == "t"} == {
        ("t", 2): ("replaced", True, False), ("t", 4): ("replaced", True, False)}
    assert all(os.path.exists(r["path"].removeprefix("file:")) for r in listed.collect())
    assert len(warehouse.writings("t")) == 4 and warehouse.count("t") == 3
