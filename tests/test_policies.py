"""Policy files: all faults are found at once, before any data moves."""

import json
import os

import pytest

from tidemark.jobs import sync
from tidemark.plans.policies import PolicyError, TableSpec, read_policies, write_policies
from tidemark.sources.database import SourceDatabase


@pytest.fixture()
def source(spark, work):
    spark.sql("SELECT 1L AS id, 'a' AS name, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at").write.parquet(f"{work}/db/t.parquet")
    spark.range(3).write.parquet(f"{work}/db/u.parquet")
    return SourceDatabase.parquet(spark, f"{work}/db")


def stored(work, entries) -> str:
    path = f"{work}/policies.json"
    with open(path, "w") as handle:
        handle.write(entries if isinstance(entries, str) else json.dumps(entries))
    return path


def test_policies_come_back_as_written(spark, work, source):
    specs = [TableSpec("u", num_splits=4), TableSpec("t", "incremental", source_tz="Africa/Nairobi")]
    write_policies(spark, f"{work}/p.json", specs)
    assert read_policies(spark, f"{work}/p.json", source) == specs


def test_every_faulty_entry_is_named(spark, work, source):
    path = stored(work, [
        {"table": "T", "mode": "full"}, {"table": "../db/t", "mode": "full"},
        {"table": "t", "mode": "allowlist", "columns": ["id", "Name", "id"]}, {"table": "t", "mode": "copy"},
        {"table": "u", "mode": "incremental"}, {"table": "u", "mode": "incremental", "cursor": "id"},
        {"table": "u", "mode": "full", "colums": ["id"]}, "u", {"mode": "full"},
        {"table": "u", "mode": "allowlist"}, {"table": "t", "mode": "incremental", "source_tz": "Mars/Base"}])
    with pytest.raises(PolicyError) as error:
        read_policies(spark, path, source)
    assert error.value.faults == [
        "entry 1 (T): unknown table", "entry 2 (../db/t): unknown table",
        "entry 3 (t): unknown column 'Name'", "entry 3 (t): column 'id' listed 2 times",
        "entry 4 (t): unknown mode 'copy'", "entry 4 (t): listed twice",
        "entry 5 (u): unknown cursor 'created_at'",
        "entry 6 (u): cursor 'id' holds no times", "entry 6 (u): listed twice",
        "entry 7 (u): unknown setting 'colums'", "entry 7 (u): listed twice",
        "entry 8: not an object", "entry 9 (None): no table",
        "entry 10 (u): an allow-list needs columns", "entry 10 (u): listed twice",
        "entry 11 (t): unknown time zone 'Mars/Base'", "entry 11 (t): listed twice"]


@pytest.mark.parametrize("text", ["[{", "{}", "[]"])
def test_a_file_without_a_list_of_tables_is_an_error(spark, work, source, text):
    with pytest.raises(PolicyError):
        read_policies(spark, stored(work, text), source)


def test_a_fault_stops_the_run_before_anything_lands(spark, work, source):
    path = stored(work, [{"table": "t", "mode": "full"}, {"table": "missing", "mode": "full"}])
    with pytest.raises(PolicyError, match="missing"):
        sync.sync_from_policy_file(spark, f"{work}/db", path, work_root=f"{work}/out")
    assert not os.path.exists(f"{work}/out")
