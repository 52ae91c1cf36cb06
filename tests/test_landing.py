"""Landing batches, reading them back, the older layout, compaction and expiry."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import fs
from tidemark.jobs.landing import landing_inventory_live
from tidemark.operators.landing import expire, inventory, list_files
from tidemark.plans.sync import SyncLayout
from tidemark.sinks.landing import compact_folder, land_batch, stamp_run
from tidemark.sources.landed import (_group_by_footer, read_landed, read_landed_range,
                                     read_legacy_landing, read_snapshot_asof)

SCHEMA = "id bigint, big bigint, amount decimal(12,2), empty string, at timestamp_ntz"
ROWS = [(1, 9007199254740993, Decimal("100.10"), None, datetime(2024, 1, 1, 0, 0, 0, 123456)),
        (2, -9007199254740993, Decimal("-0.01"), None, None)]


def test_same_day_landing_replaces_and_types_survive(spark, work):
    df = spark.createDataFrame(ROWS, SCHEMA)
    land_batch(df, work, "t", "2024-01-15 01:00:00")
    second = land_batch(df.limit(1), work, "t", "2024-01-15 23:00:00")
    other = land_batch(df, work, "t", "2024-01-16 00:00:00")
    assert second.path.endswith("/raw/t/ingest_date=2024-01-15") and second.row_count == 1
    back = read_landed(spark, other.path)
    assert back.schema.simpleString() == \
        "struct<id:bigint,big:bigint,amount:decimal(12,2),empty:string,at:timestamp_ntz,ingest_date:date>"
    assert sorted(tuple(r)[:5] for r in back.collect()) == sorted(ROWS)
    everything = spark.read.parquet(f"{work}/raw/t")
    assert everything.count() == 3


def test_failed_second_landing_keeps_the_first(spark, work):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = land_batch(df, work, "t", "2024-01-15 01:00:00")
    failing = df.withColumn("id", F.when(F.col("id") == 2, F.raise_error("source went away")).otherwise(F.col("id")).cast("bigint"))
    with pytest.raises(Exception, match="source went away"):
        land_batch(failing, work, "t", "2024-01-15 02:00:00")
    assert spark.read.parquet(first.path).count() == 2
    assert read_snapshot_asof(spark, f"{work}/raw/t", "2024-01-15").count() == 2


def test_empty_batch_still_lands_its_schema(spark, work):
    batch = land_batch(spark.createDataFrame([], SCHEMA), work, "t", "2024-01-15")
    assert batch.row_count == 0
    assert spark.read.parquet(batch.path).columns == ["id", "big", "amount", "empty", "at"]


def test_stamp_run_truncates_and_ignores_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = stamp_run(spark.createDataFrame(ROWS, SCHEMA), "2024-01-15 23:59:59.9", "t",
                        "root").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["sync_run_ts"] == datetime(2024, 1, 15, 23, 59, 59)
    assert str(row["ingest_date"]) == "2024-01-15"
    assert row["landed_path"] == "root/raw/t/ingest_date=2024-01-15"


def test_range_read_and_snapshot_as_of(spark, work):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for day in ("2024-01-01", "2024-01-02", "2024-01-05"):
        land_batch(df, work, "t", day)
    got = read_landed_range(spark, f"{work}/raw/t", "2024-01-02", "2024-01-04")
    assert {str(r["ingest_date"]) for r in got.collect()} == {"2024-01-02"}
    assert read_snapshot_asof(spark, f"{work}/raw/t", "2023-12-31").count() == 0
    asof = read_snapshot_asof(spark, f"{work}/raw/t", "2024-01-04")
    assert {str(r["ingest_date"]) for r in asof.collect()} == {"2024-01-02"}


def test_legacy_files_with_nanos_doubles_and_untyped_columns(spark, work):
    root = f"{work}/raw/t"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("ref", T.LongType()),
                           T.StructField("note", T.StringType()),
                           T.StructField("at", T.TimestampNTZType())])
    # Written the way the older pandas-based pipeline wrote them.
    day1 = pd.DataFrame({"id": [1, 2], "ref": [5.0, None], "note": ["x", None],
                         "at": pd.to_datetime(["2024-01-01 10:00:00.123456", "2024-01-01 11:00:00.000000"])})
    day2 = pd.DataFrame({"id": [3], "ref": [7], "note": [None],
                         "at": pd.to_datetime(["2024-01-02 00:00:00"])})
    for day, frame in (("2024-01-01", day1), ("2024-01-02", day2)):
        os.makedirs(f"{root}/{day}")
        pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), f"{root}/{day}/t.parquet",
                       version="2.6")
    os.makedirs(f"{root}/scratch")
    df, skipped = read_legacy_landing(spark, root, "t", schema)
    rows = sorted(tuple(r) for r in df.collect())
    assert [r[:3] for r in rows] == [(1, 5, "x"), (2, None, None), (3, 7, None)]
    assert rows[0][3] == datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert str(rows[2][4]) == "2024-01-02"
    assert len(skipped) == 1 and skipped[0].endswith("scratch")


def test_footer_grouping_matches_each_file_read_alone(spark, work):
    # Forty dates whose files differ in how the older writer typed them.
    variants = [pd.DataFrame({"id": [1], "ref": [2.0], "note": ["a"]}),
                pd.DataFrame({"id": [1], "ref": [2], "note": [None]}),
                pd.DataFrame({"id": [1], "ref": [None], "note": ["b"]})]
    paths = []
    for n in range(40):
        folder = f"{work}/raw/t/{(datetime(2024, 1, 1) + timedelta(days=n)):%Y-%m-%d}"
        os.makedirs(folder)
        path = f"{folder}/t.parquet"
        pq.write_table(pa.Table.from_pandas(variants[(n * 7) % 3], preserve_index=False), path)
        paths.append(path)
    expected: dict[tuple, list[str]] = {}
    for path in paths:
        key = tuple(sorted((f.name, str(f.type)) for f in pq.read_schema(path)))
        expected.setdefault(key, []).append(path)
    got = _group_by_footer(spark, paths)
    assert got == {key: sorted(group) for key, group in expected.items()}
    assert len(got) == 3 and sum(len(g) for g in got.values()) == 40


def test_compaction_keeps_rows_and_limits_files(spark, work):
    df = spark.range(5000).selectExpr("id", "cast(id * 1.5 as decimal(12,2)) as amount")
    batch = land_batch(df.repartition(50), work, "t", "2024-01-15")
    report = compact_folder(spark, batch.path, 1 << 30)
    assert report["files_before"] >= 50 and report["files_after"] <= 2
    assert sorted(read_landed(spark, batch.path).drop("ingest_date").collect()) == sorted(df.collect())


def test_expiry_lists_and_deletes_only_old_raw_files(spark, work):
    now = datetime(2024, 4, 14)
    made = {}
    for name, age in (("raw/t/ingest_date=2024-01-01/a.parquet", 89),
                      ("raw/t/ingest_date=2024-01-01/b.parquet", 90),
                      ("raw/t/ingest_date=2024-01-01/c.parquet", 91),
                      ("state/watermarks/w.parquet", 91), ("warehouse/t/v=1/d.parquet", 91)):
        path = f"{work}/lake root/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(b"x")
        stamp = (now - timedelta(days=age)).timestamp()
        os.utime(path, (stamp, stamp))
        made[name] = path
    # Keep the listing as it was before any deletion (a stored inventory).
    listed = list_files(spark, f"{work}/lake root")
    listing = spark.createDataFrame(listed.collect(), listed.schema)
    dry = sorted(r["path"].rsplit("/", 1)[-1] for r in expire(listing, now).collect())
    assert dry == ["b.parquet", "c.parquet"] and all(os.path.exists(p) for p in made.values())
    expire(listing, now, dry_run=False).collect()
    assert sorted(os.path.basename(p) for p in made.values() if os.path.exists(p)) == \
        ["a.parquet", "d.parquet", "w.parquet"]
    counts = {(r["table_name"], r["layout"]): r["files"] for r in inventory(listing).collect()}
    assert counts == {("t", "partitioned"): 3}


def test_live_inventory_counts_what_the_syncs_landed(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.001")
    found = landing_inventory_live(spark, root, work_root=f"{work}/sync").collect()
    expected = {}
    for entry in SyncLayout(f"{work}/sync").manifest_store(spark).read().collect():
        files = fs.data_files(spark, entry["path"])
        expected[(entry["table_name"], entry["run_ts"].date())] = (
            len(files), sum(f.length for f in files))
    assert {(r["table_name"], r["ingest_date"]): (r["files"], r["bytes"]) for r in found} == expected
    assert {r["layout"] for r in found} == {"partitioned"}


def test_expiry_over_a_live_listing_reports_what_it_deleted(spark, work):
    now = datetime(2024, 4, 14)
    for name, age in (("keep.parquet", 10), ("old.parquet", 120)):
        path = f"{work}/raw/t/ingest_date=2024-01-01/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(b"x")
        stamp = (now - timedelta(days=age)).timestamp()
        os.utime(path, (stamp, stamp))
    report = expire(list_files(spark, work), now, dry_run=False)
    assert [r["path"].rsplit("/", 1)[-1] for r in report.collect()] == ["old.parquet"]
    assert sorted(os.listdir(f"{work}/raw/t/ingest_date=2024-01-01")) == ["keep.parquet"]
