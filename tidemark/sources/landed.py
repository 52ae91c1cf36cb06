"""Reading batches back from the landing area.

Current layout, one folder per table and UTC run date::

    <root>/raw/<table>/ingest_date=<YYYY-MM-DD>/              snapshot
    <root>/raw/<table>/ingest_date=<YYYY-MM-DD>/run_id=<r>/   log delta

Older layout, one pandas-written file per table and date, with nanosecond
timestamps and nullable integers stored as doubles::

    <root>/raw/<table>/<YYYY-MM-DD>/<table>.parquet
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import fs
from tidemark.functions.times import as_utc_naive, date_text
from tidemark.state.contents import paths_to_read

_DATE_DIR = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _table_root(path: str) -> str:
    match = re.search(r"^(.*)/ingest_date=[^/]+", path.rstrip("/"))
    if not match:
        raise ValueError(f"not a landed batch path: {path}")
    return match.group(1)


def read_landed(spark: SparkSession, path: str, keep_run_id: bool = False) -> DataFrame:
    """One landed batch, schema taken from its files, plus its ``ingest_date``."""
    df = spark.read.option("basePath", _table_root(path)).parquet(*paths_to_read(spark, path))
    df = df.withColumn("ingest_date", F.col("ingest_date").cast("date"))
    if "run_id" in df.columns and not keep_run_id:
        df = df.drop("run_id")
    return df


def landed_dates(spark: SparkSession, table_root: str) -> list[date]:
    """Dates that have a landed folder under ``table_root``."""
    found = []
    for entry in fs.list_dir(spark, table_root):
        name = entry.path.rstrip("/").rsplit("/", 1)[-1]
        if entry.is_dir and name.startswith("ingest_date="):
            try:
                found.append(datetime.strptime(name.split("=", 1)[1], "%Y-%m-%d").date())
            except ValueError:
                continue
    return sorted(found)


def read_landed_range(spark: SparkSession, table_root: str, first_day, last_day,
                      schema: T.StructType | None = None) -> DataFrame:
    """Batches landed on ``first_day`` .. ``last_day``, touching only those folders.

    The folders are addressed directly instead of listing and pruning the
    whole table, so the cost follows the range, not the table's history.
    """
    start, end = as_utc_naive(first_day).date(), as_utc_naive(last_day).date()
    wanted = set()
    day = start
    while day <= end:
        wanted.add(day)
        day += timedelta(days=1)
    paths = [path for d in landed_dates(spark, table_root) if d in wanted
             for path in paths_to_read(spark, f"{table_root.rstrip('/')}/ingest_date={d.isoformat()}")]
    reader = spark.read.option("basePath", table_root)
    if schema is not None:
        reader = reader.schema(schema)
    if not paths:
        any_dates = landed_dates(spark, table_root)
        if not any_dates and schema is None:
            raise FileNotFoundError(f"nothing landed under {table_root}")
        probe = (reader.parquet(*paths_to_read(spark, f"{table_root.rstrip('/')}/ingest_date={any_dates[0].isoformat()}"))
                 if any_dates else spark.createDataFrame([], schema))
        return probe.withColumn("ingest_date", F.lit(None).cast("date")).where(F.lit(False))
    df = reader.parquet(*paths).withColumn("ingest_date", F.col("ingest_date").cast("date"))
    if "run_id" in df.columns:
        df = df.drop("run_id")
    return df


def read_snapshot_asof(spark: SparkSession, table_root: str, as_of) -> DataFrame:
    """The latest snapshot landed on or before ``as_of``, with its ``ingest_date``.

    Snapshots of different dates are never mixed and unfinished ones are passed over; before the first snapshot
    the result is empty (with the table's schema).
    """
    complete = {path.rsplit("/", 2)[-2] for path in fs.glob(spark, f"{table_root.rstrip('/')}/ingest_date=*/_SUCCESS")}
    dates = [d for d in landed_dates(spark, table_root) if f"ingest_date={d.isoformat()}" in complete]
    if not dates:
        raise FileNotFoundError(f"nothing landed under {table_root}")
    cutoff = as_utc_naive(as_of).date()
    eligible = [d for d in dates if d <= cutoff]
    chosen = eligible[-1] if eligible else dates[0]
    df = read_landed(spark, f"{table_root.rstrip('/')}/ingest_date={chosen.isoformat()}")
    return df if eligible else df.where(F.lit(False))


def _footer_types(path: str) -> dict[str, str]:
    """Column types recorded in one Parquet footer (metadata only, no data read)."""
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    uri = re.sub(r"^file:(//)?", "", path)
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    if "://" in uri:
        filesystem, local = pafs.FileSystem.from_uri(uri)
    else:
        filesystem, local = pafs.LocalFileSystem(), uri
    schema = pq.read_schema(local, filesystem=filesystem)
    return {f.name: str(f.type) for f in schema}


def _footer_signatures(batches):
    """Per file path, its footer column types as sorted JSON (runs in executors)."""
    import json

    for batch in batches:
        signatures = [json.dumps(sorted(_footer_types(path).items()))
                      for path in batch["path"]]
        yield batch.assign(signature=signatures)


def _group_by_footer(spark: SparkSession, paths: list[str]) -> dict[tuple, list[str]]:
    """Files grouped by their footer schema.

    The footers are read in executors, a slice of the files per task, so a
    long history of dates is not read one file at a time on the driver; only
    one short signature per file comes back.
    """
    import json

    slices = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4))
    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(slices)
    groups: dict[tuple, list[str]] = {}
    for row in listed.mapInPandas(_footer_signatures, "path string, signature string").collect():
        key = tuple((name, kind) for name, kind in json.loads(row.signature))
        groups.setdefault(key, []).append(row.path)
    for group in groups.values():
        group.sort()
    return groups


def _convert_legacy(raw: DataFrame, types: dict[str, str], schema: T.StructType) -> DataFrame:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    columns = []
    for fld in schema.fields:
        landed_type = types.get(fld.name)
        if landed_type is None or landed_type == "null":
            # pandas writes a column with no values at all as Arrow's null type.
            value = F.lit(None)
        elif isinstance(fld.dataType, (T.TimestampNTZType, T.TimestampType)) and isinstance(
                raw.schema[fld.name].dataType, T.LongType):
            micros = F.expr(f"(`{fld.name}` - pmod(`{fld.name}`, 1000)) div 1000")
            value = F.timestamp_add("MICROSECOND", micros, epoch)
        else:
            value = F.col(f"`{fld.name}`")
        columns.append(value.cast(fld.dataType).alias(fld.name))
    folder_date = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/[^/]+$", 1)
    return raw.select(*columns, F.to_date(folder_date).alias("ingest_date"))


def read_legacy_landing(spark: SparkSession, table_root: str, table: str,
                        schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Batches in the older dated-file layout, converted to ``schema``.

    Returns the rows, with ``ingest_date`` from the folder name, and the
    folders skipped because their name is not a date.  The older writer
    inferred types per batch, so files disagree: a column without values is
    stored with no type, and integers with nulls as doubles.  Files are
    therefore grouped by their footer schema (one metadata read per file,
    one file per date, spread over executors) and each group is read
    natively and cast to ``schema``.  Nanosecond times are read as integers
    and turned into zone-less microsecond times.
    """
    paths, skipped = [], []
    for entry in fs.list_dir(spark, table_root):
        name = entry.path.rstrip("/").rsplit("/", 1)[-1]
        if not entry.is_dir:
            continue
        valid = bool(_DATE_DIR.match(name))
        if valid:
            try:
                datetime.strptime(name, "%Y-%m-%d")
            except ValueError:
                valid = False
        if valid:
            paths.append(f"{table_root.rstrip('/')}/{name}/{table}.parquet")
        else:
            skipped.append(entry.path)
    if not paths:
        return spark.createDataFrame([], schema).withColumn(
            "ingest_date", F.lit(None).cast("date")), skipped
    groups = _group_by_footer(spark, paths)
    # Spark refuses nanosecond Parquet times unless they are read as longs, and looks this up when the rows are read.
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    parts = [_convert_legacy(spark.read.parquet(*group), dict(signature), schema)
             for signature, group in groups.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result, skipped


def landing_path(root: str, table: str, run_ts, run_id: str | None = None) -> str:
    """Folder of a batch: a snapshot per run date, or a delta per run id within it."""
    path = f"{root.rstrip('/')}/raw/{table}/ingest_date={date_text(run_ts)}"
    return f"{path}/run_id={run_id}" if run_id else path
