"""Landing batches as dated Parquet.

A snapshot lands in ``raw/<table>/ingest_date=<run date>/`` and a second
snapshot on the same date replaces it; other dates stay.  A log delta lands
in its own ``run_id=<r>/`` folder below the date, so that several deltas of
one day never overwrite each other and the landing area can rebuild a target.
The date always comes from the run time, never from the clock at writing.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.functions.times import date_text, ntz, whole_seconds
from tidemark.sources.landed import landing_path
from tidemark.state.contents import current_files, paths_to_read, prepare, switch


@dataclass(frozen=True)
class LandedBatch:
    table: str
    path: str
    row_count: int
    ingest_date: str
    run_id: str | None = None


def land_batch(df: DataFrame, root: str, table: str, run_ts, run_id: str | None = None,
               sort_within: str | None = None) -> LandedBatch:
    """Write ``df`` under the landing folder of ``table`` for ``run_ts``.

    The row count is observed while the files are written, so it is exactly
    what landed, without a second query of the source.  An empty batch
    still writes a readable file carrying the schema.  A batch landed before
    in the same folder stays until the new one is complete.
    """
    path = landing_path(root, table, run_ts, run_id)
    if sort_within:
        df = df.sortWithinPartitions(F.col(sort_within).asc_nulls_first())
    spark = df.sparkSession
    if fs.exists(spark, path):
        rewrite = prepare(spark, path, df)
        switch(spark, [rewrite])
        return LandedBatch(table, path, rewrite.row_count, date_text(run_ts), run_id)
    observation = Observation(f"land_{uuid.uuid4().hex[:8]}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    fs.remember(path)
    return LandedBatch(table, path, int(observation.get.get("rows", 0)), date_text(run_ts), run_id)


def stamp_run(df: DataFrame, run_ts, table: str, landing_root: str) -> DataFrame:
    """Add lineage columns: run time in whole seconds, UTC landing date, table, path."""
    run = whole_seconds(run_ts)
    day = date_text(run)
    path = f"{landing_root.rstrip('/')}/raw/{table}/ingest_date={day}"
    return df.withColumns({
        "sync_run_ts": ntz(run),
        "ingest_date": F.lit(day).cast("date"),
        "source_table": F.lit(table),
        "landed_path": F.lit(path),
    })


def compact_folder(spark: SparkSession, folder: str, target_bytes: int) -> dict:
    """Rewrite a folder of many small Parquet files as a few larger ones.

    The new files are written beside the old ones and checked to hold the same number of rows; then
    one small file makes them current, so readers see either the old or the new files, never a mix,
    and a failure before that leaves the old ones current.  ``left`` lists replaced files of earlier runs,
    which are not removed here.
    """
    folder = folder.rstrip("/")
    before = current_files(spark, folder)
    if not before:
        raise FileNotFoundError(f"no data files in {folder}")
    total = sum(f.length for f in before)
    original = spark.read.parquet(*paths_to_read(spark, folder))
    expected = original.count()
    rewrite = prepare(spark, folder, original.repartition(max(1, math.ceil(total / max(1, target_bytes)))))
    if rewrite.row_count != expected:
        raise RuntimeError(f"compaction wrote {rewrite.row_count} rows, expected {expected}")
    left = switch(spark, [rewrite])
    return {"folder": folder, "files_before": len(before), "files_after": len(rewrite.files),
            "bytes_before": total, "rows": rewrite.row_count, "left": left}
