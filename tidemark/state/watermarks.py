"""Watermark versions of the incremental logs.

Every version ever written is kept as a row ``(table_name, watermark, seq,
written_at)``; the stored watermark of a log is the text of its highest
``seq`` version written by a given time.  Keeping all versions (instead of
overwriting one value) makes the state auditable and lets a run see the
state as it stood at its own start.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import fs
from tidemark.functions.times import ntz, whole_seconds
from tidemark.functions.watermarks import parse_watermark, parse_watermark_text, watermark_status

WATERMARK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("watermark", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


def latest_watermarks(versions: DataFrame, tables: list[str], as_of=None) -> DataFrame:
    """One row per listed log: ``table_name, raw, watermark, status, seq``.

    ``raw`` is the text of the highest-``seq`` version with exactly that
    table name written at or before ``as_of``; ``status`` is 'ok', 'none'
    (no version or blank text) or 'invalid'.  The versions are reduced per
    table before the join, so only one row per log meets the table list.
    """
    spark = versions.sparkSession
    listed = spark.createDataFrame([(t,) for t in tables], "table_name string")
    current = versions.where(F.col("table_name").isin(tables))
    if as_of is not None:
        current = current.where(F.col("written_at") <= ntz(as_of))
    reduced = current.groupBy("table_name").agg(
        F.max_by("watermark", "seq").alias("raw"), F.max("seq").alias("seq"))
    return (F.broadcast(listed).join(reduced, "table_name", "left")
            .select("table_name", "raw", parse_watermark(F.col("raw")).alias("watermark"),
                    watermark_status(F.col("raw")).alias("status"), "seq"))


class WatermarkStore:
    """Watermark versions: an optional seed history plus versions appended by runs."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed

    def versions(self) -> DataFrame:
        parts = []
        if self.seed is not None:
            parts.append(self.seed.select(*[F.col(f.name).cast(f.dataType)
                                            for f in WATERMARK_SCHEMA.fields]))
        if fs.exists(self.spark, self.path):
            parts.append(self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], WATERMARK_SCHEMA)
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    def lookup(self, tables: list[str], as_of=None) -> DataFrame:
        return latest_watermarks(self.versions(), tables, as_of)

    def marks(self, tables: list[str], as_of=None) -> dict[str, dict]:
        """Driver-side view of the stored marks: one small row per log.

        ``mark`` is ``None`` for a bootstrap; text that is not a watermark
        raises ``ValueError`` when that log's mark is asked for.
        """
        result = {}
        for row in self.lookup(tables, as_of).collect():
            result[row["table_name"]] = {"raw": row["raw"], "seq": row["seq"] or 0,
                                         "status": row["status"]}
        return result

    @staticmethod
    def mark_of(entry: dict) -> datetime | None:
        return parse_watermark_text(entry["raw"])

    def advance(self, updates: list[tuple[str, int]], run_ts) -> DataFrame:
        """Append a version equal to ``run_ts`` for each ``(table, previous seq)``."""
        run = whole_seconds(run_ts)
        text = run.strftime("%Y-%m-%d %H:%M:%S")
        rows = [(table, text, int(seq) + 1) for table, seq in updates]
        new = (self.spark.createDataFrame(rows, "table_name string, watermark string, seq bigint")
               .withColumn("written_at", ntz(run)))
        if rows:
            new.coalesce(1).write.mode("append").parquet(self.path)
        return new
