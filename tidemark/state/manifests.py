"""Run manifests: what each sync run landed, stored per run.

The manifest is the hand-over from extraction to loading.  Storing it means
a load can be repeated or resumed from it, the landing area can be replayed
to rebuild a target, and row counts per table and run form an audit trail.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import fs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("incremental", T.BooleanType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("mark", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass(frozen=True)
class ManifestEntry:
    run_id: str
    run_ts: datetime
    position: int
    table_name: str
    mode: str
    path: str
    incremental: bool
    batch_id: str | None
    mark: datetime | None
    row_count: int


class ManifestStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def save(self, entries: list[ManifestEntry], run_id: str) -> DataFrame:
        """Store one run's manifest (replacing an earlier attempt with the same id)."""
        rows = [tuple(asdict(e).values()) for e in entries]
        df = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/run={run_id}")
        return df

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.parquet(self.path).select(*MANIFEST_SCHEMA.fieldNames())

    def run(self, run_id: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/run={run_id}")

    @staticmethod
    def entries(df: DataFrame) -> list[ManifestEntry]:
        """Manifest rows as entries, in landing order (one row per table)."""
        return [ManifestEntry(**row.asDict()) for row in df.orderBy("run_ts", "position").collect()]
