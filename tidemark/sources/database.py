"""Access to the operational database being synced.

A source is either a folder of Parquet tables (one ``<table>.parquet`` per
table, as an export or a replica) or a JDBC database.  JDBC reads are split
into ranges of a numeric key so that each task opens its own connection and
reads its own slice; the bounds only divide the work and never filter rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import fs

log = logging.getLogger(__name__)


@dataclass
class SourceDatabase:
    spark: SparkSession
    root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    table_path: str = "{root}/{table}.parquet"
    fetch_size: int = 10_000

    @classmethod
    def parquet(cls, spark: SparkSession, root: str,
                table_path: str = "{root}/{table}.parquet") -> "SourceDatabase":
        return cls(spark, root=root.rstrip("/"), table_path=table_path)

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
             fetch_size: int = 10_000) -> "SourceDatabase":
        return cls(spark, jdbc_url=url, jdbc_properties=dict(properties or {}),
                   fetch_size=fetch_size)

    def path(self, table: str) -> str:
        if self.root is None:
            raise ValueError("a JDBC source has no file path")
        return self.table_path.format(root=self.root, table=table)

    def table(self, name: str, split_column: str | None = None,
              num_splits: int | None = None) -> DataFrame:
        """All rows and columns of ``name``; nothing is read until an action runs."""
        if self.jdbc_url is None:
            return self.spark.read.parquet(self.path(name))
        reader = (self.spark.read.format("jdbc")
                  .option("url", self.jdbc_url)
                  .option("dbtable", name)
                  .option("fetchsize", str(self.fetch_size))
                  .option("preferTimestampNTZ", "true"))
        for key, value in self.jdbc_properties.items():
            reader = reader.option(key, value)
        if split_column and num_splits and num_splits > 1:
            low, high = self._bounds(name, split_column)
            if low is not None and high is not None and high > low:
                reader = (reader.option("partitionColumn", split_column)
                          .option("lowerBound", str(low))
                          .option("upperBound", str(high))
                          .option("numPartitions", str(num_splits)))
        return reader.load()

    def schema(self, name: str) -> StructType | None:
        """Columns of ``name``, or ``None`` where the source has no such table; no rows are read."""
        if self.jdbc_url is None and ("/" in name or not name.strip(". ") or not fs.exists(self.spark, self.path(name))):
            return None
        try:
            return self.table(name).schema
        except (AnalysisException, Py4JJavaError) as error:
            if self.jdbc_url is None:
                raise
            log.warning("no schema of %s: %s", name, error)
            return None

    def _bounds(self, name: str, column: str):
        """Smallest and largest key, computed by the database (two numbers reach the driver)."""
        reader = (self.spark.read.format("jdbc").option("url", self.jdbc_url)
                  .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}"))
        for key, value in self.jdbc_properties.items():
            reader = reader.option(key, value)
        row = reader.load().select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint")).first()
        return (row[0], row[1]) if row else (None, None)
