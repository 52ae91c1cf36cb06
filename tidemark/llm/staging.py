"""Intermediate tables in the cluster's shared folder, and keys of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared folder and go on from the written files.

    Later steps read the files, so a lost executor costs only its own tasks and
    no step before this one runs twice.
    """
    path = f"{new_work_dir(frame.sparkSession, label)}/table"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def content_key(*columns: str) -> Column:
    """A hash of a row's content; rows that are equal in these columns share it."""
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns))
