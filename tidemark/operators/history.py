"""The history of a table's rows, from snapshots of the whole table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_history(snapshots: DataFrame, dates: list[date], taken: str = "ingest_date") -> DataFrame:
    """One row for each version of a row: a longest run of successive snapshots that hold it unchanged.

    ``dates`` lists all snapshots, also empty ones.  ``valid_from`` is the first snapshot of the run,
    ``valid_to`` the first one after it (null if the run reaches the newest).  Rows are equal if all columns are,
    nulls included.  Rows are shuffled once, reduced before; a version carries one number per snapshot.
    """
    dates = sorted(dates)
    columns = [c for c in snapshots.columns if c != taken]
    if not dates:
        return snapshots.select(*columns, F.col(taken).alias("valid_from"), F.col(taken).alias("valid_to")).where("false")
    days = F.array(*(F.lit(day) for day in dates))
    versions = snapshots.groupBy(*columns).agg(F.sort_array(F.collect_set(F.array_position(days, F.col(taken)).cast("int"))).alias("_in"))
    at = F.col("_in")
    # Places in the sorted list where a run begins, and where one ends.
    first = F.filter(at, lambda n, k: (k == 0) | (F.try_element_at(at, k.cast("int")) != n - 1))
    last = F.filter(at, lambda n, k: (k == F.size(at) - 1) | (F.try_element_at(at, (k + 2).cast("int")) != n + 1))
    runs = versions.select(*columns, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("_run"))
    return runs.select(*columns, F.element_at(days, F.col("_run.first")).alias("valid_from"),
                       F.try_element_at(days, F.col("_run.last") + 1).alias("valid_to"))
