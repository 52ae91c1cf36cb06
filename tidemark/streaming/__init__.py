"""Structured Streaming jobs over landed log files.

Each job reads a folder of write-once Parquet files with a declared schema,
keeps its progress in a checkpoint folder so that a restart resumes where it
stopped, and by default processes what is available and stops
(``availableNow``), which suits scheduled runs.  Sinks are exactly-once:
Spark's file sink, or per-micro-batch outputs written under the batch's
epoch id so that a replayed epoch replaces its own output.
"""

from tidemark.streaming.jobs import (activity_hourly, append_files, dedup_stream,
                                     payment_totals, read_partials, status_counts)

__all__ = ["activity_hourly", "append_files", "dedup_stream", "payment_totals", "read_partials",
           "status_counts"]
