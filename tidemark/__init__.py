"""tidemark: keep analytics tables in step with an operational database, on Spark.

The package reads source tables as full snapshots, column allow-lists or
cursor-based increments, lands them as dated Parquet, loads them into
warehouse tables by replacing or appending, keeps the sync's watermark and
manifest state, and offers the audits and reports a data team runs over the
synced tables.  Everything is expressed with Spark's DataFrame, SQL and
Structured Streaming APIs, so the work is partitioned across the cluster.
"""

__version__ = "0.1.0"
