"""Writers: the dated landing area and the warehouse tables."""

from tidemark.sinks.landing import LandedBatch, compact_folder, land_batch, stamp_run
from tidemark.sinks.names import PublishedTables
from tidemark.sinks.warehouse import SchemaMismatch, Warehouse, schema_changes

__all__ = ["LandedBatch", "compact_folder", "land_batch", "PublishedTables", "stamp_run", "SchemaMismatch",
           "Warehouse", "schema_changes"]
