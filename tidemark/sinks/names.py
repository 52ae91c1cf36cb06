"""Names under which SQL users read the warehouse tables.

Each table is a view in the session's catalog, so a cluster's own metastore keeps the names for all later
sessions.  A view is switched by one change of its definition after the new contents are complete; until
then it shows the earlier ones, which stay in place.  Where the catalog forgets its names with the
session, ``publish_all`` gives them back without a new sync.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.sinks.warehouse import Warehouse
from tidemark.state.contents import paths_to_read


class PublishedTables:
    def __init__(self, warehouse: Warehouse, database: str = "analytics"):
        self.warehouse, self.spark, self.database = warehouse, warehouse.spark, database

    def _name(self, table: str) -> str:
        return ".".join(f"`{part.replace('`', '``')}`" for part in (self.database, table))

    def publish(self, table: str) -> str:
        """Let ``database.table`` show the table's current contents; returns the name."""
        spark: SparkSession = self.spark
        name = self._name(table)
        root = self.warehouse.table_dir(table)
        paths = [p for folder in self.warehouse.folders(table) for p in paths_to_read(spark, folder)]
        if not paths:
            raise FileNotFoundError(f"warehouse table {table} does not exist")
        inner = [path.split(f"/{table}/", 1)[1] if f"/{table}/" in path else None for path in paths]
        if None in inner:
            raise ValueError(f"contents of {table} outside {root}")
        # One path pattern for all folders of the table.
        pattern = f"{root}/{inner[0]}" if len(inner) == 1 else f"{root}/{{{','.join(inner)}}}"
        query = f"SELECT * FROM parquet.`{pattern.replace('`', '``')}`"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database.replace('`', '``')}`")
        # Altering keeps the name readable; replacing would drop it first.
        spark.sql(f"ALTER VIEW {name} AS {query}" if spark.catalog.tableExists(name) else f"CREATE VIEW {name} AS {query}")
        return name

    def publish_all(self) -> list[str]:
        """Publish every table of the warehouse."""
        return [self.publish(table) for table in self.warehouse.tables()]
