"""The warehouse: catalog tables whose rows come in loads.

Every write adds a load, a partition of the table ``<name>_loads``. The small
table ``loads`` says which loads count: a commit appends one file to it, which
adds new loads and drops old ones, for any number of tables at once. A job
stopped halfway has therefore changed nothing, and rerunning it is safe. One
job at a time may write to a warehouse.

Users read the view ``<name>``, which always shows the loads that count.
Dropped loads stay on disk until the operator removes their partitions.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.session import source_tag

LOADS = "table_name string, load_id string, row_count bigint, dropped boolean"
#: Loads that were added and not dropped since.
CURRENT_LOADS = "SELECT table_name, load_id, max(row_count) AS row_count FROM {loads} GROUP BY table_name, load_id HAVING NOT bool_or(dropped)"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        """``database`` names the catalog database; by default one derived from ``root``, so warehouses never mix."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"martstar_{source_tag(self.root)}"
        self._known: dict[str, dict[str, int]] | None = None
        self._opened: set[str] = set()

    def create_namespace(self) -> None:
        """Create the catalog database and its table of loads where they are missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.loads ({LOADS}) USING parquet LOCATION '{self.root}/tables/loads'")

    def current(self) -> dict[str, dict[str, int]]:
        """The loads of every table with their rows.

        They are read once per object and after that only by its own commits; use a new object to see other
        jobs' commits.
        """
        if self._known is None:
            self.create_namespace()
            self.spark.catalog.refreshTable(f"{self.database}.loads")
            self._known = {}
            for table, load, rows in self.spark.sql(CURRENT_LOADS.format(loads=f"{self.database}.loads")).collect():
                self._known.setdefault(table, {})[load] = rows
        return self._known

    def exists(self, name: str) -> bool:
        return name in self.current()

    def row_count(self, name: str) -> int:
        return sum(self.current()[name].values())

    def _loads_of(self, name: str) -> DataFrame:
        """All loads of a table; a catalog that doesn't outlive its session learns of them from the files."""
        table = f"{self.database}.{name}_loads"
        if name not in self._opened:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{self.root}/tables/{name}'")
            listed = {r.partition for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
            if not listed.issuperset(f"load_id={load}" for load in self.current().get(name, ())):
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            self._opened.add(name)
        return self.spark.table(table)

    def table(self, name: str) -> DataFrame:
        """The table as it is now; later commits don't change what this DataFrame reads."""
        if not self.exists(name):
            raise KeyError(f"table {name} has not been written to {self.root}")
        return self._loads_of(name).filter(F.col("load_id").isin(*self.current()[name])).drop("load_id")

    def _write(self, name: str, rows: DataFrame, load: str) -> DataFrame:
        table = f"{self.database}.{name}_loads"
        if self.exists(name):
            self._loads_of(name)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load_id string) USING parquet "
                           f"PARTITIONED BY (load_id) LOCATION '{self.root}/tables/{name}'")
        # a stream's batch has a session of its own, which shares the catalog
        rows.sparkSession.sql(f"INSERT INTO {table} PARTITION (load_id = '{load}') BY NAME SELECT * FROM {{rows}}", rows=rows)
        return self.spark.table(table).filter(F.col("load_id") == load).drop("load_id")

    def commit(self, replaced: Mapping[str, DataFrame], appended: Mapping[str, DataFrame],
               validate: Callable[[dict[str, DataFrame]], None] | None = None,
               deleted: Mapping[str, Column] | None = None) -> dict[str, int]:
        """Replace some tables, add rows to others and delete rows from others, all at once; returns rows written per table.

        ``deleted`` holds a condition per table; only loads with rows that fulfil it are written anew, without them.
        ``validate`` receives what was written before it becomes current and may raise to abandon it.
        """
        self._known = None
        known = self.current()
        load = f"load-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        dropped = {name: list(known.get(name, ())) for name in replaced}
        tables = {**replaced, **appended}
        for name, gone in (deleted or {}).items():
            rows = self._loads_of(name).filter(F.col("load_id").isin(*known[name]))
            dropped[name] = [r.load_id for r in rows.filter(gone).select("load_id").distinct().collect()]
            if dropped[name]:
                kept = rows.filter(F.col("load_id").isin(*dropped[name])).filter(~F.coalesce(gone, F.lit(False)))
                tables[name] = kept.drop("load_id")
        written = {name: self._write(name, rows, load) for name, rows in tables.items()}
        counts = {name: rows.count() for name, rows in written.items()}  # from the files' footers
        if validate is not None:
            validate(written)
        changes = [(name, load, rows, False) for name, rows in counts.items()]
        changes += [(name, old, 0, True) for name, loads in dropped.items() for old in loads]
        if changes:
            self.spark.createDataFrame(changes, LOADS).coalesce(1).write.insertInto(f"{self.database}.loads")
        for name, loads in dropped.items():
            known[name] = {old: rows for old, rows in known.get(name, {}).items() if old not in loads}
        for name, rows in counts.items():
            known.setdefault(name, {})[load] = rows
        return counts

    def replace(self, tables: Mapping[str, DataFrame],
                validate: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, int]:
        """Give ``tables`` new contents, all at once; returns rows written."""
        return self.commit(tables, {}, validate)

    def append(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Add rows to tables in one commit; a table that isn't there yet begins with them."""
        return self.commit({}, tables)

    def register(self) -> None:
        """Create the views by which users read the tables, where they are missing."""
        current = CURRENT_LOADS.format(loads=f"{self.database}.loads")
        for name in self.current():
            columns = ", ".join(f"`{c}`" for c in self._loads_of(name).columns if c != "load_id")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.database}.{name} AS SELECT {columns} FROM {self.database}.{name}_loads "
                           f"WHERE load_id IN (SELECT load_id FROM ({current}) WHERE table_name = '{name}')")
