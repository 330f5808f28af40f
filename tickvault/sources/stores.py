"""Tables that jobs append to, exactly once per run.

A job names its run. If it stops part-way and is repeated under the same name, no
row is stored twice. ``RunTables`` keeps tables as Parquet under one folder;
``OutsideTables`` reaches tables elsewhere, such as a relational database, through
two functions. Both offer ``read(table, schema)`` and ``append(rows, table, run)``.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.sources.sinks import append_jdbc, write_new_table

_LEDGER = "run string, table string, folder string, rows long, last_id long"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


class RunTables:
    """Tables under ``path``, with a ledger of finished runs.

    Every append goes to a folder of its own, which counts once the ledger names
    it. Rows of a run that stopped stay invisible, and nothing is ever deleted. A
    table may ``start`` from rows that are stored elsewhere. Only one job at a time
    may write to a table."""

    def __init__(self, spark: SparkSession, path: str, start: dict[str, DataFrame] | None = None):
        self.spark, self.path, self.start = spark, path, start or {}
        self._ledger = os.path.join(path, "_runs")
        self._lock = threading.Lock()
        self._entries = spark.read.schema(_LEDGER).parquet(f"{self._ledger}/*").collect() if path_exists(spark, self._ledger) else []

    def entries(self, table: str, run: str | None = None) -> list[Row]:
        """What finished runs (or one of them) added to ``table``."""
        return [e for e in self._entries if e.table == table and run in (None, e.run)]

    def read(self, table: str, schema: StructType | None = None, run: str | None = None) -> DataFrame:
        """The rows of all finished runs, or of one. A table that does not exist yet
        is empty and needs a ``schema``."""
        folders = [e.folder for e in self.entries(table, run)]
        start = self.start.get(table) if run is None else None
        if not folders:
            return self.spark.createDataFrame([], schema) if start is None else start
        schema = schema or self.spark.read.parquet(folders[0]).schema
        rows = self.spark.read.schema(schema).parquet(*folders)
        return rows if start is None else start.unionByName(rows)

    def numbered(self, rows: DataFrame, table: str) -> DataFrame:
        """``rows`` with an ``id`` that no finished run has used in ``table``. Ids are
        unique, not dense, and become fixed once the rows are appended."""
        last = max((e.last_id for e in self.entries(table) if e.last_id is not None), default=0)
        return rows.withColumn("id", F.monotonically_increasing_id() + F.lit(last + 1))

    def commit(self, run: str, parts: dict[str, DataFrame]) -> dict[str, int]:
        """Append to several tables at once: either all ``parts`` count or none.
        Returns the rows added to each, also if the run had finished before."""
        done = {t: self.entries(t, run) for t in parts}
        if not all(done.values()):
            new = [self._write(run, table, rows) for table, rows in parts.items()]
            # A folder for each commit, as several tables may be committed at a time.
            write_new_table(self.spark.createDataFrame(new, _LEDGER).coalesce(1), f"{self._ledger}/{uuid.uuid4().hex}")
            with self._lock:
                self._entries = [*self._entries, *new]
            done = {e.table: [e] for e in new}
        return {table: entries[0].rows for table, entries in done.items()}

    def _write(self, run: str, table: str, rows: DataFrame) -> Row:
        folder = os.path.join(self.path, table, uuid.uuid4().hex)
        seen = Observation()
        last = F.max("id") if "id" in rows.columns else F.lit(None)
        rows.observe(seen, F.count("*").alias("n"), last.cast("long").alias("last")).write.parquet(folder)
        return Row(run=run, table=table, folder=folder, rows=seen.get.get("n", 0), last_id=seen.get.get("last"))

    def append(self, rows: DataFrame, table: str, run: str) -> int:
        """Add ``rows`` unless ``run`` has done so; returns their number."""
        return self.commit(run, {table: rows})[table]


class OutsideTables:
    """Keyed tables that ``read(table)`` returns and ``write(rows, table)`` appends
    to. Only rows whose key is absent are appended, so a run that stopped half-way
    through a write is completed by repeating it."""

    def __init__(self, read: Callable[[str], DataFrame], write: Callable[[DataFrame, str], None], key: str = "id"):
        self._read, self._write, self.key = read, write, key

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        rows = self._read(table)
        return rows.select(*schema.fieldNames()) if schema else rows

    def append(self, rows: DataFrame, table: str, run: str) -> int:
        seen = Observation()
        new = rows.join(self._read(table).select(self.key), self.key, "left_anti").select(*rows.columns)
        self._write(new.observe(seen, F.count("*").alias("n")), table)
        return seen.get.get("n", 0)


def jdbc_tables(spark: SparkSession, url: str, key: str = "id", **properties: str) -> OutsideTables:
    """The tables of a relational database, which must exist."""
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    return OutsideTables(lambda table: reader.option("dbtable", table).load(),
                         lambda rows, table: append_jdbc(rows, url, table, **properties), key)
