"""Mirror synchronisation jobs: serving table into its relational mirror."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.operators import sync as sy
from tickvault.plans.tasks import for_each
from tickvault.session import job_dir
from tickvault.sources.stores import RunTables
from tickvault.sources.tables import Tables

SERVING_COLUMNS = schemas.RECENT_TRADES.serving_type().fieldNames()


def _served(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("served_trades", *SERVING_COLUMNS)


def _mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("mirror_trades", *SERVING_COLUMNS)


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows with their validity and rejection reason."""
    return sy.split_rejects(_served(spark, tables_dir))


def insert_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows an insert-if-absent copy adds to the mirror."""
    return sy.insert_absent(_served(spark, tables_dir), _mirror(spark, tables_dir))


def sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, inserted, skipped and rejected by the trades sync."""
    return sy.sync_counts(_served(spark, tables_dir), _mirror(spark, tables_dir),
                          "recent_trades")


def run_sync(source: Callable[[str], DataFrame], tables: Iterable[str], mirrors, rejects: RunTables, run: str,
             newer_only: bool = False, key: str = "id") -> list[dict]:
    """Copy rows of each table ``source(name)`` to ``mirrors`` where the mirror lacks
    their key.

    ``mirrors`` are ``RunTables`` or ``OutsideTables``, such as those of a relational
    database. Rows that are never copied go to ``rejects`` with the reason. With
    ``newer_only``, just rows above the mirror's largest ``ts_ms`` are looked at. A
    run that stopped is completed by repeating it under its name; a table that
    fails does not stop the others. Returns, per table, rows read, inserted,
    skipped and rejected, and the error if there was one."""
    def sync(name: str) -> dict:
        rows = source(name)
        mirror = mirrors.read(name, rows.schema)
        counts = sy.sync_counts(rows, mirror, name, key).first().asDict()
        absent = sy.incremental_rows if newer_only else sy.insert_absent
        rejects.append(sy.rejected_rows(rows, key), f"{name}_rejects", run)
        counts["inserted"] = mirrors.append(absent(rows, mirror, key).select(*rows.columns), name, run)
        counts["skipped"] = counts["read"] - counts["inserted"] - counts["rejected"]
        return counts

    tables = list(tables)
    return [{"table_name": name, **report} for name, report in zip(tables, for_each(tables, sync))]


def _synced(spark: SparkSession, tables_dir: str, job: str, **options) -> RunTables:
    """The given mirror with one more run of the trades sync, stored in a new folder."""
    mirrors = RunTables(spark, job_dir(spark, job, uuid.uuid4().hex), {"recent_trades": _mirror(spark, tables_dir)})
    report, = run_sync(lambda name: _served(spark, tables_dir), ["recent_trades"], mirrors, mirrors, "sync", **options)
    if report["error"]:
        raise RuntimeError(report["error"])
    return mirrors


def sync_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror after an insert-if-absent sync from the serving table. Inserted
    and rejected rows are stored under the session's checkpoint folder."""
    return _synced(spark, tables_dir, "sync_tables").read("recent_trades")


def incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a sync appends to the mirror when it only looks at those above
    the mirror's high-water mark."""
    return _synced(spark, tables_dir, "incremental_sync", newer_only=True).read("recent_trades", run="sync")


def mirror_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids per drift status between the serving table and its mirror."""
    image = [c for c in schemas.RECENT_TRADES.image_names if c != "id"]
    return sy.mirror_drift(_served(spark, tables_dir), _mirror(spark, tables_dir), image)
