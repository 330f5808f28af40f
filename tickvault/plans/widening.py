"""Serving tables that grow a column for every field that newly appears in change
messages, so that no value is lost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.operators import widening as wd
from tickvault.plans.tasks import for_each
from tickvault.session import job_dir
from tickvault.sources.stores import RunTables
from tickvault.sources.tables import Tables


def apply_with_fields(messages: DataFrame, serving: RunTables, spec: schemas.TableSpec, run: str) -> int:
    """Apply changes to a stored serving table and keep their undeclared fields.
    Returns the number of rows changed: events that the table holds, or holds newer
    ones of, change nothing."""
    new = ch.latest_events(wd.events_with_fields(messages, spec))
    if serving.entries(spec.name):
        order = ch.event_order_key(F.col("ts_ms"), F.col("offset"))
        known = ch.latest_events(serving.read(spec.name)).select("id", order.alias("_known"))
        new = (new.join(known, "id", "left").where(F.col("_known").isNull() | (order > F.col("_known")))
               .drop("_known"))
    return serving.append(new, spec.name, run)


def added_fields(serving: RunTables, spec: schemas.TableSpec) -> DataFrame:
    """The undeclared fields of a table's current rows: ``field, type, rows``."""
    return wd.new_fields(ch.latest_events(serving.read(spec.name)))


def widened_table(serving: RunTables, spec: schemas.TableSpec) -> DataFrame:
    """The serving table with its declared columns and one for every added field."""
    types = {r.field: r.type for r in added_fields(serving, spec).collect()}
    return wd.widened_rows(ch.latest_events(serving.read(spec.name)), spec, types)


def widen_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serving table, the columns that its change messages added to it. The tables
    are stored under the session's checkpoint folder."""
    messages = Tables(spark, tables_dir)("change_messages", "topic", "partition", "offset", "value")
    serving = RunTables(spark, job_dir(spark, "widen_tables", uuid.uuid4().hex))

    def widen(table: str) -> dict:
        apply_with_fields(messages, serving, schemas.TABLES[table], "log")
        return {"fields": added_fields(serving, schemas.TABLES[table])}

    out = None
    for table, report in zip(schemas.TABLES, for_each(schemas.TABLES, widen)):
        if report["error"]:
            raise RuntimeError(f"{table}: {report['error']}")
        part = report["fields"].select(F.lit(table).alias("table_name"), "field", "type", "rows")
        out = part if out is None else out.union(part)
    return out
