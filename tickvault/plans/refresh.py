"""Jobs that keep stored serving tables and their mirrors right.

A serving table is stored as change events, appended run by run; the latest event of
an id (by capture time, then offset) is its row. Applying an event again, or an older
one later, therefore changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.operators import repairs as rp
from tickvault.operators import sync as sy
from tickvault.operators.feeds import FEED_TABLE
from tickvault.plans import feeds
from tickvault.plans.tasks import for_each
from tickvault.session import job_dir
from tickvault.sources.stores import RunTables
from tickvault.sources.tables import Tables

_MESSAGES = ("topic", "partition", "offset", "value")


def refresh_mirrors(raw: DataFrame, extracted: RunTables, serving, mirrors, run: str) -> list[dict]:
    """Carry new responses all the way to the mirrors: extract their rows, capture
    an insert message for each, apply those to the serving tables, and copy what the
    mirrors lack.

    ``serving`` and ``mirrors`` are ``RunTables`` or ``OutsideTables``. A run that
    stopped is completed by repeating it; a table that fails does not stop the
    others. Returns, per table, the rows extracted, captured, served (in the serving
    table after the run), inserted and skipped, and the error if there was one."""
    loads = {FEED_TABLE[r["feed"]]: r for r in feeds.ingest_incremental(raw, extracted, run)}

    def carry(table: str) -> dict:
        if loads[table]["error"]:
            raise RuntimeError(loads[table]["error"])
        spec = schemas.TABLES[table]
        messages = ch.insert_messages(extracted.read(table, run=run), spec)
        serving.append(ch.inserted_rows(messages, spec), table, run)
        served = serving.read(table, spec.serving_type())
        absent = sy.insert_absent(served, mirrors.read(table, served.schema))
        inserted = mirrors.append(absent, table, run)
        n = served.count()
        return {"extracted": loads[table]["rows_added"], "captured": messages.count(), "served": n,
                "inserted": inserted, "skipped": n - inserted}

    return [{"table_name": table, **report} for table, report in zip(loads, for_each(loads, carry))]


def mirror_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows at each stage of two refreshes that start from empty tables: one of
    the responses that had landed by ``feeds.FIRST_LOAD``, and one of the others."""
    raw = Tables(spark, tables_dir)("raw_responses")
    folder = job_dir(spark, "refresh_mirrors", uuid.uuid4().hex)
    stores = [RunTables(spark, f"{folder}/{kind}") for kind in ("extracted", "serving", "mirrors")]
    columns = "run int, table_name string, extracted long, captured long, served long, inserted long, skipped long"
    rows = []
    for run, cutoff in ((1, feeds.FIRST_LOAD), (2, None)):
        for report in refresh_mirrors(feeds.fetched_before(raw, cutoff), *stores, str(run)):
            if report["error"]:
                raise RuntimeError(f"{report['table_name']}: {report['error']}")
            rows.append((run, *(report[c.split()[0]] for c in columns.split(", ")[1:])))
    return spark.createDataFrame(rows, columns)


# ---------------------------------------------------------------------------
# Stored events


def current_rows(serving: RunTables, spec: schemas.TableSpec) -> DataFrame:
    """A serving table as its stored events describe it."""
    return ch.event_rows(ch.latest_events(serving.read(spec.name)), spec)


def load_inserts(messages: DataFrame, serving: RunTables, spec: schemas.TableSpec, run: str) -> int:
    """Store what a stream of inserts alone would have served."""
    return serving.append(ch.served_events(ch.change_events(messages, spec)), spec.name, run)


def apply_log(messages: DataFrame, serving: RunTables, run: str) -> None:
    """Apply inserts, updates and deletes to all serving tables."""
    def apply(table: str) -> dict:
        spec = schemas.TABLES[table]
        return {"rows": serving.append(ch.latest_events(ch.change_events(messages, spec)), table, run)}

    for table, report in zip(schemas.TABLES, for_each(schemas.TABLES, apply)):
        if report["error"]:
            raise RuntimeError(f"{table}: {report['error']}")


def repair_serving(messages: DataFrame, serving: RunTables, spec: schemas.TableSpec, run: str) -> DataFrame:
    """Bring a serving table in line with its whole change log. Returns the repairs
    (``id``, ``action``, ``changed``); a further repair finds none."""
    latest = ch.latest_events(ch.change_events(messages, spec))
    found = rp.differences(current_rows(serving, spec), ch.event_rows(latest, spec), spec.image_names)
    serving.append(found, f"{spec.name}_repairs", run)
    found = serving.read(f"{spec.name}_repairs", run=run)
    serving.append(latest.join(found.select("id"), "id", "left_semi"), spec.name, run)
    return found


def serving_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and id, what was wrong with serving tables that had only seen
    inserts. They are stored and repaired under the session's checkpoint folder."""
    messages = Tables(spark, tables_dir)("change_messages", *_MESSAGES)
    serving = RunTables(spark, job_dir(spark, "serving_repairs", uuid.uuid4().hex))

    def repair(table: str) -> dict:
        spec = schemas.TABLES[table]
        load_inserts(messages, serving, spec, "inserts")
        return {"repairs": repair_serving(messages, serving, spec, "repair")}

    out = None
    for table, report in zip(schemas.TABLES, for_each(schemas.TABLES, repair)):
        if report["error"]:
            raise RuntimeError(f"{table}: {report['error']}")
        part = report["repairs"].select(F.lit(table).alias("table_name"), "id", "action", "changed")
        out = part if out is None else out.union(part)
    return out


def replay(quarantined: DataFrame, serving: RunTables, run: str) -> DataFrame:
    """Mend quarantined messages and apply them to the serving tables, where they
    never replace a newer event of their id. What is lost is kept with its text, in
    the table ``replayed``. Returns the outcome of every message; a second replay
    changes nothing."""
    serving.append(rp.repair_outcomes(rp.mended_messages(quarantined)), "replayed", run)
    outcomes = serving.read("replayed", run=run)
    apply_log(outcomes.where("outcome = 'repaired'").select(*_MESSAGES), serving, run)
    return outcomes


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every quarantined message when it was mended and replayed
    over tables that hold all usable ones."""
    messages = Tables(spark, tables_dir)("change_messages", *_MESSAGES)
    serving = RunTables(spark, job_dir(spark, "replay_quarantine", uuid.uuid4().hex))
    apply_log(messages, serving, "log")
    return replay(ch.quarantine_changes(messages), serving, "replay").select(
        "topic", "partition", "offset", "reason", "outcome", "op", "ts_ms", "row_id")
