"""Extraction jobs: request planning, fetching and feed normalisation."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.operators import feeds as fd
from tickvault.plans.tasks import for_each
from tickvault.session import checkpoint_root, job_dir
from tickvault.sources import requests as rq
from tickvault.sources.sinks import write_new_table
from tickvault.sources.stores import RunTables
from tickvault.sources.tables import Tables

log = logging.getLogger(__name__)

#: What had landed by then is the first of two loads (UTC).
FIRST_LOAD = "2026-03-06 00:00:00"
_LOADED = StructType().add("response_id", "long")
_RAW = ("response_id", "feed", "symbol", "status", "body", "fetched_at")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("raw_responses", *_RAW)


def normalize_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-book responses as one row per price level."""
    return fd.normalize(_raw(spark, tables_dir), "depth")


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-trade responses as one typed row per trade."""
    return fd.normalize(_raw(spark, tables_dir), "trades")


def normalize_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candlestick responses as one typed row per bar."""
    return fd.normalize(_raw(spark, tables_dir), "klines")


def normalize_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour ticker responses as one typed row per response."""
    return fd.normalize(_raw(spark, tables_dir), "ticker")


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-price responses as one row per response, at the fetch time."""
    return fd.normalize(_raw(spark, tables_dir), "price")


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response that was not a success."""
    return fd.failed_responses(_raw(spark, tables_dir))


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request per listed symbol and feed."""
    return rq.plan_requests(Tables(spark, tables_dir)("symbols", "symbol"))


def fetch_with(spark: SparkSession, tables_dir: str, transport, tasks: int = 16) -> DataFrame:
    """Plan requests for the listed symbols and run them through ``transport``."""
    return rq.fetch_responses(plan_requests(spark, tables_dir), transport, tasks)


def ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Load landed responses into the five feed tables under ``out_dir``, a
    folder this run creates.

    Feeds load in the order price, ticker, klines, trades, depth. Each run
    builds complete feed tables from all landed responses in its own folder,
    so a rerun after a stop loads every response exactly once and never
    appends to a partial earlier run. Failed responses and rejected
    elements are written beside the tables with their status, body and
    reason. A feed that fails does not stop the others; the error is raised
    once all feeds have been tried.

    Returns one row per feed: ``feed, responses, failed, rows_written,
    rows_rejected``.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    # De-duplicate once and cut the lineage; every feed then reads this.
    responses = fd.distinct_responses(raw).checkpoint(eager=True)
    counts = {r["feed"]: r for r in responses.groupBy("feed").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~F.col("status").eqNullSafe(200), 1)).alias("failed")).collect()}
    failed = fd.split_responses(responses)[1].select(*_RAW)
    write_new_table(failed, os.path.join(out_dir, "failed_responses"))
    report, errors = [], []
    for feed in fd.FEED_ORDER:
        table = fd.FEED_TABLE[feed]
        written = rejected = 0
        elements = None
        try:
            elements = fd.ELEMENTS[feed](responses, distinct=True).persist()
            rows = Observation(f"{feed}_rows")
            rejects = Observation(f"{feed}_rejects")
            good = elements.where(F.col("reason").isNull()).select(*fd.FEED_COLUMNS[feed])
            write_new_table(good.observe(rows, F.count(F.lit(1)).alias("n")),
                            os.path.join(out_dir, table))
            bad = elements.where(F.col("reason").isNotNull()).select(
                F.lit(feed).alias("feed"), "response_id", "reason", "element")
            write_new_table(bad.observe(rejects, F.count(F.lit(1)).alias("n")),
                            os.path.join(out_dir, "rejected", feed))
            written, rejected = rows.get["n"], rejects.get["n"]
        except Exception as err:  # one feed's failure must not stop the next
            log.error("loading %s failed: %s", feed, err)
            errors.append((feed, err))
        finally:
            if elements is not None:
                elements.unpersist()
        c = counts.get(feed)
        report.append((feed, int(c["responses"]) if c else 0, int(c["failed"]) if c else 0,
                       written, rejected))
    if errors:
        raise RuntimeError(f"feeds failed to load: {[f for f, _ in errors]}") from errors[0][1]
    return spark.createDataFrame(
        report, "feed string, responses bigint, failed bigint, rows_written bigint, "
                "rows_rejected bigint")


def ingest_incremental(raw: DataFrame, tables: RunTables, run: str, target=None) -> list[dict]:
    """Load only responses that no finished run has loaded yet.

    The five feed tables are kept in ``tables``, each row under a new unique id, with
    failed responses in ``failed_<feed>`` and elements that cannot be typed in
    ``rejected_<feed>``. A feed's rows and the list of its loaded responses count
    together, so a run that stopped part-way is completed by repeating it, or by
    the next one. ``target``, for example the tables of a relational database, gets
    a copy of the run's rows. A feed that fails does not stop the others.

    Returns, per feed, responses, failed, rows_added and rows_rejected of this run,
    and the error if there was one."""
    def load(feed: str) -> dict:
        table = fd.FEED_TABLE[feed]
        if not tables.entries(f"responses_{feed}", run):
            new = fd.distinct_responses(raw.where(F.col("feed") == feed))
            new = new.join(tables.read(f"responses_{feed}", _LOADED).select("response_id"), "response_id", "left_anti").persist()
            elements = fd.ELEMENTS[feed](new, distinct=True).persist()
            try:
                good = elements.where(F.col("reason").isNull()).select(*fd.FEED_COLUMNS[feed])
                tables.commit(run, {
                    table: tables.numbered(good, table),
                    f"rejected_{feed}": elements.where(F.col("reason").isNotNull()).select("response_id", "reason", "element"),
                    f"failed_{feed}": fd.split_responses(new)[1],
                    f"responses_{feed}": new.select("response_id")})
            finally:
                elements.unpersist()
                new.unpersist()
        if target is not None:
            target.append(tables.read(table, run=run), table, run)
        counted = {"responses": f"responses_{feed}", "failed": f"failed_{feed}", "rows_added": table,
                   "rows_rejected": f"rejected_{feed}"}
        return {name: tables.entries(t, run)[0].rows for name, t in counted.items()}

    return [{"feed": feed, **report} for feed, report in zip(fd.FEED_ORDER, for_each(fd.FEED_ORDER, load))]


def fetched_before(raw: DataFrame, cutoff: str | None) -> DataFrame:
    """Responses fetched before ``cutoff`` (UTC), or all."""
    return raw if cutoff is None else raw.where(F.unix_micros("fetched_at") < F.unix_micros(F.lit(f"{cutoff}Z").cast("timestamp")))


def incremental_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What two incremental loads add and reject per feed: one of the responses that
    had landed by ``FIRST_LOAD``, and one of all."""
    raw = _raw(spark, tables_dir)
    tables = RunTables(spark, job_dir(spark, "ingest_incremental", uuid.uuid4().hex))
    columns = "run int, feed string, responses long, failed long, rows_added long, rows_rejected long"
    rows = []
    for run, cutoff in ((1, FIRST_LOAD), (2, None)):
        for report in ingest_incremental(fetched_before(raw, cutoff), tables, str(run)):
            if report["error"]:
                raise RuntimeError(f"{report['feed']}: {report['error']}")
            rows.append((run, *(report[c.split()[0]] for c in columns.split(", ")[1:])))
    return spark.createDataFrame(rows, columns)


def ingest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed responses into feed tables under the checkpoint
    folder and report per feed what was loaded and what failed."""
    run = uuid.uuid4().hex
    out = job_dir(spark, "ingest_snapshot", _folder_tag(tables_dir), f"run-{run}")
    return ingest(_raw(spark, tables_dir), out)


def _folder_tag(path: str) -> str:
    import hashlib

    return hashlib.sha1((path if "://" in path else os.path.abspath(path)).encode()).hexdigest()[:12]
