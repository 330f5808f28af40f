"""Daily trading totals, kept current from the change stream of the trade table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.operators import totals as tt
from tickvault.streaming import jobs
from tickvault.streaming.sinks import BatchPartitionSink, Store, deliver_to


def _latest(events: DataFrame) -> DataFrame:
    return ch.latest_events(events).select(*events.columns)


def start_daily_totals(spark: SparkSession, tables_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None, store: Store | None = None,
                       messages: DataFrame | None = None):
    """Keep each symbol's daily totals current while trades are inserted, corrected
    and deleted.

    Each batch's latest event per row is recorded. The days that the changed rows
    touched, before or after the change, are then summed anew from the recorded rows,
    so that totals never drift, and a day without trades left loses its row. Late
    events lose against newer recorded ones. Pass ``messages`` to read another stream
    with the message columns."""
    base = jobs.state_dir(spark, "daily_totals", tables_dir)
    events = BatchPartitionSink(os.path.join(base, "events"), _latest, jobs.COMPACT_EVERY)
    totals = BatchPartitionSink(os.path.join(base, "totals"), jobs._latest_version_rows(tt.TOTALS_KEY), jobs.COMPACT_EVERY,
                                deliver_to(store, "daily_totals", tt.TOTALS_KEY, tt.TOTALS_COLUMNS, deleted=F.col("_deleted")))
    spec = schemas.RECENT_TRADES

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events.write(ch.latest_events(ch.change_events(batch, spec)), batch_id)
        recorded = events.read(spark)
        after = tt.dated_trades(recorded)
        if batch_id == 0:
            totals.write(tt.daily_totals(after).withColumn("_deleted", F.lit(False)), batch_id)
            return
        before = tt.dated_trades(events.read(spark, before_batch=batch_id))
        ids = recorded.where(F.col("batch_id") == batch_id).select("id")
        days = tt.touched_days(before, after, ids).persist()
        try:
            fresh = days.join(tt.daily_totals(after, days), tt.TOTALS_KEY, "left")
            totals.write(fresh.select(*tt.TOTALS_COLUMNS, F.col("trades").isNull().alias("_deleted")), batch_id)
        finally:
            days.unpersist()

    if messages is None:
        messages = jobs.read_stream(spark, tables_dir, "change_messages", max_files_per_trigger)
    query = jobs.start(jobs._topic_stream(spark, tables_dir, spec, messages), handle, os.path.join(base, "checkpoint"),
                       f"daily_totals_{id(totals)}", available_now)
    return query, totals


def daily_totals_table(spark: SparkSession, totals: BatchPartitionSink) -> DataFrame:
    """The totals as the latest batch that touched each day left them."""
    return jobs.latest_versions(totals, spark, tt.TOTALS_KEY).select(*tt.TOTALS_COLUMNS)


def run_daily_totals(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily totals after all changes that have landed."""
    query, totals = start_daily_totals(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return daily_totals_table(spark, totals)
