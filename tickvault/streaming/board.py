"""A live market board, kept current from the trade and the order-book stream together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.timeutil import DAY_US
from tickvault.operators import board as bd
from tickvault.streaming import jobs
from tickvault.streaming.sinks import BatchPartitionSink, Store, deliver_to


def _newest(key: list[str]):
    return jobs._max_by_key(key, "batch_id")


def _newest_facts(facts: DataFrame) -> DataFrame:
    """The facts as last corrected, in order of time, so that readers of a few days skip the other files."""
    return _newest(bd.FACT_KEY)(facts).repartitionByRange("until").sortWithinPartitions("until")


def _instant(us: int):
    """A constant that file statistics are compared with."""
    return F.timestamp_micros(F.lit(us))


def start_market_board(spark: SparkSession, tables_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None, store: Store | None = None):
    """Keep each symbol's last price, 24-hour change and volume, and best bid and ask.

    The state store knows every trade and book, so that copies count once and late ones
    correct what they must. Each batch then looks again at the days that it touched and at the
    last 24 hours, and writes the whole board, as time has moved on for every symbol."""
    base = jobs.state_dir(spark, "market_board", tables_dir)
    facts = BatchPartitionSink(os.path.join(base, "facts"), _newest_facts, jobs.COMPACT_EVERY)
    days = BatchPartitionSink(os.path.join(base, "days"), _newest(bd.DAY_KEY), jobs.COMPACT_EVERY)
    board = BatchPartitionSink(os.path.join(base, "board"), _newest(["symbol"]), jobs.COMPACT_EVERY,
                               deliver_to(store, "market_board", ["symbol"], bd.BOARD_COLUMNS,
                                          deleted=F.col("last_time").isNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts.write(batch, batch_id)
        known = facts.read(spark)
        changed = known.where(F.col("batch_id") == batch_id)
        first, last = changed.agg(F.min(F.unix_micros("since")), F.max(F.unix_micros("until"))).first()
        if first is None:
            return
        near = known.where((F.col("until") >= _instant(first - DAY_US)) & (F.col("since") <= _instant(last + DAY_US)))
        days.write(bd.last_of_days(_newest(bd.FACT_KEY)(near), bd.touched_days(changed)), batch_id)
        symbols = bd.last_of_symbols(_newest(bd.DAY_KEY)(days.read(spark)))
        now = symbols.agg(F.coalesce(F.max(F.unix_micros("last_time")), F.lit(last))).first()[0]
        recent = known.where((F.col("kind") == "trade") & (F.col("until") > _instant(now - DAY_US)))
        board.write(bd.board(symbols, _newest(bd.FACT_KEY)(recent), now), batch_id)

    trades = jobs.read_stream(spark, tables_dir, "recent_trades", max_files_per_trigger)
    books = jobs.read_stream(spark, tables_dir, "order_book", max_files_per_trigger)
    stream = bd.facts(bd.trade_events(trades).unionByName(bd.book_events(books)))
    writer = (stream.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", os.path.join(base, "checkpoint")).queryName(f"market_board_{id(board)}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), board


def market_board_table(spark: SparkSession, board: BatchPartitionSink) -> DataFrame:
    """The board as the latest batch left it."""
    return _newest(["symbol"])(board.read(spark)).where(F.col("last_time").isNotNull()).select(*bd.BOARD_COLUMNS)


def run_market_board(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The board after all trades and books that have landed."""
    query, board = start_market_board(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return market_board_table(spark, board)
