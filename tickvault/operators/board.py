"""The state of every symbol's market, from trades and order books that arrive in any order.

Both feeds are brought to one shape, an event: a trade, or a level of a book. The
events of one trade or book make up its fact, which later copies may correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.ordering import pack_order_key
from tickvault.functions.timeutil import DAY_US, utc_day

FACT_KEY = ["symbol", "kind", "number"]
DAY_KEY = ["symbol", "kind", "day"]
BOARD_COLUMNS = ["symbol", "last_price", "last_time", "change_pct", "volume", "best_bid", "best_ask"]
_VALUES = ["time", "price", "qty", "bid", "ask"]


def trade_events(trades: DataFrame) -> DataFrame:
    """Loads of trades; of several, the one with the smallest ``rank`` counts."""
    none = F.lit(None).cast("double")
    return trades.select("symbol", F.lit("trade").alias("kind"), F.col("trade_id").alias("number"),
                         F.col("id").alias("rank"), "time", "price", "qty", none.alias("bid"), none.alias("ask"))


def book_events(book: DataFrame) -> DataFrame:
    """Levels of books; a book's time is that of its earliest row."""
    none = F.lit(None).cast("double")
    return book.select("symbol", F.lit("book").alias("kind"), F.col("update_id").alias("number"),
                       F.unix_micros("captured_at").alias("rank"), F.col("captured_at").alias("time"),
                       none.alias("price"), none.alias("qty"),
                       *[F.when(F.col("side") == side, F.col("price")).alias(side) for side in ("bid", "ask")])


def facts(events: DataFrame) -> DataFrame:
    """One row per trade and book. ``since`` and ``until`` span the times of all its
    copies, so whoever reads a span of time finds the fact that replaced an older one."""
    return events.groupBy(*FACT_KEY).agg(
        *[F.min_by(c, "rank").alias(c) for c in ("time", "price", "qty")],
        F.max("bid").alias("bid"), F.min("ask").alias("ask"),
        F.min("time").alias("since"), F.max("time").alias("until"))


def _counted():
    """Books, and trades with a price and a quantity."""
    return (F.col("kind") == "book") | (F.col("price").isNotNull() & F.col("qty").isNotNull())


def touched_days(changed: DataFrame) -> DataFrame:
    """The days on which changed facts lie or lay."""
    days = F.sequence(utc_day(F.col("since")), utc_day(F.col("until")))
    return changed.select("symbol", "kind", F.explode(days).alias("day")).distinct()


def last_of_days(current: DataFrame, days: DataFrame) -> DataFrame:
    """Each symbol's last trade and last book of the given days; ``time`` is null where
    none is left. ``current`` holds at least all facts of these days."""
    order = pack_order_key(F.unix_micros("time"), F.col("number"))
    last = (current.where(_counted()).withColumn("day", utc_day(F.col("time"))).join(days, DAY_KEY, "left_semi")
            .groupBy(*DAY_KEY).agg(F.max(order).alias("order"), *[F.max_by(c, order).alias(c) for c in _VALUES]))
    return days.join(last, DAY_KEY, "left")


def last_of_symbols(days: DataFrame) -> DataFrame:
    """Last trade and last book of each symbol over all its days."""
    def last(kind: str, column: str):
        return F.max_by(column, F.when(F.col("kind") == kind, F.col("order")))
    return days.groupBy("symbol").agg(
        last("trade", "price").alias("last_price"), last("trade", "time").alias("last_time"),
        last("book", "bid").alias("best_bid"), last("book", "ask").alias("best_ask"))


def board(last: DataFrame, recent: DataFrame, now_us: int, window_us: int = DAY_US) -> DataFrame:
    """The board at ``now_us``: ``recent`` holds at least all trades of the window before it.
    Symbols without a trade have no ``last_time``."""
    age = F.lit(now_us) - F.unix_micros("time")
    order = pack_order_key(F.unix_micros("time"), F.col("number"))
    window = (recent.where((F.col("kind") == "trade") & _counted() & (age >= 0) & (age < window_us))
              .groupBy("symbol").agg(F.sum("qty").alias("volume"), F.min_by("price", order).alias("first_price")))
    change = F.when(F.col("first_price") != 0, (F.col("last_price") / F.col("first_price") - 1) * 100)
    return last.join(window, "symbol", "left").select(
        "symbol", "last_price", "last_time", change.alias("change_pct"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"), "best_bid", "best_ask")
