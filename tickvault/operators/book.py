"""Order-book snapshot operators.

A snapshot is ``(symbol, update_id)``; a re-fetched unchanged book repeats
its rows with later capture times, so a ``(side, price)`` level counts once,
from the row with the latest ``captured_at`` then highest ``id``. Windows
here are per snapshot side, which holds a bounded number of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.ordering import pack_order_key
from tickvault.functions.timeutil import utc_day

SNAPSHOT = ["symbol", "update_id"]


LEVEL = [*SNAPSHOT, "side", "price"]


def snapshot_levels(book: DataFrame) -> DataFrame:
    """Each ``(symbol, update_id, side, price)`` level once: the row with the
    latest ``captured_at``, then highest ``id`` (a packed order key keeps the
    aggregation hash-based)."""
    key = pack_order_key(F.unix_micros("captured_at"), F.col("id"))
    other = [c for c in book.columns if c not in LEVEL]
    return (book.groupBy(*LEVEL).agg(*[F.max_by(c, key).alias(c) for c in other])
            .select(*book.columns))


def _best_first(side: Column, price: Column) -> Column:
    """Sort key placing the best level first: bids high to low, asks low to high."""
    return F.when(side == "bid", -price).otherwise(price)


def ranked_levels(book: DataFrame) -> DataFrame:
    """Distinct levels with ``level`` 1 = best price on each side."""
    w = Window.partitionBy(*SNAPSHOT, "side").orderBy(_best_first(F.col("side"), F.col("price")))
    return snapshot_levels(book).withColumn("level", F.row_number().over(w))


def spread_series(book: DataFrame) -> DataFrame:
    """Best bid, best ask, mid, spread and spread in basis points per snapshot."""
    g = book.groupBy(*SNAPSHOT).agg(
        F.min("captured_at").alias("captured_at"),
        F.max(F.when(F.col("side") == "bid", F.col("price"))).alias("best_bid"),
        F.min(F.when(F.col("side") == "ask", F.col("price"))).alias("best_ask"))
    g = g.where(F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull())
    mid = (F.col("best_bid") + F.col("best_ask")) / 2
    spread = F.col("best_ask") - F.col("best_bid")
    return g.select(*SNAPSHOT, "captured_at", "best_bid", "best_ask", mid.alias("mid"),
                    spread.alias("spread"),
                    F.when(mid != 0, spread / mid * 10000).alias("spread_bps"))


def crossed_books(book: DataFrame) -> DataFrame:
    """Snapshots whose best bid is at or above their best ask."""
    return (spread_series(book).where(F.col("best_bid") >= F.col("best_ask"))
            .select(*SNAPSHOT, "best_bid", "best_ask", "captured_at"))


def book_imbalance(book: DataFrame, n: int = 5) -> DataFrame:
    """Quantity imbalance of the top ``n`` levels on each side."""
    top = ranked_levels(book).where(F.col("level") <= n)
    g = top.groupBy(*SNAPSHOT).agg(
        F.sum(F.when(F.col("side") == "bid", F.col("quantity"))).alias("bid_qty"),
        F.sum(F.when(F.col("side") == "ask", F.col("quantity"))).alias("ask_qty"),
        F.count(F.when(F.col("side") == "bid", 1)).alias("_bids"),
        F.count(F.when(F.col("side") == "ask", 1)).alias("_asks"))
    g = g.where((F.col("_bids") > 0) & (F.col("_asks") > 0))
    total = F.col("bid_qty") + F.col("ask_qty")
    return g.select(*SNAPSHOT, "bid_qty", "ask_qty",
                    F.when(total != 0, (F.col("bid_qty") - F.col("ask_qty")) / total)
                    .alias("imbalance"))


def depth_curve(book: DataFrame) -> DataFrame:
    """Cumulative quantity and notional by level, outward from the best price."""
    lv = ranked_levels(book)
    w = (Window.partitionBy(*SNAPSHOT, "side").orderBy("level")
         .rowsBetween(Window.unboundedPreceding, 0))
    return lv.select(*SNAPSHOT, "side", F.col("level").cast("int").alias("level"), "price",
                     "quantity",
                     F.sum("quantity").over(w).alias("cum_quantity"),
                     F.sum(F.col("price") * F.col("quantity")).over(w).alias("cum_notional"))


def snapshot_times(book: DataFrame) -> DataFrame:
    """Each snapshot with its time, the earliest capture of its rows."""
    return book.groupBy(*SNAPSHOT).agg(F.min("captured_at").alias("snapshot_time"))


def book_depth(book: DataFrame, n: int = 10) -> DataFrame:
    """The best ``n`` levels per side of each symbol's latest snapshot.

    The latest snapshot per symbol is a hash aggregate over snapshot times;
    its one row per symbol then semi-joins the levels.
    """
    times = snapshot_times(book)
    key = pack_order_key(F.unix_micros("snapshot_time"), F.col("update_id"))
    latest = times.groupBy("symbol").agg(F.max_by("update_id", key).alias("update_id"))
    levels = book.join(latest, SNAPSHOT, "left_semi")
    return (ranked_levels(levels).where(F.col("level") <= n)
            .select(*SNAPSHOT, "side", F.col("level").cast("int").alias("rank"), "price",
                    "quantity", "captured_at"))


def liquidity_daily(book: DataFrame, n: int = 5) -> DataFrame:
    """Per symbol and UTC day: snapshots, mean spread (bps) and mean top-``n`` depth."""
    s = spread_series(book)
    i = book_imbalance(book, n)
    j = s.join(i, SNAPSHOT)
    return (j.withColumn("day", utc_day(F.col("captured_at")))
            .groupBy("symbol", "day").agg(
                F.count(F.lit(1)).alias("snapshots"),
                F.avg("spread_bps").alias("mean_spread_bps"),
                F.avg(F.col("bid_qty") + F.col("ask_qty")).alias("mean_depth")))


def book_changes(book: DataFrame) -> DataFrame:
    """Per snapshot, how its levels differ from the symbol's previous
    snapshot (by snapshot time, ties by update id).

    ``added`` levels are prices the previous snapshot lacked on that side,
    ``removed`` the reverse, ``resized`` prices whose quantity changed and
    ``unchanged`` the rest. The first snapshot of a symbol has no previous
    one and gives no row. Snapshots are ordered with a window over snapshot
    times (one row per poll), not over levels.
    """
    times = snapshot_times(book)
    w = Window.partitionBy("symbol").orderBy("snapshot_time", "update_id")
    pairs = (times.withColumn("prev_update_id", F.lag("update_id").over(w))
             .where(F.col("prev_update_id").isNotNull())
             .select("symbol", "update_id", "prev_update_id"))
    lv = snapshot_levels(book).select("symbol", "update_id", "side", "price", "quantity")
    cur = lv.join(pairs, ["symbol", "update_id"])
    prev = lv.select("symbol", F.col("update_id").alias("prev_update_id"), "side", "price",
                     F.col("quantity").alias("prev_quantity"))
    j = (cur.join(prev, ["symbol", "prev_update_id", "side", "price"], "full_outer")
         .join(pairs.select("symbol", F.col("update_id").alias("_u"), "prev_update_id"),
               ["symbol", "prev_update_id"]))
    j = j.withColumn("update_id", F.coalesce("update_id", "_u"))
    kind = (F.when(F.col("prev_quantity").isNull() & F.col("quantity").isNotNull(), "added")
            .when(F.col("quantity").isNull() & F.col("prev_quantity").isNotNull(), "removed")
            .when(F.col("quantity") != F.col("prev_quantity"), "resized")
            .otherwise("unchanged"))
    j = j.withColumn("_kind", kind)
    return j.groupBy("symbol", "update_id", "prev_update_id").agg(
        F.count(F.when(F.col("_kind") == "added", 1)).alias("added"),
        F.count(F.when(F.col("_kind") == "removed", 1)).alias("removed"),
        F.count(F.when(F.col("_kind") == "resized", 1)).alias("resized"),
        F.count(F.when(F.col("_kind") == "unchanged", 1)).alias("unchanged"))
