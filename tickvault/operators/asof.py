"""As-of joins: each left row takes the latest right row at or before it.

Spark has no native as-of join. Both sides are unioned and sorted per
``(by, time slice)``; a running ``last(..., ignorenulls)`` carries the latest
right row forward. Left rows whose slice has no earlier right row take the
carry of earlier slices, read from the last row of each slice (one row per
slice) with a small window over those rows.
No task receives more than one slice of one key, so a hot symbol is spread
over many tasks and no pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timeutil import HOUR_US


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_time: str,
              right_time: str, right_tie: str, right_cols: list[str],
              slice_us: int = HOUR_US) -> DataFrame:
    """``left`` plus ``match``: a struct of ``right_cols`` from the right row
    with the latest ``right_time <= left_time`` (ties by highest
    ``right_tie``), null when there is none.

    ``right_cols`` must include ``right_time`` and ``right_tie`` if the
    caller needs them in the output.
    """
    lcols = left.columns
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    L = left.select(*by, lt.alias("_t"), F.lit(1).alias("_side"),
                    F.lit(None).cast("bigint").alias("_tie"),
                    F.struct(*lcols).alias("_left"),
                    F.lit(None).cast(right.select(F.struct(*right_cols)).schema[0].dataType)
                    .alias("_right"))
    R = right.select(*by, rt.alias("_t"), F.lit(0).alias("_side"),
                     F.col(right_tie).cast("bigint").alias("_tie"),
                     F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType)
                     .alias("_left"),
                     F.struct(*right_cols).alias("_right"))
    u = L.unionByName(R).withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_us)))
    w = (Window.partitionBy(*by, "_slice")
         .orderBy("_t", "_side", F.col("_tie").asc_nulls_first()))
    u = (u.withColumn("_in_slice", F.last("_right", ignorenulls=True)
                      .over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_slice_end", F.lead("_side").over(w).isNull()))

    # The last row of each slice carries the slice's latest right row; one
    # row per slice is carried forward to later slices by a window over the
    # slice summaries, which are small, so no second pass over the rows.
    ws = (Window.partitionBy(*by).orderBy("_slice")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = (u.where(F.col("_slice_end"))
             .select(*by, "_slice", F.col("_in_slice").alias("_last"))
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(ws))
             .select(*by, "_slice", "_carry"))
    probes = u.where(F.col("_side") == 1).join(carry, [*by, "_slice"], "left")
    return probes.select("_left.*", F.coalesce("_in_slice", "_carry").alias("match"))


def price_vs_trade(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Each polled price against the last trade at or before the poll."""
    t = trades.select("symbol", "trade_id", F.col("price").alias("trade_price"),
                      F.col("time").alias("trade_time"))
    j = asof_join(prices.select("id", "symbol", "time", "price"), t, ["symbol"], "time",
                  "trade_time", "trade_id", ["trade_id", "trade_price", "trade_time"])
    tp = F.col("match.trade_price")
    return j.select("id", "symbol", "time", "price", F.col("match.trade_id").alias("trade_id"),
                    tp.alias("trade_price"), F.col("match.trade_time").alias("trade_time"),
                    F.when(tp != 0, (F.col("price") - tp) / tp * 10000).alias("diff_bps"))


def trade_side(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Buyer/seller initiation of each trade against the mid of the latest
    snapshot at or before it. ``snapshots``: ``symbol, update_id,
    snapshot_time, mid``."""
    j = asof_join(trades.select("symbol", "trade_id", "time", "price"), snapshots, ["symbol"],
                  "time", "snapshot_time", "update_id", ["update_id", "mid"])
    mid = F.col("match.mid")
    side = (F.when(F.col("price") > mid, F.lit("buy"))
            .when(F.col("price") < mid, F.lit("sell")).otherwise(F.lit("none")))
    return j.select("symbol", "trade_id", "time", "price",
                    F.col("match.update_id").alias("update_id"), mid.alias("mid"),
                    side.alias("side"))
