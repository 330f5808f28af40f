"""Data-quality checks: laws of tickers, reconciliation with trades, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.numeric import is_numeric_text
from tickvault.functions.ordering import trade_order_key
from tickvault.functions.timeutil import DAY_US, HOUR_US
from tickvault.operators import klines as kl
from tickvault.operators import trades as tr
from tickvault.operators.klines import _broken_rules
from tickvault.operators.sequences import integer_gaps, with_next_value


def check_ticker(ticker: DataFrame) -> DataFrame:
    """One row per daily ticker row and broken rule."""
    lo, hi = F.col("low_price"), F.col("high_price")
    rules = {
        "id_range": (F.col("count") > 0)
        & (F.col("count") != F.col("last_id") - F.col("first_id") + 1),
        "empty_ids": (F.col("count") == 0)
        & ((F.col("first_id") != -1) | (F.col("last_id") != -1)),
        "range": (hi < lo) | (F.col("open_price") < lo) | (F.col("open_price") > hi)
        | (F.col("last_price") < lo) | (F.col("last_price") > hi),
        "window": F.unix_micros("close_time") - F.unix_micros("open_time") != DAY_US,
        "quote_volume_text": F.col("quote_volume").isNotNull()
        & ~is_numeric_text(F.col("quote_volume")),
    }
    return _broken_rules(ticker, ["id", "symbol", "close_time"], rules)


def reconcile_bars(klines: DataFrame, trades: DataFrame) -> DataFrame:
    """Polled bars against bars rebuilt from trades, classified per bar:
    ``only_klines``, ``only_trades``, ``match`` or ``differ``."""
    cols = ("open_price", "high_price", "low_price", "close_price", "volume", "num_trades")
    k = (kl.final_klines(klines)
         .select("symbol", "open_time", F.lit(True).alias("_k"),
                 *[F.col(c).alias("k_" + c) for c in cols]))
    t = (tr.ohlcv_bars(trades)
         .select("symbol", "open_time", F.lit(True).alias("_t"),
                 *[F.col(c).alias("t_" + c) for c in cols]))
    j = k.join(t, ["symbol", "open_time"], "full_outer")
    kv, tv = F.col("k_volume"), F.col("t_volume")
    vol_ok = F.coalesce(F.abs(kv - tv) <= F.lit(1e-9) * F.greatest(F.abs(kv), F.abs(tv)),
                        F.lit(False))
    same = vol_ok
    for c in ("open_price", "high_price", "low_price", "close_price", "num_trades"):
        same = same & F.coalesce(F.col("k_" + c) == F.col("t_" + c), F.lit(False))
    status = (F.when(F.col("_t").isNull(), F.lit("only_klines"))
              .when(F.col("_k").isNull(), F.lit("only_trades"))
              .when(same, F.lit("match")).otherwise(F.lit("differ")))
    return j.select("symbol", "open_time", status.alias("status"),
                    F.col("k_close_price").alias("kline_close"),
                    F.col("t_close_price").alias("trade_close"),
                    F.col("k_volume").alias("kline_volume"),
                    F.col("t_volume").alias("trade_volume"),
                    F.col("k_num_trades").alias("kline_trades"),
                    F.col("t_num_trades").alias("trade_trades"))



def reconcile_ticker(ticker: DataFrame, trades: DataFrame,
                     slice_us: int = HOUR_US) -> DataFrame:
    """Each reported ticker against count, volume and last price rebuilt from
    the trades in its own window ``(open_time, close_time]``.

    Time is cut into right-closed slices, whole hours by default. Slices fully
    inside a window use the slice's totals, looked up once per symbol and pair
    of end slices. The partial slices at the two ends use running totals, taken
    forwards up to ``close_time`` and backwards down to ``open_time``, so every
    trade is added once per direction, however many fall into one slice.
    """
    def slice_end(us):
        return us + F.pmod(-us, F.lit(slice_us))

    t = (tr.priced_trades(trades)
         .select("symbol", "trade_id", "time", F.unix_micros("time").alias("_t"), "price", "qty")
         .withColumn("_e", slice_end(F.col("_t"))))
    slices = t.groupBy("symbol", "_e").agg(
        F.count(F.lit(1)).alias("n"), F.sum("qty").alias("v"),
        F.max_by("price", trade_order_key(F.col("time"), F.col("trade_id"))).alias("last"))

    tk = ticker.select("id", "symbol", F.col("count").alias("reported_count"),
                       F.col("volume").alias("reported_volume"),
                       F.col("last_price").alias("reported_last"),
                       F.unix_micros("open_time").alias("_o"),
                       F.unix_micros("close_time").alias("_c"))
    tk = tk.withColumn("_eo", slice_end(F.col("_o"))).withColumn("_ec", slice_end(F.col("_c")))

    # Window ends take their place among the trades, after those of the same instant.
    ends = (tk.select("symbol", "id", F.explode(F.array(
                F.struct(F.col("_o").alias("_t"), F.lit(1).alias("_end")),
                F.struct(F.col("_c").alias("_t"), F.lit(2).alias("_end")))).alias("_p"))
            .select("symbol", "id", "_p.*").withColumn("_e", slice_end(F.col("_t"))))
    line = (t.select("symbol", "_e", "_t", F.lit(0).alias("_end"), "trade_id", "price", "qty")
            .unionByName(ends, allowMissingColumns=True))
    by = Window.partitionBy("symbol", "_e").rowsBetween(Window.unboundedPreceding, 0)
    upto = by.orderBy("_t", "_end", "trade_id")
    after = by.orderBy(F.desc("_t"), F.desc("_end"), F.desc("trade_id"))
    is_open, is_close = F.col("_end") == 1, F.col("_end") == 2
    parts = (line.select("id", "_end",
                         F.count("qty").over(upto).alias("upto_n"),
                         F.sum("qty").over(upto).alias("upto_v"),
                         F.last("price", ignorenulls=True).over(upto).alias("upto_last"),
                         F.count("qty").over(after).alias("after_n"),
                         F.sum("qty").over(after).alias("after_v"),
                         F.first("price", ignorenulls=True).over(after).alias("after_last"))
             .where(F.col("_end") > 0)
             .groupBy("id").agg(
                 *[F.max(F.when(is_open, F.col(c))).alias("o_" + c)
                   for c in ("upto_n", "upto_v", "after_n", "after_v", "after_last")],
                 *[F.max(F.when(is_close, F.col(c))).alias("c_" + c)
                   for c in ("upto_n", "upto_v", "upto_last")]))

    # Many windows share their whole slices, so these are added up once for all of them.
    span = ["symbol", "_eo", "_ec"]
    whole = (tk.where(F.col("_ec") - F.col("_eo") > slice_us).select(*span).distinct()
             .withColumn("_e", F.explode(F.sequence(F.col("_eo") + slice_us,
                                                    F.col("_ec") - slice_us, F.lit(slice_us))))
             .join(slices, ["symbol", "_e"])
             .groupBy(*span).agg(F.sum("n").alias("w_n"), F.sum("v").alias("w_v"),
                                 F.max_by("last", "_e").alias("w_last")))

    j = tk.join(parts, "id", "left").join(whole, span, "left")
    same_slice = F.col("_eo") == F.col("_ec")
    n_same = F.col("c_upto_n") - F.col("o_upto_n")
    count = F.when(F.col("_o") >= F.col("_c"), F.lit(0)).when(same_slice, n_same).otherwise(
        F.col("o_after_n") + F.coalesce("w_n", F.lit(0)) + F.col("c_upto_n"))
    zero = F.lit(0.0)
    volume = F.when(same_slice, F.col("c_upto_v") - F.coalesce("o_upto_v", zero)).otherwise(
        F.coalesce("o_after_v", zero) + F.coalesce("w_v", zero) + F.coalesce("c_upto_v", zero))
    last = F.when(same_slice, F.col("c_upto_last")).otherwise(
        F.coalesce("c_upto_last", "w_last", "o_after_last"))
    return j.select("id", "symbol", "reported_count", count.alias("computed_count"),
                    "reported_volume", F.when(count > 0, volume).alias("computed_volume"),
                    "reported_last", F.when(count > 0, last).alias("computed_last"))


def trade_id_gaps(trades: DataFrame, chunk_width: int = 1_000_000) -> DataFrame:
    """Ranges of exchange trade ids missing between loaded trades of a symbol."""
    ids = trades.select("symbol", "trade_id").where(F.col("trade_id").isNotNull()).distinct()
    return integer_gaps(ids, ["symbol"], "trade_id", chunk_width)


def price_staleness(prices: DataFrame, as_of: str) -> DataFrame:
    """How regularly each symbol's last price was polled and how stale it is."""
    end = F.to_timestamp(F.lit(as_of))
    polls = (prices.where(F.col("time") <= end).select("symbol", "time").distinct()
             .withColumn("_t", F.unix_micros("time")))
    nxt = with_next_value(polls, ["symbol"], "_t", F.floor(F.col("_t") / F.lit(DAY_US)), "_n")
    g = nxt.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        (F.max(F.col("_n") - F.col("_t")) / 1e6).alias("max_gap_s"))
    return g.select("symbol", "polls", "first_time", "last_time", "max_gap_s",
                    ((F.unix_micros(end) - F.unix_micros("last_time")) / 1e6).alias("age_s"))
