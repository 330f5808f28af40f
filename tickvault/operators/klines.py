"""Operators over polled 30-minute candlesticks.

Polls return overlapping bars and the newest bar of a poll is still open, so
a bar ``(symbol, open_time)`` is taken from its latest load (highest ``id``).
Per-symbol windows here run over bars, which number 48 per symbol and day
whatever the trade volume, so a symbol's bars always fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timeutil import HALF_HOUR_US, utc_day
from tickvault.operators import pandas_steps

BAR_KEY = ["symbol", "open_time"]
KLINE_COLUMNS = ["symbol", "open_time", "open_price", "high_price", "low_price",
                 "close_price", "volume", "close_time", "num_trades"]


def final_klines(klines: DataFrame, with_versions: bool = False) -> DataFrame:
    """The latest load (highest ``id``) of every bar; ``versions`` counts
    its loads. One ``max_by`` per column keeps the aggregation hash-based."""
    other = [c for c in klines.columns if c not in (*BAR_KEY, "id")]
    aggs = [F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in other]]
    cols = list(klines.columns)
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
        cols.append("versions")
    return klines.groupBy(*BAR_KEY).agg(*aggs).select(*cols)


def newest_bars(klines: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` final bars of each symbol, newest first."""
    w = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
    return (final_klines(klines).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n).select(*KLINE_COLUMNS, "rank"))


def bar_returns(klines: DataFrame) -> DataFrame:
    """Log return of each final bar against the bar opening 30 minutes earlier."""
    bars = final_klines(klines).select("symbol", "open_time", "close_price")
    earlier = (Window.partitionBy("symbol").orderBy(F.unix_micros("open_time"))
               .rangeBetween(-HALF_HOUR_US, -HALF_HOUR_US))
    d = bars.withColumn("_pc", F.max("close_price").over(earlier))
    ok = (F.col("close_price") > 0) & (F.col("_pc") > 0)
    return d.select("symbol", "open_time", "close_price",
                    F.when(ok, F.log(F.col("close_price") / F.col("_pc"))).alias("log_return"))


def returns_only(klines: DataFrame) -> DataFrame:
    return bar_returns(klines).where(F.col("log_return").isNotNull())


def realized_volatility(klines: DataFrame) -> DataFrame:
    """Daily realised volatility: square root of the summed squared returns."""
    r = returns_only(klines).withColumn("day", utc_day(F.col("open_time")))
    return r.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias("realized_vol"))


def moving_average(klines: DataFrame, n: int = 20) -> DataFrame:
    """Simple moving average of the last ``n`` present bars' closes."""
    bars = final_klines(klines).select("symbol", "open_time", "close_price")
    w = Window.partitionBy("symbol").orderBy("open_time").rowsBetween(-(n - 1), 0)
    full = (F.count(F.lit(1)).over(w) == n) & (F.count("close_price").over(w) == n)
    return bars.select("symbol", "open_time", "close_price",
                       F.when(full, F.avg("close_price").over(w)).alias(f"sma_{n}"))


def ema_close(klines: DataFrame, n: int = 20) -> DataFrame:
    """Exponential moving average of closes, ``alpha = 2 / (n + 1)``.

    A recursion over each symbol's ordered bars: an ``applyInPandas`` per
    symbol, whose group is the symbol's bars (48 a day), never its trades.
    """
    alpha = 2.0 / (n + 1)
    bars = final_klines(klines).select("symbol", "open_time", "close_price")
    schema = "symbol string, open_time timestamp, close_price double, ema double"
    return (bars.groupBy("symbol").applyInPandas(pandas_steps.ema_of_group(alpha), schema)
            .withColumnRenamed("ema", f"ema_{n}"))


def resample_klines(klines: DataFrame) -> DataFrame:
    """Daily bars rolled up from the final 30-minute bars."""
    bars = final_klines(klines).withColumn("day", utc_day(F.col("open_time")))
    t = F.unix_micros("open_time")
    return bars.groupBy("symbol", "day").agg(
        F.min_by("open_price", t).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", t).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
        F.count(F.lit(1)).alias("bars"))


def _bar_grid(klines: DataFrame) -> DataFrame:
    """Every ``first + k * 30 min`` up to each symbol's last bar."""
    span = klines.groupBy("symbol").agg(F.min(F.unix_micros("open_time")).alias("_first"),
                                        F.max(F.unix_micros("open_time")).alias("_last"))
    return span.select("symbol", F.explode(F.sequence("_first", "_last", F.lit(HALF_HOUR_US)))
                       .alias("_t")).select("symbol", F.timestamp_micros("_t").alias("open_time"))


def missing_bars(klines: DataFrame) -> DataFrame:
    """Grid bars between each symbol's first and last bar that no poll returned."""
    present = klines.select(*BAR_KEY).distinct()
    grid = _bar_grid(present)
    last = present.groupBy("symbol").agg(F.max("open_time").alias("_last"))
    return (grid.join(present, BAR_KEY, "left_anti")
            .join(last, "symbol").where(F.col("open_time") < F.col("_last"))
            .select(*BAR_KEY))


def filled_bars(klines: DataFrame) -> DataFrame:
    """A gap-free bar series: missing grid bars become flat zero-volume bars
    at the latest earlier close. Bars off the grid only lend their close."""
    bars = final_klines(klines).select(*KLINE_COLUMNS)
    grid = _bar_grid(bars).withColumn("_grid", F.lit(True))
    present = bars.withColumn("_present", F.lit(True))
    j = (grid.join(present, BAR_KEY, "full_outer")
         .withColumn("filled", F.col("_present").isNull()))
    w = (Window.partitionBy("symbol").orderBy("open_time")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.when(~F.col("filled"), F.struct("close_price")), ignorenulls=True).over(w)
    j = j.withColumn("_prev", prev).where("_grid")
    fill = F.col("_prev.close_price")
    f = F.col("filled")
    return j.select(
        "symbol", "open_time",
        F.when(f, fill).otherwise(F.col("open_price")).alias("open_price"),
        F.when(f, fill).otherwise(F.col("high_price")).alias("high_price"),
        F.when(f, fill).otherwise(F.col("low_price")).alias("low_price"),
        F.when(f, fill).otherwise(F.col("close_price")).alias("close_price"),
        F.when(f, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(f, F.timestamp_micros(F.unix_micros("open_time") + F.lit(HALF_HOUR_US - 1000)))
        .otherwise(F.col("close_time")).alias("close_time"),
        F.when(f, F.lit(0).cast("bigint")).otherwise(F.col("num_trades")).alias("num_trades"),
        "filled")


def check_klines(klines: DataFrame) -> DataFrame:
    """One row per loaded bar and broken rule."""
    body_hi = F.greatest("open_price", "close_price")
    body_lo = F.least("open_price", "close_price")
    ot = F.unix_micros("open_time")
    rules = {
        "high_below_body": F.col("high_price") < body_hi,
        "low_above_body": F.col("low_price") > body_lo,
        "bad_close_time": F.unix_micros("close_time") != ot + F.lit(HALF_HOUR_US - 1000),
        "misaligned": F.pmod(ot, F.lit(HALF_HOUR_US)) != 0,
        "negative": (F.col("volume") < 0) | (F.col("num_trades") < 0),
        "trades_without_volume": (F.col("num_trades") > 0) & (F.col("volume") == 0),
        "null_value": (F.col("open_price").isNull() | F.col("high_price").isNull()
                       | F.col("low_price").isNull() | F.col("close_price").isNull()
                       | F.col("volume").isNull()),
    }
    return _broken_rules(klines, ["id", "symbol", "open_time"], rules)


def _broken_rules(df: DataFrame, keep: list[str], rules: dict) -> DataFrame:
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in rules.items()])
    return (df.select(*keep, F.explode(flags).alias("rule"))
            .where(F.col("rule").isNotNull()))
