"""Will a symbol's next close be higher? Forecasts that know only the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timeutil import HALF_HOUR_US, utc_day
from tickvault.operators import pandas_steps
from tickvault.operators.klines import final_klines

#: What a forecast looks at: the last move, how far the close lies from its recent
#: mean, and the last move of the whole market.
FEATURES = ("own_move", "from_mean", "market_move")
#: The weights are held back as if this many bars had shown no relation at all.
CAUTION = 300.0
#: Forecasts stay this close to one half, so that none is ever certain.
MOST = 0.45


def direction_features(klines: DataFrame, recent: int = 8) -> DataFrame:
    """Per final bar its features, each between -3 and 3, and ``up``: whether the bar
    opening 30 minutes later closed higher (null without such a bar).

    Moves are measured in the symbol's own typical move of its last 48 bars."""
    bars = final_klines(klines).where("close_price is not null").select("symbol", "open_time", "close_price")
    w = Window.partitionBy("symbol").orderBy("open_time")
    by_time = Window.partitionBy("symbol").orderBy(F.unix_micros("open_time"))
    later = F.max("close_price").over(by_time.rangeBetween(HALF_HOUR_US, HALF_HOUR_US))
    level = F.when((F.col("close_price") > 0) & (F.col("close_price") < float("inf")), F.log("close_price"))
    d = (bars.withColumn("up", later > F.col("close_price")).withColumn("level", level)
         .withColumn("move", F.col("level") - F.lag("level").over(w)))
    typical = F.sqrt(F.avg(F.col("move") * F.col("move")).over(w.rowsBetween(-47, 0)))
    mean = F.avg("level").over(w.rowsBetween(1 - recent, 0))

    def bounded(x):
        return F.coalesce(F.greatest(F.lit(-3.0), F.least(F.lit(3.0), x)), F.lit(0.0))
    d = d.withColumn("typical", F.when(typical > 0, typical)).select(
        "symbol", "open_time", "close_price", "up", bounded(F.col("move") / F.col("typical")).alias("own_move"),
        bounded((F.col("level") - mean) / F.col("typical")).alias("from_mean"))
    market = d.groupBy("open_time").agg(F.avg("own_move").alias("market_move"))
    return d.join(market, "open_time")


def daily_weights(features: DataFrame, caution: float = CAUTION) -> DataFrame:
    """For each UTC day, the weights learned from the bars of all earlier days.

    Least squares needs only sums of products. They are taken per day, so each bar is
    read once, and what is fitted in one task is a handful of sums per calendar day."""
    x = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    y = F.col("up").cast("double") - 0.5
    sums = [F.coalesce(F.sum(F.when(y.isNotNull(), a * b)), F.lit(0.0)) for i, a in enumerate(x) for b in (*x[i:], y)]
    days = features.groupBy(utc_day(F.col("open_time")).alias("day")).agg(F.array(*sums).alias("sums"))
    return days.groupBy().applyInPandas(pandas_steps.weights_of_days(len(x), caution),
                                                "day date, weights array<double>")


def direction_forecast(klines: DataFrame, since: str) -> DataFrame:
    """The probability that the next close is higher, for every bar from ``since`` on that
    has a next bar. A day's forecasts use weights learned from the days before it, so no
    forecast depends on a bar later than its own; the first day gets one half."""
    features = direction_features(klines)
    d = (features.where((F.col("open_time") >= F.lit(since).cast("timestamp")) & F.col("up").isNotNull())
         .withColumn("day", utc_day(F.col("open_time"))).join(daily_weights(features), "day", "left"))
    lean = sum((F.col(c) * F.col("weights")[i + 1] for i, c in enumerate(FEATURES)), F.col("weights")[0])
    held = F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.coalesce(lean, F.lit(0.0))))
    # Rounded, as sums taken in another order differ in their last digits.
    return d.select("symbol", "open_time", "close_price", "up", F.round(held + 0.5, 8).alias("up_probability"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per UTC day, the mean squared error of the forecasts beside that of always saying one half."""
    missed = F.col("up_probability") - F.col("up").cast("double")
    return forecasts.groupBy(utc_day(F.col("open_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(missed * missed).alias("squared_error"),
        F.lit(0.25).alias("error_of_half"), F.avg(F.col("up").cast("double")).alias("share_up"))
