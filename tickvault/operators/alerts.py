"""Price moves within a time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timeutil import HOUR_US

PRICE_COLUMNS = ["id", "symbol", "time", "price"]
ALERT_COLUMNS = ["id", "direction", "symbol", "time", "price", "from_price", "log_change"]
#: Logarithm of the price ratio that raises an alert: about two percent.
MOVE = 0.02


def valid_prices(prices: DataFrame) -> DataFrame:
    """Rows with a positive price."""
    return prices.select(*PRICE_COLUMNS).where((F.col("price") > 0) & ~F.isnan("price"))


def window_slices(prices: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Each row in its own slice of time and in the next one (``own`` is false), so
    that a slice holds all that any of its rows looks back at."""
    slot = F.floor(F.unix_micros("time") / window_us)
    copies = F.array(*[F.struct((slot + i).alias("slice"), F.lit(i == 0).alias("own")) for i in (0, 1)])
    return prices.select("*", F.inline(copies))


def price_alerts(slices: DataFrame, window_us: int = HOUR_US, move: float = MOVE) -> DataFrame:
    """One row per price of ``window_slices`` and direction in which it lies more than
    ``move`` away from the lowest or highest price of its symbol's last window."""
    w = (Window.partitionBy("symbol", "slice").orderBy(F.unix_micros("time")).rangeBetween(-window_us, 0))
    d = slices.withColumn("low", F.min("price").over(w)).withColumn("high", F.max("price").over(w)).where("own")
    both = F.array(*[F.struct(F.lit(name).alias("direction"), F.col(side).alias("from_price"),
                              F.log(F.col("price") / F.col(side)).alias("log_change"))
                     for name, side in (("up", "low"), ("down", "high"))])
    # The ratio is taken the other way round for falls, as rounding may differ.
    moved = F.when(F.col("direction") == "up", F.col("log_change")).otherwise(F.log(F.col("from_price") / F.col("price")))
    return d.select(*PRICE_COLUMNS, F.inline(both)).where(moved > move).select(*ALERT_COLUMNS)
