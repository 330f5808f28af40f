"""What trading rules would have earned on past bars."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.klines import final_klines

FAST, SLOW = (3, 5, 8), (10, 20, 40)
#: The fast mean must be above the slow one by this much, in logarithms.
EDGE = 0.0001
#: Share of the capital that buying or selling costs.
COST = 0.001


def backtest_crossover(klines: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW,
                       edge: float = EDGE, cost: float = COST) -> DataFrame:
    """Per symbol and pair of averages, the result of holding the symbol while the
    mean of its last ``fast`` closes is above that of its last ``slow`` ones, and cash
    otherwise, next to that of always holding it.

    Capital is followed in logarithms, so what each bar does to it adds up. A symbol
    has one bar per half hour, however much it trades, so a window over a symbol's bars
    stays small."""
    bars = final_klines(klines).where((F.col("close_price") > 0) & ~F.isnan("close_price")).select(
        "symbol", "open_time", "close_price")
    w = Window.partitionBy("symbol").orderBy("open_time")
    mean = {n: F.avg("close_price").over(w.rowsBetween(1 - n, 0)) for n in (*fast, *slow)}
    bars = bars.select("*", F.row_number().over(w).alias("n"), F.lead("close_price").over(w).alias("next_close"),
                       *[m.alias(f"mean_{n}") for n, m in mean.items()])
    pairs = F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"),
                               (F.log(F.col(f"mean_{f}") / F.col(f"mean_{s}")) > edge).cast("int").alias("holds"))
                      for f in fast for s in slow])
    d = (bars.select("symbol", "open_time", "close_price", "next_close", "n", F.inline(pairs))
         .where((F.col("n") >= F.col("slow")) & F.col("next_close").isNotNull()))
    w = Window.partitionBy("symbol", "fast", "slow").orderBy("open_time")
    d = (d.withColumn("switch", F.abs(F.col("holds") - F.lag("holds", 1, 0).over(w)))
         .withColumn("paid", F.col("switch") * math.log(1 - cost))
         .withColumn("moved", F.col("holds") * F.log(F.col("next_close") / F.col("close_price")))
         .withColumn("capital", F.sum(F.col("paid") + F.col("moved")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    high = F.greatest(F.lit(0.0), F.max("capital").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    lowest = F.least(F.col("capital"), F.col("capital") - F.col("moved"))
    return (d.withColumn("fall", F.greatest(F.lit(0.0), 1 - F.exp(lowest - high)))
            .groupBy("symbol", "fast", "slow")
            .agg(F.sum("switch").cast("long").alias("switches"),
                 (F.exp(F.sum(F.col("paid") + F.col("moved"))) - 1).alias("strategy_return"),
                 (F.max_by("next_close", "open_time") / F.min_by("close_price", "open_time") - 1).alias("hold_return"),
                 F.max("fall").alias("max_drawdown")))
