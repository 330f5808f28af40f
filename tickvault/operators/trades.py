"""Trade-level operators: de-duplication, candlesticks, tickers, top-k.

Loaded trades repeat when polls overlap. A trade is ``(symbol, trade_id)``
and its first load (smallest ``id``) is the one kept. Trade order is
``(time, trade_id)``; first/last prices use ``trade_order_key`` so that the
aggregates stay hash-based with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.ordering import trade_order_key
from tickvault.functions.timeutil import DAY_US, HALF_HOUR_US, HOUR_US, floor_time, utc_day

TRADE_KEY = ["symbol", "trade_id"]
BAR_COLUMNS = ["symbol", "open_time", "open_price", "high_price", "low_price", "close_price",
               "volume", "close_time", "num_trades"]

#: Operand type for exact notional sums: prices and quantities carry at most
#: nine decimals, so products are exact in ``decimal(37,18)``. Operands from
#: ``LARGE`` on do not fit it and are taken apart.
EXACT_OPERAND = "decimal(18,9)"
LARGE = 1e9


def _first_load_aggregates(trades: DataFrame) -> list[Column]:
    """Every non-key column taken from the load with the smallest ``id``.

    One ``min_by`` per column keeps each aggregation buffer fixed-width, so
    Spark plans a hash aggregate with a map-side partial step instead of
    sorting the whole table on both sides of the shuffle.
    """
    other = [c for c in trades.columns if c not in (*TRADE_KEY, "id")]
    return [F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in other]]


def first_loads(trades: DataFrame) -> DataFrame:
    """Each trade once: the copy with the smallest load ``id`` (load ids are
    unique), columns in their original order."""
    return trades.groupBy(*TRADE_KEY).agg(*_first_load_aggregates(trades)).select(*trades.columns)


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """First load of each trade plus ``copies``, the number of loads."""
    return (trades.groupBy(*TRADE_KEY)
            .agg(*_first_load_aggregates(trades), F.count(F.lit(1)).alias("copies"))
            .select(*trades.columns, "copies"))


def priced_trades(trades: DataFrame, need_qty: bool = True) -> DataFrame:
    """First loads with a price (and a quantity when ``need_qty``)."""
    cond = F.col("price").isNotNull()
    if need_qty:
        cond = cond & F.col("qty").isNotNull()
    return first_loads(trades).where(cond)


def notional_sum(price: Column, qty: Column) -> Column:
    """The sum of ``price * qty``, exact and then rounded to double.

    If one of them is large, its whole part and the rest are multiplied on their
    own. Rows in which both are large, or one has no such decimal, are summed as
    doubles."""
    a, b = F.least(price, qty), F.greatest(price, qty)
    small = a.try_cast(EXACT_OPERAND)
    whole = b.try_cast("decimal(19,0)")
    rest = (b.try_cast("decimal(38,9)") - whole).try_cast(EXACT_OPERAND)
    large = b >= LARGE
    fine = F.sum(small * F.when(large, rest).otherwise(b.try_cast(EXACT_OPERAND)))
    coarse = F.sum(F.when(large, small * whole))
    others = F.sum(F.when(small.isNull() | (large & rest.isNull()), price * qty))
    exact = F.when(coarse.isNull(), fine.cast("double")).otherwise((fine + coarse).cast("double"))
    return F.when(others.isNull(), exact).otherwise(others + F.coalesce(exact, F.lit(0.0)))


def _order() -> Column:
    return trade_order_key(F.col("time"), F.col("trade_id"))


def bar_aggregates() -> list[Column]:
    """OHLCV aggregates over trades in ``(time, trade_id)`` order."""
    k = _order()
    return [F.min_by("price", k).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", k).alias("close_price"),
            F.sum("qty").alias("volume"),
            F.count(F.lit(1)).alias("num_trades")]


def ohlcv_bars(trades: DataFrame, width_us: int = HALF_HOUR_US) -> DataFrame:
    """Candlesticks per symbol and epoch-aligned ``[start, start + width)``.

    Empty buckets give no row; ``close_time`` is the bucket end minus 1 ms.
    """
    t = priced_trades(trades).withColumn("open_time", floor_time(F.col("time"), width_us))
    bars = t.groupBy("symbol", "open_time").agg(*bar_aggregates())
    return bars.select(
        "symbol", "open_time", "open_price", "high_price", "low_price", "close_price",
        "volume",
        F.timestamp_micros(F.unix_micros("open_time") + F.lit(width_us - 1000)).alias("close_time"),
        "num_trades")


def daily_bars(trades: DataFrame) -> DataFrame:
    """Candlesticks per symbol and UTC day."""
    t = priced_trades(trades).withColumn("day", utc_day(F.col("time")))
    return (t.groupBy("symbol", "day").agg(*bar_aggregates())
            .select("symbol", "day", "open_price", "high_price", "low_price",
                    "close_price", "volume", "num_trades"))


def vwap_bars(trades: DataFrame, width_us: int = HALF_HOUR_US) -> DataFrame:
    """Volume-weighted average price per symbol and bucket."""
    t = priced_trades(trades).withColumn("open_time", floor_time(F.col("time"), width_us))
    g = t.groupBy("symbol", "open_time").agg(
        F.sum(F.col("price") * F.col("qty")).alias("_pq"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"))
    vwap = F.when(F.col("volume") != 0, F.col("_pq") / F.col("volume"))
    return g.select("symbol", "open_time", vwap.alias("vwap"), "volume", "num_trades")


def ticker_24h(trades: DataFrame, as_of: str, window_us: int = DAY_US) -> DataFrame:
    """Each symbol's rolling ticker over ``(as_of - window, as_of]``.

    ``quote_volume`` sums ``price * qty`` exactly as decimals, then rounds
    to double.
    """
    end = F.to_timestamp(F.lit(as_of))
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(window_us))
    t = priced_trades(trades).where((F.col("time") > start) & (F.col("time") <= end))
    k = _order()
    return t.groupBy("symbol").agg(
        F.min_by("price", k).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", k).alias("last_price"),
        F.sum("qty").alias("volume"),
        notional_sum(F.col("price"), F.col("qty")).alias("quote_volume"),
        F.first(start).alias("open_time"),
        F.first(end).alias("close_time"),
        F.min("trade_id").alias("first_id"),
        F.max("trade_id").alias("last_id"),
        F.count(F.lit(1)).alias("count"))


def latest_price(trades: DataFrame, as_of: str) -> DataFrame:
    """Price of each symbol's last trade at or before ``as_of``."""
    end = F.to_timestamp(F.lit(as_of))
    t = priced_trades(trades, need_qty=False).where(F.col("time") <= end)
    return (t.groupBy("symbol").agg(F.max_by("price", _order()).alias("price"))
            .select("symbol", "price", end.alias("time")))


def newest_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` trades of each symbol, ranked newest first.

    A ``rank <= n`` filter on ``row_number`` is planned as a group limit
    before the shuffle, so a busy symbol sends only ``n`` rows per task.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("time").desc(), F.col("trade_id").desc())
    return (first_loads(trades).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("symbol", "trade_id", "price", "qty", "time", "rank"))


def hour_end_us(us: Column) -> Column:
    """End (epoch microseconds) of the right-closed hour ``(end - 1h, end]``
    holding ``us``."""
    rem = F.pmod(us, F.lit(HOUR_US))
    return us - rem + F.when(rem == 0, 0).otherwise(HOUR_US)


def hourly_partials(trades: DataFrame) -> DataFrame:
    """Per symbol and right-closed hour ``(end - 1h, end]``: trade count,
    volume, first/last order key and price, high, low."""
    k = _order()
    return (trades.withColumn("_end_us", hour_end_us(F.unix_micros("time")))
            .groupBy("symbol", "_end_us").agg(
                F.min(k).alias("first_key"), F.min_by("price", k).alias("first_price"),
                F.max(k).alias("last_key"), F.max_by("price", k).alias("last_price"),
                F.max("price").alias("high"), F.min("price").alias("low"),
                F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("n")))


def merge_hourly_partials(parts: DataFrame) -> DataFrame:
    """Merge hourly partials of the same ``(symbol, _end_us)`` (for example
    from several micro-batches) into one."""
    return parts.groupBy("symbol", "_end_us").agg(
        F.min("first_key").alias("first_key"),
        F.min_by("first_price", "first_key").alias("first_price"),
        F.max("last_key").alias("last_key"),
        F.max_by("last_price", "last_key").alias("last_price"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("n").alias("n"))


def rolling_from_partials(parts: DataFrame, window_hours: int = 24) -> DataFrame:
    """Rolling tickers at every whole hour from right-closed hourly partials.

    Each partial feeds the ``window_hours`` window ends that contain it and
    the partials are merged per ``(symbol, window_end)``.
    """
    spread = parts.withColumn(
        "_we", F.explode(F.sequence(F.col("_end_us"),
                                    F.col("_end_us") + F.lit((window_hours - 1) * HOUR_US),
                                    F.lit(HOUR_US))))
    return (spread.groupBy("symbol", "_we").agg(
        F.min_by("first_price", "first_key").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        F.max_by("last_price", "last_key").alias("last_price"),
        F.sum("volume").alias("volume"),
        F.sum("n").alias("count"))
        .select("symbol", F.timestamp_micros("_we").alias("window_end"), "open_price",
                "high_price", "low_price", "last_price", "volume", "count"))


def rolling_ticker(trades: DataFrame, window_hours: int = 24) -> DataFrame:
    """The ``window_hours`` rolling ticker of every symbol at every whole hour.

    Trades are first reduced to right-closed hourly partials, which are then
    spread to the window ends containing them. No trade is copied, and no
    window spans a whole symbol.
    """
    return rolling_from_partials(hourly_partials(priced_trades(trades)), window_hours)


def bar_partials(trades: DataFrame, width_us: int = HALF_HOUR_US) -> DataFrame:
    """Mergeable candlestick partials of priced trades: per ``(symbol,
    open_time)`` the first/last order key and price, extremes, volume, count."""
    k = _order()
    t = trades.where(F.col("price").isNotNull() & F.col("qty").isNotNull()) \
        .withColumn("open_time", floor_time(F.col("time"), width_us))
    return t.groupBy("symbol", "open_time").agg(
        F.min(k).alias("first_key"), F.min_by("price", k).alias("first_price"),
        F.max(k).alias("last_key"), F.max_by("price", k).alias("last_price"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("n"))


def bars_from_partials(parts: DataFrame, width_us: int = HALF_HOUR_US) -> DataFrame:
    """Candlesticks from bar partials, merging partials of the same bar."""
    g = parts.groupBy("symbol", "open_time").agg(
        F.min_by("first_price", "first_key").alias("open_price"),
        F.max("high").alias("high_price"), F.min("low").alias("low_price"),
        F.max_by("last_price", "last_key").alias("close_price"),
        F.sum("volume").alias("volume"), F.sum("n").alias("num_trades"))
    return g.select(
        "symbol", "open_time", "open_price", "high_price", "low_price", "close_price",
        "volume",
        F.timestamp_micros(F.unix_micros("open_time") + F.lit(width_us - 1000)).alias("close_time"),
        "num_trades")
