"""Market-data jobs over the landed feed tables.

Each function takes ``(spark, tables_dir)``, reads only the columns it needs
and returns the result DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import analytics as an
from tickvault.operators import asof
from tickvault.operators import backtest as bt
from tickvault.operators import book as bk
from tickvault.operators import forecast as fc
from tickvault.operators import klines as kl
from tickvault.operators import quality as qa
from tickvault.operators import trades as tr
from tickvault.sources.tables import Tables

#: Instant at which the point-in-time summaries are taken (2026-03-09 00:00 UTC).
AS_OF = "2026-03-09 00:00:00+00:00"
#: Bars from here on are forecast; those before it only teach.
FORECAST_SINCE = "2026-03-07 00:00:00+00:00"

TRADE_COLS = ("id", "symbol", "trade_id", "price", "qty", "time")
BOOK_COLS = ("id", "update_id", "symbol", "side", "price", "quantity", "captured_at")
KLINE_COLS = ("id", "symbol", "open_time", "open_price", "high_price", "low_price",
              "close_price", "volume", "close_time", "num_trades")


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("recent_trades", *TRADE_COLS)


def _book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("order_book", *BOOK_COLS)


def _klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("klines", *KLINE_COLS)


# Trades -------------------------------------------------------------------

def dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of every trade, with the number of loads."""
    return tr.dedupe_trades(_trades(spark, tables_dir))


def ohlcv_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-minute candlesticks built from trades."""
    return tr.ohlcv_bars(_trades(spark, tables_dir))


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC-day candlesticks built from trades."""
    return tr.daily_bars(_trades(spark, tables_dir))


def vwap_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and 30-minute bucket."""
    return tr.vwap_bars(_trades(spark, tables_dir))


def ticker_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour rolling ticker of every symbol at ``AS_OF``."""
    return tr.ticker_24h(_trades(spark, tables_dir), AS_OF)


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last traded price of every symbol at ``AS_OF``."""
    return tr.latest_price(_trades(spark, tables_dir), AS_OF)


def newest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ten trades of each symbol."""
    return tr.newest_trades(_trades(spark, tables_dir), 10)


def rolling_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour rolling ticker of every symbol at the end of every hour."""
    return tr.rolling_ticker(_trades(spark, tables_dir))


def trade_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing exchange trade-id ranges per symbol."""
    return qa.trade_id_gaps(Tables(spark, tables_dir)("recent_trades", "symbol", "trade_id"))


def trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of trade size per symbol."""
    return an.trade_size_quantiles(_trades(spark, tables_dir))


def distinct_trades_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trades per symbol and day."""
    return an.distinct_trades_estimate(
        Tables(spark, tables_dir)("recent_trades", "symbol", "trade_id", "time"))


def sampled_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of trades."""
    return an.sampled_trades(_trades(spark, tables_dir))


def large_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades at or above their symbol's 99th percentile of size."""
    return an.large_trades(_trades(spark, tables_dir))


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades far from their bucket's median price."""
    return an.price_anomalies(_trades(spark, tables_dir))


def trade_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of trading separated by more than a minute of silence."""
    return an.trade_bursts(_trades(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five biggest risers and fallers per UTC day."""
    return an.top_movers(_trades(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advancing, declining and unchanged symbols per UTC day."""
    return an.market_breadth(_trades(spark, tables_dir))


def quote_asset_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notional by quote asset and day with subtotals and a grand total."""
    t = Tables(spark, tables_dir)
    return an.quote_asset_volume(_trades(spark, tables_dir),
                                 t("symbols", "symbol", "quote_asset"))


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume per 100-tick price bucket for every symbol."""
    t = Tables(spark, tables_dir)
    return an.volume_profile(_trades(spark, tables_dir), t("symbols", "symbol", "tick_size"))


def price_vs_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each polled last price against the last trade at or before the poll."""
    t = Tables(spark, tables_dir)
    trades = tr.priced_trades(_trades(spark, tables_dir), need_qty=False)
    return asof.price_vs_trade(t("latest_prices", "id", "symbol", "price", "time"), trades)


def trade_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer- or seller-initiated trades against the prevailing book mid."""
    from pyspark.sql import functions as F

    s = bk.spread_series(_book(spark, tables_dir)).select(
        "symbol", "update_id", F.col("captured_at").alias("snapshot_time"), "mid")
    trades = tr.priced_trades(_trades(spark, tables_dir), need_qty=False)
    return asof.trade_side(trades, s)


def reconcile_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported daily ticker against trades over its own window."""
    t = Tables(spark, tables_dir)
    ticker = t("daily_ticker", "id", "symbol", "open_time", "close_time", "count", "volume",
               "last_price")
    return qa.reconcile_ticker(ticker, _trades(spark, tables_dir))


# Candlesticks -------------------------------------------------------------

def final_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load of every polled bar, with its number of loads."""
    return kl.final_klines(_klines(spark, tables_dir), with_versions=True).select(
        *KLINE_COLS, "versions")


def newest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ten final bars of each symbol."""
    return kl.newest_bars(_klines(spark, tables_dir), 10)


def bar_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-minute log returns from the final bars."""
    return kl.bar_returns(_klines(spark, tables_dir))


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily realised volatility per symbol."""
    return kl.realized_volatility(_klines(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of 30-minute returns for every pair of symbols."""
    return an.return_correlation(_klines(spark, tables_dir))


def lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead/lag correlation of every symbol with the busiest one."""
    return an.lead_lag(_klines(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar simple moving average of closes."""
    return kl.moving_average(_klines(spark, tables_dir), 20)


def ema_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar exponential moving average of closes."""
    return kl.ema_close(_klines(spark, tables_dir), 20)


def resample_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars rolled up from the 30-minute bars."""
    return kl.resample_klines(_klines(spark, tables_dir))


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars no poll returned between each symbol's first and last bar."""
    return kl.missing_bars(Tables(spark, tables_dir)("klines", "symbol", "open_time"))


def filled_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free bar series with flat filler bars."""
    return kl.filled_bars(_klines(spark, tables_dir))


def check_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that break the laws of a candlestick."""
    return kl.check_klines(_klines(spark, tables_dir))


def reconcile_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled bars against bars rebuilt from trades."""
    return qa.reconcile_bars(_klines(spark, tables_dir), _trades(spark, tables_dir))


def symbol_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of symbols with similar intraday return profiles."""
    return an.symbol_clusters(_klines(spark, tables_dir))


def volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day realised-volatility forecast per symbol."""
    return an.volatility_forecast(_klines(spark, tables_dir))


# Tickers and prices -------------------------------------------------------

def check_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ticker rows whose fields contradict each other."""
    return qa.check_ticker(Tables(spark, tables_dir)("daily_ticker"))


def price_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polling regularity and staleness of every symbol's last price at ``AS_OF``."""
    return qa.price_staleness(Tables(spark, tables_dir)("latest_prices", "symbol", "time"),
                              AS_OF)


# Order book ---------------------------------------------------------------

def spread_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best bid, best ask, mid and spread of every snapshot."""
    return bk.spread_series(_book(spark, tables_dir))


def book_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-five quantity imbalance of every snapshot."""
    return bk.book_imbalance(_book(spark, tables_dir), 5)


def depth_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative depth by level of every snapshot side."""
    return bk.depth_curve(_book(spark, tables_dir))


def book_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best ten levels per side of each symbol's latest snapshot."""
    return bk.book_depth(_book(spark, tables_dir), 10)


def crossed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose best bid is at or above their best ask."""
    return bk.crossed_books(_book(spark, tables_dir))


def liquidity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily snapshot count, mean spread and mean top-five depth per symbol."""
    return bk.liquidity_daily(_book(spark, tables_dir), 5)


def book_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels added, removed, resized and unchanged against the previous snapshot."""
    return bk.book_changes(_book(spark, tables_dir))


def backtest_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moving-average crossovers would have earned on every symbol."""
    return bt.backtest_crossover(Tables(spark, tables_dir)("klines"))


def direction_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each symbol's next close is higher, learned from earlier bars only."""
    return fc.direction_forecast(Tables(spark, tables_dir)("klines", "id", "symbol", "open_time", "close_price"),
                                 FORECAST_SINCE)


def direction_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily error of the direction forecasts beside that of always saying one half."""
    return fc.forecast_errors(direction_forecast(spark, tables_dir))
