"""Change-stream jobs over the landed ``change_messages`` table.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns the result DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.operators import monitoring as mon
from tickvault.sources.tables import Tables

#: Instant at which ``state_as_of`` rebuilds the trades table (2026-03-05 00:00 UTC).
STATE_CUTOFF_MS = 1772668800000
#: ``ts_ms`` stamped on envelopes produced by ``capture_changes``.
CAPTURE_TS_MS = 1773014400000

_MSG_COLS = ("topic", "partition", "offset", "value", "timestamp")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("change_messages", *_MSG_COLS)


def inserted_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades the change stream inserted, one row per qualifying message."""
    return ch.inserted_rows(_messages(spark, tables_dir), schemas.RECENT_TRADES)


def inserted_book_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book levels the change stream inserted."""
    return ch.inserted_rows(_messages(spark, tables_dir), schemas.ORDER_BOOK)


def inserted_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candlesticks the change stream inserted."""
    return ch.inserted_rows(_messages(spark, tables_dir), schemas.KLINES)


def inserted_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tickers the change stream inserted; last price and quote volume stay text."""
    return ch.inserted_rows(_messages(spark, tables_dir), schemas.DAILY_TICKER)


def inserted_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest prices the change stream inserted; the price stays text."""
    return ch.inserted_rows(_messages(spark, tables_dir), schemas.LATEST_PRICES)


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded against its topic's envelope, with a corrupt flag."""
    return ch.decode_changes(_messages(spark, tables_dir))


def quarantine_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable messages with the reason they cannot be used."""
    return ch.quarantine_changes(_messages(spark, tables_dir))


def change_op_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and deliveries per topic and kind."""
    return mon.change_op_counts(_messages(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the broker delivered more than once."""
    return mon.redelivered_messages(_messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each topic partition's offsets."""
    return mon.offset_gaps(_messages(spark, tables_dir))


def cdc_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lag per topic and hour: median, 99th percentile and maximum."""
    return mon.cdc_latency(_messages(spark, tables_dir))


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reached the broker more than five minutes after capture."""
    return mon.late_changes(_messages(spark, tables_dir))


def unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared image fields per topic: schema drift."""
    return mon.unknown_fields(_messages(spark, tables_dir))


def serving_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each serving table the change streams write."""
    return mon.serving_row_counts(_messages(spark, tables_dir))


def serving_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and reason, change messages the serving streams drop."""
    return ch.serving_drops(_messages(spark, tables_dir))


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades table folded from its change log."""
    return ch.apply_changes(_messages(spark, tables_dir), schemas.RECENT_TRADES)


def state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades table as it stood at ``STATE_CUTOFF_MS``."""
    return ch.apply_changes(_messages(spark, tables_dir), schemas.RECENT_TRADES,
                            cutoff_ms=STATE_CUTOFF_MS)


def row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every trade row with its validity interval."""
    return ch.row_history(_messages(spark, tables_dir), schemas.RECENT_TRADES)


def capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that turn the mirror snapshot into the serving snapshot."""
    t = Tables(spark, tables_dir)
    image = schemas.RECENT_TRADES.image_names
    return ch.capture_changes(t("mirror_trades", *image), t("served_trades", *image),
                              key="id", image=image, ts_ms=CAPTURE_TS_MS)
