"""Daily trading totals of a trade table whose rows may be corrected or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.operators import trades as tr

TOTALS_KEY = ["symbol", "day"]
TOTALS_COLUMNS = [*TOTALS_KEY, "trades", "volume", "turnover", "low_price", "high_price"]
_DAY_MS = 86_400_000


def dated_trades(events: DataFrame) -> DataFrame:
    """The rows that the latest change events describe, with their UTC ``day``. Rows
    that lack a value are left out."""
    columns = ["id", "symbol", "trade_id", "price", "qty", "time"]
    rows = ch.event_rows(ch.latest_events(events), schemas.RECENT_TRADES).select(*columns).dropna()
    return rows.withColumn("day", F.date_from_unix_date(F.floor(F.col("time") / _DAY_MS).cast("int")))


def daily_totals(trades: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Totals per symbol and day, where each trade counts once, by its row with the
    smallest id; only of ``days`` (symbol, day) if given."""
    if days is not None:
        # A trade's other rows may lie on other days.
        near = trades.join(days, TOTALS_KEY, "left_semi").select(*tr.TRADE_KEY).distinct()
        trades = tr.first_loads(trades.join(near, tr.TRADE_KEY, "left_semi")).join(days, TOTALS_KEY, "left_semi")
    else:
        trades = tr.first_loads(trades)
    return trades.groupBy(*TOTALS_KEY).agg(
        F.count("*").alias("trades"), F.sum("qty").alias("volume"), F.sum(F.col("price") * F.col("qty")).alias("turnover"),
        F.min("price").alias("low_price"), F.max("price").alias("high_price"))


def touched_days(before: DataFrame, after: DataFrame, ids: DataFrame) -> DataFrame:
    """The days (symbol, day) whose totals may differ between two states of the trade
    table that differ in the rows of ``ids``. A changed row can hand its trade over to
    another row of it, so all days of the trade count."""
    both = before.unionByName(after)
    changed = both.join(ids, "id", "left_semi").select(*tr.TRADE_KEY).distinct()
    return both.join(changed, tr.TRADE_KEY, "left_semi").select(*TOTALS_KEY).distinct()
