"""Time arithmetic in epoch microseconds.

Buckets, days and hours are computed on epoch microseconds, so results are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HALF_HOUR_US = 30 * MINUTE_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def floor_time(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))
