"""Order keys that keep aggregations hash-based.

Trades are ordered by ``(time, trade_id)``. ``min_by``/``max_by`` over a
struct key force a sort-based aggregate; packing both fields into one
``decimal(38,0)`` keeps the order and lets Spark use a hash aggregate with a
map-side partial step, which matters on the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_SPAN = 10 ** 20          # exceeds the whole bigint range
_ID_SHIFT = 2 ** 63          # moves every bigint to a non-negative value


def trade_order_key(time: Column, trade_id: Column) -> Column:
    """``decimal(38,0)`` that orders rows like ``(time, trade_id)``.

    Epoch microseconds take the high digits and the shifted trade id the low
    twenty, so the comparison is exact for every timestamp and bigint id.
    """
    return pack_order_key(F.unix_micros(time), trade_id)


def decimal_literal(n: int) -> Column:
    """An exact ``decimal(38,0)`` literal, also beyond the bigint range."""
    return F.lit(str(n)).cast("decimal(38,0)")


#: A null major value sorts as this, below any epoch-microsecond time after
#: the year -1200 and any millisecond time or batch number.
_NULL_MAJOR = -(10 ** 17)


def pack_order_key(major: Column, minor: Column) -> Column:
    """``decimal(38,0)`` ordering like ``(major, minor)``: ``minor`` is any
    bigint, ``major`` a bigint of magnitude below ``10**17`` (epoch
    microseconds, milliseconds or counters); a null ``major`` sorts first."""
    dec = "decimal(38,0)"
    hi = F.coalesce(major.cast(dec), decimal_literal(_NULL_MAJOR))
    lo = minor.cast(dec) + decimal_literal(_ID_SHIFT)
    return (hi * decimal_literal(_ID_SPAN) + lo).cast(dec)
