"""Column expressions shared by the operators.

Everything here builds Catalyst expressions from ``pyspark.sql.functions``,
so it runs inside the JVM and whole-stage code generation.
"""

from tickvault.functions.numeric import is_numeric_text, numeric_text_to_double
from tickvault.functions.ordering import trade_order_key
from tickvault.functions.timeutil import (
    epoch_ms,
    from_epoch_ms,
    floor_time,
    utc_day,
    HALF_HOUR_US,
    HOUR_US,
    DAY_US,
)

__all__ = [
    "is_numeric_text",
    "numeric_text_to_double",
    "trade_order_key",
    "epoch_ms",
    "from_epoch_ms",
    "floor_time",
    "utc_day",
    "HALF_HOUR_US",
    "HOUR_US",
    "DAY_US",
]
