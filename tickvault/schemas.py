"""Table declarations.

Each market table is declared once. The change-capture envelope, the
serving-table layout and the row-image type rules are derived from these
declarations, so the three can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One extracted feed table.

    ``columns`` are the extracted columns in load order with their Spark
    type names; ``image`` is the row image that the change stream carries
    for the table: ``id`` first, timestamps as epoch milliseconds, and the
    few fields the stream declares with another type.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    image: tuple[tuple[str, str], ...]
    natural_key: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def image_names(self) -> list[str]:
        return [c for c, _ in self.image]

    def image_type(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t]) for c, t in self.image])

    def envelope_type(self, keep_metadata_text: bool = False) -> T.StructType:
        """The change envelope: before/after images plus metadata.

        ``source`` and ``transaction`` are declared as empty structs, so
        they surface as the text ``{}`` when present and null otherwise.
        With ``keep_metadata_text`` they are declared as strings instead and
        keep their JSON text.
        """
        meta = T.StringType() if keep_metadata_text else T.StructType([])
        return T.StructType([
            T.StructField("before", self.image_type()),
            T.StructField("after", self.image_type()),
            T.StructField("source", meta),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("transaction", meta),
        ])

    def serving_type(self) -> T.StructType:
        """Row image followed by the four change metadata columns."""
        return T.StructType(list(self.image_type().fields) + [
            T.StructField("source", T.StringType()),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("transaction", T.StringType()),
        ])


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}

RECENT_TRADES = TableSpec(
    name="recent_trades",
    columns=(("symbol", "string"), ("trade_id", "bigint"), ("price", "double"),
             ("qty", "double"), ("time", "timestamp")),
    image=(("id", "bigint"), ("symbol", "string"), ("trade_id", "bigint"),
           ("price", "double"), ("qty", "double"), ("time", "bigint")),
    natural_key=("symbol", "trade_id"),
)

ORDER_BOOK = TableSpec(
    name="order_book",
    columns=(("update_id", "bigint"), ("symbol", "string"), ("side", "string"),
             ("price", "double"), ("quantity", "double"), ("captured_at", "timestamp")),
    image=(("id", "bigint"), ("update_id", "bigint"), ("symbol", "string"),
           ("side", "string"), ("price", "double"), ("quantity", "double"),
           ("captured_at", "bigint")),
    natural_key=("symbol", "update_id", "side", "price"),
)

KLINES = TableSpec(
    name="klines",
    columns=(("symbol", "string"), ("open_time", "timestamp"), ("open_price", "double"),
             ("high_price", "double"), ("low_price", "double"), ("close_price", "double"),
             ("volume", "double"), ("close_time", "timestamp"), ("num_trades", "bigint")),
    image=(("id", "bigint"), ("symbol", "string"), ("open_time", "bigint"),
           ("open_price", "double"), ("high_price", "double"), ("low_price", "double"),
           ("close_price", "double"), ("volume", "double"), ("close_time", "bigint"),
           ("num_trades", "int")),
    natural_key=("symbol", "open_time"),
)

DAILY_TICKER = TableSpec(
    name="daily_ticker",
    columns=(("symbol", "string"), ("open_price", "double"), ("high_price", "double"),
             ("low_price", "double"), ("last_price", "double"), ("volume", "double"),
             ("quote_volume", "string"), ("open_time", "timestamp"),
             ("close_time", "timestamp"), ("first_id", "bigint"), ("last_id", "bigint"),
             ("count", "bigint")),
    image=(("id", "bigint"), ("symbol", "string"), ("open_price", "double"),
           ("high_price", "double"), ("low_price", "double"), ("last_price", "string"),
           ("volume", "double"), ("quote_volume", "string"), ("open_time", "bigint"),
           ("close_time", "bigint"), ("first_id", "bigint"), ("last_id", "bigint"),
           ("count", "bigint")),
    natural_key=("symbol", "close_time"),
)

LATEST_PRICES = TableSpec(
    name="latest_prices",
    columns=(("symbol", "string"), ("price", "double"), ("time", "timestamp")),
    image=(("id", "bigint"), ("symbol", "string"), ("price", "string"), ("time", "bigint")),
    natural_key=("symbol", "time"),
)

#: The five feed tables in the order the extractor loads them.
FEED_TABLES = (LATEST_PRICES, DAILY_TICKER, KLINES, RECENT_TRADES, ORDER_BOOK)
TABLES = {spec.name: spec for spec in FEED_TABLES}

#: Change topics are named ``<prefix>.<schema>.<table>``.
DEFAULT_TOPIC_PREFIX = "feedsrv.market"


def topic_for(table: str, prefix: str = DEFAULT_TOPIC_PREFIX) -> str:
    return f"{prefix}.{table}"


def table_of_topic(topic: str) -> str:
    """The table a topic feeds: the last dotted part of its name."""
    return topic.rsplit(".", 1)[-1]
