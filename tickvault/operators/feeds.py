"""Feed normalisation: landed REST responses into typed feed tables.

A landed response is ``response_id, feed, symbol, status, body,
fetched_at``. Landed copies of a response are identical and count once.
Each normaliser keeps status-200 responses of its feed, parses the body
with ``from_json`` and unnests it with generators, so the work is one narrow
stage per feed after the de-duplication. Elements that cannot be typed are
returned separately with a reason rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.jsonfit import is_object, parse_variant
from tickvault.functions.numeric import is_numeric_text, numeric_text_to_double
from tickvault.functions.once import with_columns_once
from tickvault.functions.timeutil import from_epoch_ms

FEED_ORDER = ("price", "ticker", "klines", "trades", "depth")
FEED_TABLE = {"price": "latest_prices", "ticker": "daily_ticker", "klines": "klines",
              "trades": "recent_trades", "depth": "order_book"}


def distinct_responses(raw: DataFrame) -> DataFrame:
    """One row per ``response_id``. Landed copies are identical rows, so a
    ``distinct`` (a hash aggregate keyed by all columns) is the same thing
    and avoids a sort-based aggregate over the bodies."""
    return raw.distinct()


def split_responses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ok, failed)``: status 200, and every other status including null."""
    ok = F.col("status").eqNullSafe(200)
    return raw.where(ok), raw.where(~ok)


def failed_responses(raw: DataFrame) -> DataFrame:
    """Each non-200 response once, columns unchanged."""
    _, failed = split_responses(raw)
    return distinct_responses(failed).select("response_id", "feed", "symbol", "status", "body", "fetched_at")


def _ok_feed(raw: DataFrame, feed: str, distinct: bool = False) -> DataFrame:
    """Status-200 responses of one feed, once each. Copies of a response are
    identical, so the feed and status filters run before the de-duplication
    and only that feed's successful responses are shuffled. ``distinct``
    says ``raw`` holds each response once already."""
    ok, _ = split_responses(raw.where(F.col("feed") == feed))
    return ok if distinct else distinct_responses(ok)


def _parsed(responses: DataFrame, schema: str) -> DataFrame:
    """``responses`` with the body as ``schema`` (``_b``) and as a variant (``_v``),
    null unless it is exactly one JSON value."""
    return with_columns_once(responses, {"_b": F.from_json("body", schema), "_v": parse_variant(F.col("body"))})


def _is_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _items(v: Column, path: str, kind: str, texts: Column) -> Column:
    """The texts of a JSON list's elements, null for those of another JSON type
    than ``kind``: a string that looks like an object is not one."""
    elements = F.try_variant_get(v, path, "array<variant>")
    return F.zip_with(texts, elements, lambda text, e: F.when(F.try_variant_get(e, "$", kind).isNotNull(), text))


# Each parser returns (elements, reject condition, reason) over one element
# per row, so rows and rejects come from the same unnesting.


def _elements_or_marker(valid: Column, elements: Column, marker: Column) -> Column:
    """The body's elements, or one marker element when the body is invalid,
    so that ``inline`` yields one row per element and one per invalid body."""
    return F.when(valid, elements).otherwise(F.array(marker))


def depth_elements(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """Order-book levels: one row per ``[price, quantity]`` pair."""
    d = _parsed(_ok_feed(raw, "depth", distinct), "lastUpdateId bigint, bids array<string>, asks array<string>")
    valid = is_object(F.col("_v"))

    def side(name: str, levels: Column) -> Column:
        return F.transform(F.coalesce(levels, F.array()), lambda lv: F.struct(
            F.lit(name).alias("side"), F.from_json(lv, "array<string>").alias("level"), F.lit(False).alias("bad_body")))

    marker = F.struct(F.lit(None).cast("string").alias("side"),
                      F.lit(None).cast("array<string>").alias("level"),
                      F.lit(True).alias("bad_body"))
    elements = F.concat(*[side(name, _items(F.col("_v"), f"$.{name}s", "array<variant>", F.col(f"_b.{name}s")))
                          for name in ("bid", "ask")])
    lv = d.select("response_id", "symbol", "fetched_at",
                  F.col("_b.lastUpdateId").alias("update_id"),
                  F.inline(_elements_or_marker(valid, elements, marker)))
    price, qty = F.get(F.col("level"), 0), F.get(F.col("level"), 1)
    reason = (F.when(F.col("bad_body"), F.lit("invalid_body"))
              .when(F.coalesce(F.size("level"), F.lit(0)) < 2, F.lit("short_level"))
              .when(~F.coalesce(is_numeric_text(price) & is_numeric_text(qty), F.lit(False)),
                    F.lit("not_numeric")))
    return lv.select(
        "response_id", "update_id", "symbol", "side",
        numeric_text_to_double(price).alias("price"),
        numeric_text_to_double(qty).alias("quantity"),
        F.col("fetched_at").alias("captured_at"), reason.alias("reason"),
        F.to_json(F.col("level")).alias("element"))


def trade_elements(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """Recent trades: one row per array element."""
    elem = "struct<id: bigint, price: string, qty: string, time: bigint>"
    d = _parsed(_ok_feed(raw, "trades", distinct), "array<string>")
    valid = _is_list(F.col("_v"))
    wrap = F.transform(_items(F.col("_v"), "$", "struct<>", F.col("_b")), lambda x: F.struct(F.from_json(x, elem).alias("e"),
                                                       F.lit(False).alias("bad_body")))
    marker = F.struct(F.lit(None).cast(elem).alias("e"), F.lit(True).alias("bad_body"))
    e = d.select("response_id", "symbol",
                 F.inline(_elements_or_marker(valid, F.coalesce(wrap, F.array()), marker)))
    reason = (F.when(F.col("bad_body"), F.lit("invalid_body"))
              .when(F.col("e").isNull() | F.col("e.id").isNull() | F.col("e.time").isNull(),
                    F.lit("missing_key"))
              .when(~F.coalesce(is_numeric_text(F.col("e.price"))
                                & is_numeric_text(F.col("e.qty")), F.lit(False)),
                    F.lit("not_numeric")))
    return e.select(
        "response_id", "symbol", F.col("e.id").alias("trade_id"),
        numeric_text_to_double(F.col("e.price")).alias("price"),
        numeric_text_to_double(F.col("e.qty")).alias("qty"),
        from_epoch_ms(F.col("e.time")).alias("time"), reason.alias("reason"),
        F.to_json(F.col("e")).alias("element"))


def kline_elements(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """Candlesticks: one row per positional array."""
    d = _parsed(_ok_feed(raw, "klines", distinct), "array<string>")
    valid = _is_list(F.col("_v"))
    wrap = F.transform(_items(F.col("_v"), "$", "array<variant>", F.col("_b")), lambda x: F.struct(F.from_json(x, "array<string>").alias("e"),
                                                       F.lit(False).alias("bad_body")))
    marker = F.struct(F.lit(None).cast("array<string>").alias("e"),
                      F.lit(True).alias("bad_body"))
    e = d.select("response_id", "symbol",
                 F.inline(_elements_or_marker(valid, F.coalesce(wrap, F.array()), marker)))
    el = [F.get(F.col("e"), i) for i in range(9)]
    numeric = None
    for i in range(1, 6):
        c = is_numeric_text(el[i])
        numeric = c if numeric is None else numeric & c
    reason = (F.when(F.col("bad_body"), F.lit("invalid_body"))
              .when(F.coalesce(F.size("e"), F.lit(0)) < 9, F.lit("short_bar"))
              .when(~F.coalesce(numeric, F.lit(False)), F.lit("not_numeric")))
    return e.select(
        "response_id", "symbol",
        from_epoch_ms(el[0].try_cast("bigint")).alias("open_time"),
        numeric_text_to_double(el[1]).alias("open_price"),
        numeric_text_to_double(el[2]).alias("high_price"),
        numeric_text_to_double(el[3]).alias("low_price"),
        numeric_text_to_double(el[4]).alias("close_price"),
        numeric_text_to_double(el[5]).alias("volume"),
        from_epoch_ms(el[6].try_cast("bigint")).alias("close_time"),
        el[8].try_cast("bigint").alias("num_trades"),
        reason.alias("reason"), F.to_json(F.col("e")).alias("element"))


_TICKER_NUMBERS = (("openPrice", "open_price"), ("highPrice", "high_price"),
                   ("lowPrice", "low_price"), ("lastPrice", "last_price"),
                   ("volume", "volume"))


def ticker_elements(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """24-hour tickers: one row per response whose body is an object."""
    fields = [n for n, _ in _TICKER_NUMBERS] + ["quoteVolume", "symbol"]
    schema = ", ".join(f"{n} string" for n in fields) + \
        ", openTime bigint, closeTime bigint, firstId bigint, lastId bigint, count bigint"
    d = _parsed(_ok_feed(raw, "ticker", distinct), schema)
    bad = None
    for src, _ in _TICKER_NUMBERS:
        c = F.col(f"_b.{src}").isNotNull() & ~is_numeric_text(F.col(f"_b.{src}"))
        bad = c if bad is None else bad | c
    reason = (F.when(~is_object(F.col("_v")), F.lit("invalid_body"))
              .when(bad, F.lit("not_numeric")))
    return d.select(
        "response_id", F.col("_b.symbol").alias("symbol"),
        *[numeric_text_to_double(F.col(f"_b.{src}")).alias(dst) for src, dst in _TICKER_NUMBERS],
        F.col("_b.quoteVolume").alias("quote_volume"),
        from_epoch_ms(F.col("_b.openTime")).alias("open_time"),
        from_epoch_ms(F.col("_b.closeTime")).alias("close_time"),
        F.col("_b.firstId").alias("first_id"), F.col("_b.lastId").alias("last_id"),
        F.col("_b.count").alias("count"), reason.alias("reason"),
        F.col("body").alias("element"))


def price_elements(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """Latest prices: one row per response, stamped with the fetch time."""
    d = _parsed(_ok_feed(raw, "price", distinct), "price string")
    reason = (F.when(~is_object(F.col("_v")), F.lit("invalid_body"))
              .when(~F.coalesce(is_numeric_text(F.col("_b.price")), F.lit(False)),
                    F.lit("not_numeric")))
    return d.select("response_id", "symbol",
                    numeric_text_to_double(F.col("_b.price")).alias("price"),
                    F.col("fetched_at").alias("time"), reason.alias("reason"),
                    F.col("body").alias("element"))


ELEMENTS = {"depth": depth_elements, "trades": trade_elements, "klines": kline_elements,
            "ticker": ticker_elements, "price": price_elements}

FEED_COLUMNS = {
    "depth": ["update_id", "symbol", "side", "price", "quantity", "captured_at"],
    "trades": ["symbol", "trade_id", "price", "qty", "time"],
    "klines": ["symbol", "open_time", "open_price", "high_price", "low_price", "close_price",
               "volume", "close_time", "num_trades"],
    "ticker": ["symbol", "open_price", "high_price", "low_price", "last_price", "volume",
               "quote_volume", "open_time", "close_time", "first_id", "last_id", "count"],
    "price": ["symbol", "price", "time"],
}


def normalize(raw: DataFrame, feed: str) -> DataFrame:
    """The typed rows of one feed."""
    e = ELEMENTS[feed](raw)
    return e.where(F.col("reason").isNull()).select(*FEED_COLUMNS[feed])


def rejected_elements(raw: DataFrame, feed: str) -> DataFrame:
    """Elements of status-200 bodies that the feed's normaliser rejects."""
    e = ELEMENTS[feed](raw)
    return e.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "response_id", "reason", "element")
