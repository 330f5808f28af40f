"""Monitoring of the change-capture stream: deliveries, holes, lag, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.jsonfit import is_object, json_long, json_type, object_entries, parse_variant
from tickvault.functions.once import with_columns_once
from tickvault.functions.timeutil import HOUR_US, epoch_ms
from tickvault.operators.changes import message_kinds, message_text
from tickvault.operators.sequences import integer_gaps

_MSG_KEY = ["topic", "partition", "offset"]


def change_op_counts(messages: DataFrame) -> DataFrame:
    """Per topic and kind: distinct messages and deliveries (copies too).

    Copies of a message are identical, so they share a kind; the first
    aggregate collapses copies with a map-side partial count.
    """
    per_msg = (message_kinds(messages.select(*_MSG_KEY, "value"))
               .groupBy(*_MSG_KEY, "kind").agg(F.count(F.lit(1)).alias("n")))
    return (per_msg.groupBy("topic", "kind")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("n").alias("deliveries")))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages that occur in more than one row, with their row count."""
    return (messages.groupBy(*_MSG_KEY).agg(F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") > 1))


def offset_gaps(messages: DataFrame, chunk_width: int = 1_000_000) -> DataFrame:
    """Holes between the offsets seen in each topic partition."""
    offsets = messages.select(*_MSG_KEY).distinct()
    return integer_gaps(offsets, ["topic", "partition"], "offset", chunk_width)


def message_lags(messages: DataFrame) -> DataFrame:
    """Distinct messages whose value is a JSON object with a whole ``ts_ms``,
    with ``lag_ms`` = broker time minus ``ts_ms``."""
    d = with_columns_once(messages, {"v": parse_variant(message_text(F.col("value")))})
    op = F.when(json_type(F.col("v"), "$.op") == "STRING", F.variant_get("v", "$.op", "string"))
    d = with_columns_once(d, {"ts_ms": F.when(is_object(F.col("v")),
                                               json_long(F.col("v"), "$.ts_ms")),
                              "op": op})
    # Copies of a message are identical: de-duplicate the small parsed
    # columns instead of the payload.
    return (d.where(F.col("ts_ms").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "ts_ms", "op").distinct()
            .withColumn("lag_ms", epoch_ms(F.col("timestamp")) - F.col("ts_ms")))


def cdc_latency(messages: DataFrame) -> DataFrame:
    """Capture lag per topic and UTC hour: count, nearest-rank p50/p99, max.

    Exact quantiles without collecting a group's rows: lags are counted per
    distinct value first (map-side combined), and a cumulative count over the
    distinct values of the hour finds each rank (see ``value_at_ranks``).
    """
    from tickvault.operators.analytics import value_at_ranks

    us = F.unix_micros("timestamp")
    lags = message_lags(messages).withColumn(
        "hour", F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US))))
    key = ["topic", "hour"]
    n = F.col("n")
    q = value_at_ranks(lags, key, "lag_ms", {"p50_ms": F.ceil(n * 0.5),
                                             "p99_ms": F.ceil(n * 0.99),
                                             "max_ms": n})
    return q.select("topic", "hour", F.col("n").alias("messages"), "p50_ms", "p99_ms", "max_ms")


def late_changes(messages: DataFrame, threshold_ms: int = 300_000) -> DataFrame:
    """Messages that reached the broker more than ``threshold_ms`` after capture."""
    lags = message_lags(messages)
    return (lags.where(F.col("lag_ms") > threshold_ms)
            .select("topic", "partition", "offset", "op", "ts_ms", "timestamp", "lag_ms"))


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Per topic and undeclared field name: messages whose images carry it."""
    d = with_columns_once(messages.select("topic", "partition", "offset", "value"),
                          {"v": parse_variant(message_text(F.col("value")))})
    d = d.where(is_object(F.col("v")))

    def keys(path: str):
        return F.map_keys(object_entries(F.col("v"), path))

    declared = F.create_map(*[x for spec in schemas.FEED_TABLES
                              for x in (F.lit(spec.name), F.array(*map(F.lit, spec.image_names)))])
    fields = F.array_distinct(F.concat(F.coalesce(keys("$.before"), F.array()),
                                       F.coalesce(keys("$.after"), F.array())))
    table = F.substring_index(F.col("topic"), ".", -1)
    exploded = d.select("topic", "partition", "offset", table.alias("_t"),
                        F.explode(fields).alias("field"))
    known = F.coalesce(F.array_contains(F.element_at(declared, F.col("_t")), F.col("field")),
                       F.lit(False))
    # A message counts once per field however often it was delivered.
    return (exploded.where(~known).select("topic", "partition", "offset", "field").distinct()
            .groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages")))


def serving_row_counts(messages: DataFrame,
                       prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Per topic: qualifying insert messages (copies included) and distinct
    ``after.id`` among them, the size of the serving table the stream keeps.

    Only ``op`` and ``after.id`` are read, so one pruned envelope type serves
    all five topics.
    """
    env = F.from_json(message_text(F.col("value")),
                      "after struct<id: bigint>, op string")
    d = (with_columns_once(messages.where(F.col("topic").startswith(prefix + "."))
                           .select("topic", "value"), {"e": env}))
    inserted = (F.col("e.op") == "c") & F.col("e.after.id").isNotNull()
    return (d.groupBy("topic")
            .agg(F.count(F.when(inserted, 1)).alias("inserts"),
                 F.countDistinct(F.when(inserted, F.col("e.after.id"))).alias("rows"))
            .select(F.substring(F.col("topic"), F.lit(len(prefix) + 2), F.length("topic")).alias("table_name"),
                    "inserts", "rows"))
