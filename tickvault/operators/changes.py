"""Change-data-capture envelopes.

A change message is ``topic, partition, offset, key, value, timestamp`` with
a JSON envelope in ``value``: ``before`` and ``after`` row images, ``source``,
``op`` (``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete),
``ts_ms`` and ``transaction``. The topic's last dotted part names the table
whose declared row image the envelope carries.

Two parsing paths serve two needs:

* ``decode_envelopes`` parses with ``from_json`` against the table's
  envelope type, as a streaming consumer does: a mistyped field becomes
  null, unknown fields are ignored, numbers sent to string fields become
  text, and unusable messages give a null ``op``.
* ``classify_messages`` parses once into a variant and inspects JSON types,
  so that every unusable message gets a reason instead of vanishing.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.once import with_columns_once
from tickvault.functions.jsonfit import (
    is_object,
    json_long,
    json_text,
    json_type,
    parse_variant,
)

#: Operation codes of a complete change log.
CHANGE_OPS = ("r", "c", "u", "d")


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def event_order_key(ts_ms: Column, offset: Column) -> Column:
    """Orders events by ``(ts_ms, offset)``, whatever their size; a null
    ``ts_ms`` sorts first."""
    return F.struct(ts_ms.alias("ts_ms"), offset.alias("offset"))


def topic_messages(messages: DataFrame, table: str,
                   prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Messages of one table's topic (pushed down to the scan)."""
    return messages.where(F.col("topic") == schemas.topic_for(table, prefix))


def decode_envelopes(messages: DataFrame, spec: schemas.TableSpec,
                     keep_metadata_text: bool = False) -> DataFrame:
    """Add ``env``: the value parsed against the table's envelope type, or null if
    it is not exactly one JSON object."""
    text = message_text(F.col("value"))
    env = F.when(is_object(parse_variant(text)), F.from_json(
        text, spec.envelope_type(keep_metadata_text), {"allowNonNumericNumbers": "false"}))
    return with_columns_once(messages, {"env": env})


def filter_ops(decoded: DataFrame, ops: tuple[str, ...] = ("c",)) -> DataFrame:
    """Keep events whose op is one of ``ops``; null ops are dropped."""
    return decoded.where(F.col("env.op").isin(*ops))


def require_after(decoded: DataFrame) -> DataFrame:
    """Drop events without an ``after`` image; an all-null image passes."""
    return decoded.where(F.col("env.after").isNotNull())


def flatten_changes(decoded: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Lift the ``after`` fields to columns and append the metadata."""
    return decoded.select(
        *[F.col(f"env.after.{name}").alias(name) for name in spec.image_names],
        F.col("env.source").cast("string").alias("source"),
        F.col("env.op").alias("op"),
        F.col("env.ts_ms").alias("ts_ms"),
        F.col("env.transaction").cast("string").alias("transaction"),
    )


def drop_reason() -> Column:
    """Why a decoded message does not become a serving row: ``tombstone``
    (null value), ``unparsed`` (no envelope with an op), ``not_insert``,
    ``no_image`` (no after object) or ``no_key`` (no whole ``after.id``);
    null for a row the serving table keeps."""
    return (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(F.col("env.op").isNull(), F.lit("unparsed"))
            .when(F.col("env.op") != "c", F.lit("not_insert"))
            .when(F.col("env.after").isNull(), F.lit("no_image"))
            .when(F.col("env.after.id").isNull(), F.lit("no_key")))


def serving_drops(messages: DataFrame,
                  prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Per table and reason, the message rows (copies included) that the
    serving streams drop. Each topic's messages are decoded with that
    table's envelope, exactly as its stream decodes them."""
    parts = []
    for spec in schemas.FEED_TABLES:
        d = decode_envelopes(topic_messages(messages, spec.name, prefix), spec)
        parts.append(d.select(F.lit(spec.name).alias("table_name"),
                              drop_reason().alias("reason")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.where(F.col("reason").isNotNull()).groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def inserted_rows(messages: DataFrame, spec: schemas.TableSpec,
                  prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Rows a table's change stream inserted: one per message row that
    parses with op ``c`` and an ``after`` image, redelivered copies too."""
    decoded = decode_envelopes(topic_messages(messages, spec.name, prefix), spec)
    return flatten_changes(require_after(filter_ops(decoded, ("c",))), spec)


# ---------------------------------------------------------------------------
# Classification with reasons


_INTEGRAL = "(TINYINT|SMALLINT|INT|BIGINT)"
_NUMBER = r"(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT)"
#: JSON type names each declared type accepts; VOID is JSON null or absent.
_ACCEPTS = {
    "string": f"(STRING|{_NUMBER}|VOID)",
    "double": f"({_NUMBER}|VOID)",
    "bigint": f"({_INTEGRAL}|VOID)",
    "int": f"({_INTEGRAL}|VOID)",
}


def _image_fits(v: Column, image: str, spec: schemas.TableSpec) -> Column:
    """True when every declared field of the ``image`` object fits its type.

    The JSON type names of the declared fields are joined into one string
    and matched against one pattern per table, so the check is a handful of
    generated-code calls per message instead of an interpreted loop.
    """
    types = F.concat_ws(";", *[
        F.coalesce(json_type(v, f"$.{image}.{name}"), F.lit("VOID")) for name in spec.image_names])
    pattern = "^" + ";".join(_ACCEPTS[typ] for _, typ in spec.image) + "$"
    fits = types.rlike(pattern)
    for name, typ in spec.image:
        if typ == "int":
            whole = json_long(v, f"$.{image}.{name}")
            fits = fits & (whole.isNull() | whole.between(-(2 ** 31), 2 ** 31 - 1))
    return ~is_object(v, f"$.{image}") | fits


def _mistyped(v: Column, topic: Column) -> Column:
    """True when a ``before``/``after`` field breaks the topic's declared types."""
    table = F.substring_index(topic, ".", -1)
    branches = None
    for spec in schemas.FEED_TABLES:
        bad = ~(_image_fits(v, "before", spec) & _image_fits(v, "after", spec))
        cond = table == spec.name
        branches = F.when(cond, bad) if branches is None else branches.when(cond, bad)
    return F.coalesce(branches, F.lit(False))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``v`` (variant), ``text``, ``mistyped`` and ``reason`` to every message.

    ``reason`` is the first of ``tombstone`` (null value), ``malformed``
    (not one valid JSON object), ``no_op`` (op absent or null, as in a
    wrapped schema/payload message) and ``mistyped`` (an image field whose
    JSON type does not fit the declared type); null for a usable envelope.
    """
    text = message_text(F.col("value"))
    df = with_columns_once(messages, {"text": text, "v": parse_variant(text)})
    df = with_columns_once(df, {"mistyped": _mistyped(F.col("v"), F.col("topic"))})
    v = F.col("v")
    op_type = json_type(v, "$.op")
    reason = (F.when(F.col("value").isNull(), F.lit("tombstone"))
              .when(~is_object(v), F.lit("malformed"))
              .when(op_type.isNull() | (op_type == "VOID"), F.lit("no_op"))
              .when(F.col("mistyped"), F.lit("mistyped")))
    return with_columns_once(df, {"reason": reason})


def quarantine_changes(messages: DataFrame) -> DataFrame:
    """Unusable messages, once each, with the reason and the text.

    Every delivery is classified, and only the unusable ones (a few percent)
    are de-duplicated, so the shuffle carries those alone."""
    classified = classify_messages(messages.select("topic", "partition", "offset", "value"))
    return (classified.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", F.col("text").alias("value"))
            .distinct())


def decode_changes(messages: DataFrame) -> DataFrame:
    """One row per message row with the envelope's op, ts_ms and key, the
    image flags and a ``corrupt`` flag (invalid JSON or a mistyped field)."""
    df = classify_messages(messages)
    v = F.col("v")
    tomb = F.col("value").isNull()
    obj = is_object(v)

    def unless_tomb(c: Column) -> Column:
        return F.when(~tomb, c)

    row_id = F.coalesce(json_long(v, "$.after.id"), json_long(v, "$.before.id"))
    return df.select(
        "topic", "partition", "offset",
        unless_tomb(json_text(v, "$.op")).alias("op"),
        unless_tomb(json_long(v, "$.ts_ms")).alias("ts_ms"),
        unless_tomb(row_id).alias("row_id"),
        unless_tomb(is_object(v, "$.before")).alias("has_before"),
        unless_tomb(is_object(v, "$.after")).alias("has_after"),
        (~tomb & (~obj | F.col("mistyped"))).alias("corrupt"),
    )


def message_kinds(messages: DataFrame) -> DataFrame:
    """Add ``kind``: tombstone, malformed, no_op, or the op text as sent."""
    v_df = with_columns_once(messages, {"v": parse_variant(message_text(F.col("value")))})
    v = F.col("v")
    op_type = json_type(v, "$.op")
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(~is_object(v), F.lit("malformed"))
            .when(op_type.isNull() | (op_type == "VOID"), F.lit("no_op"))
            .otherwise(F.coalesce(json_text(v, "$.op"),
                                  F.to_json(F.variant_get(v, "$.op", "variant")))))
    return v_df.withColumn("kind", kind)


# ---------------------------------------------------------------------------
# Folding a change log


def change_events(messages: DataFrame, spec: schemas.TableSpec,
                  prefix: str = schemas.DEFAULT_TOPIC_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes of one topic with op in r/c/u/d and a key.

    The key is ``after.id``, or ``before.id`` when there is no after image.
    Returns ``id, offset, partition, op, ts_ms, after`` and the columns of
    ``messages`` named in ``keep``.
    """
    decoded = filter_ops(decode_envelopes(topic_messages(messages, spec.name, prefix), spec),
                         CHANGE_OPS)
    key = F.when(F.col("env.after").isNotNull(), F.col("env.after.id")).otherwise(
        F.col("env.before.id"))
    return (decoded.select(key.alias("id"), "partition", "offset",
                           F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
                           F.col("env.after").alias("after"), *keep)
            .where(F.col("id").isNotNull()))


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event per key: latest ``ts_ms``, ties by higher offset.

    The aggregate has a map-side partial step, so a key that is updated
    very often is combined before the shuffle instead of landing whole on
    one task. Redelivered copies are identical and tie harmlessly. Further
    columns of the events stay with them.
    """
    order = event_order_key(F.col("ts_ms"), F.col("offset"))
    rest = [c for c in events.columns if c not in ("id", "partition")]
    return (events.groupBy("id")
            .agg(F.max_by(F.struct(*rest), order).alias("w"))
            .select("id", "w.*"))


def apply_changes(messages: DataFrame, spec: schemas.TableSpec = schemas.RECENT_TRADES,
                  cutoff_ms: int | None = None,
                  prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Fold a topic's change log into the current table.

    The latest event per key wins and a winning delete removes the row. With
    ``cutoff_ms`` only events at or before that instant count, which gives
    the table as it stood then.
    """
    events = change_events(messages, spec, prefix)
    if cutoff_ms is not None:
        events = events.where(F.col("ts_ms") <= F.lit(cutoff_ms))
    return event_rows(latest_events(events), spec)


def event_rows(latest: DataFrame, spec: schemas.TableSpec, more: list[Column] | None = None) -> DataFrame:
    """The table that the latest event of every key describes, and ``more`` columns
    made from the events."""
    fields = [n for n in spec.image_names if n != "id"]
    return latest.where(F.col("op") != "d").select(
        "id", *[F.col(f"after.{n}").alias(n) for n in fields], "op", "ts_ms", *(more or []))


def served_events(events: DataFrame) -> DataFrame:
    """The events of ``change_events`` that a serving table fed by inserts alone
    holds: the latest insert per key."""
    return latest_events(events.where((F.col("op") == "c") & F.col("after.id").isNotNull()))


def insert_messages(rows: DataFrame, spec: schemas.TableSpec, ts_ms: Column | None = None,
                    prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """The change messages that inserting ``rows`` (``id`` and the table's columns)
    causes at the source."""
    kinds = dict(rows.dtypes)
    image = F.struct(*[(F.unix_millis(name) if kinds[name] == "timestamp" else F.col(name)).alias(name)
                       for name in spec.image_names])
    now = F.unix_millis(F.current_timestamp()) if ts_ms is None else ts_ms
    value = F.struct(image.alias("after"), F.struct(F.lit(spec.name).alias("table")).alias("source"),
                     F.lit("c").alias("op"), now.alias("ts_ms"))
    return rows.select(F.lit(schemas.topic_for(spec.name, prefix)).alias("topic"), F.lit(0).alias("partition"),
                       F.col("id").alias("offset"), F.to_json(F.struct("id")).cast("binary").alias("key"),
                       F.to_json(value).cast("binary").alias("value"), F.timestamp_millis(now).alias("timestamp"))


def capture_changes(old: DataFrame, new: DataFrame, key: str, image: list[str],
                    ts_ms: int) -> DataFrame:
    """Diff two keyed snapshots into change envelopes.

    A full outer equi-join on the key; rows whose images are equal (nulls
    equal to nulls) give nothing, the rest become ``c``, ``d`` or ``u``.
    """
    o = old.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"),
                                                 F.struct(*image).alias("before"))
    n = new.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"),
                                                 F.struct(*image).alias("after"))
    j = o.join(n, "_k", "full_outer")
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    return (j.withColumn("op", op).where(F.col("op").isNotNull())
            .select(F.col("_k").alias(key), "op", "before", "after",
                    F.lit(ts_ms).cast("bigint").alias("ts_ms")))


def row_history(messages: DataFrame, spec: schemas.TableSpec = schemas.RECENT_TRADES,
                chunk_ms: int = 3_600_000,
                prefix: str = schemas.DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Versioned history of a topic's rows.

    Every ``r``/``c``/``u`` event starts a version valid from its ``ts_ms``
    to the ``ts_ms`` of the key's next event; deletes start none. Events of a
    key are ordered by ``(ts_ms, offset)``.

    The per-key scan runs inside ``(id, ts_ms // chunk_ms)`` slices so that a
    key updated very often is spread over many tasks; a per-slice summary
    supplies the next slice's first event and the versions before the slice.
    """
    events = change_events(messages, spec, prefix).distinct()
    ev = events.withColumn(
        "_chunk", F.floor(F.coalesce(F.col("ts_ms"), F.lit(-(2 ** 62))) / F.lit(chunk_ms)))
    order = [F.col("ts_ms").asc_nulls_first(), F.col("offset")]
    w = Window.partitionBy("id", "_chunk").orderBy(*order)
    starts = F.when(F.col("op") != "d", 1).otherwise(0)
    ev = (ev.withColumn("_next_ts", F.lead("ts_ms").over(w))
          .withColumn("_is_last", F.lead("offset").over(w).isNull())
          .withColumn("_local_version",
                      F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    order_key = event_order_key(F.col("ts_ms"), F.col("offset"))
    summary = (ev.groupBy("id", "_chunk")
               .agg(F.min_by("ts_ms", order_key).alias("_first_ts"),
                    F.sum(starts).alias("_versions")))
    ws = Window.partitionBy("id").orderBy("_chunk")
    summary = (summary
               .withColumn("_next_chunk_first_ts", F.lead("_first_ts").over(ws))
               .withColumn("_has_next_chunk", F.lead("_chunk").over(ws).isNotNull())
               .withColumn("_before",
                           F.coalesce(F.sum("_versions").over(
                               ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("id", "_chunk", "_next_chunk_first_ts", "_has_next_chunk", "_before"))
    j = ev.where(F.col("op") != "d").join(summary, ["id", "_chunk"], "left")
    valid_to = F.when(~F.col("_is_last"), F.col("_next_ts")).otherwise(
        F.col("_next_chunk_first_ts"))
    fields = [n for n in spec.image_names if n != "id"]
    return j.select(
        "id",
        (F.col("_local_version") + F.col("_before")).cast("int").alias("version"),
        "op",
        F.col("ts_ms").alias("valid_from"),
        valid_to.alias("valid_to"),
        *[F.col(f"after.{n}").alias(n) for n in fields])
