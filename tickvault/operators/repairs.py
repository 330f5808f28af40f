"""Finding and mending what a serving table fed by inserts alone gets wrong, and
messages that cannot be used as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.jsonfit import is_object, json_long, json_text, json_type, object_entries, parse_variant
from tickvault.functions.numeric import is_numeric_text
from tickvault.functions.once import with_columns_once
from tickvault.operators import changes as ch


def differences(stored: DataFrame, true: DataFrame, fields: list[str]) -> DataFrame:
    """What turns ``stored`` into ``true``, both keyed by ``id``: ``id``, ``action``
    (insert, delete or update) and ``changed``, the names of the differing ``fields``
    of an update in ascending order. Equal rows give none."""
    old, new = (df.select("id", F.struct(*fields).alias(side)) for df, side in ((stored, "_old"), (true, "_new")))
    names = F.array(*[F.when(~F.col(f"_old.{f}").eqNullSafe(F.col(f"_new.{f}")), F.lit(f)) for f in sorted(fields)])
    action = (F.when(F.col("_old").isNull(), F.lit("insert")).when(F.col("_new").isNull(), F.lit("delete"))
              .when(F.size("changed") > 0, F.lit("update")))
    none = F.array().cast("array<string>")
    changed = F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), F.array_compact(names)).otherwise(none)
    return (old.join(new, "id", "full_outer").withColumn("changed", changed).withColumn("action", action)
            .where(F.col("action").isNotNull()).select("id", "action", "changed"))


def _number_fields(topic: Column) -> Column:
    """The names of the number fields in a topic's row images."""
    pairs = []
    for spec in schemas.FEED_TABLES:
        numbers = [name for name, typ in spec.image if typ != "string"]
        pairs += [F.lit(spec.name), F.array(*map(F.lit, numbers))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.substring_index(topic, ".", -1)),
                      F.array().cast("array<string>"))


def _with_numbers(v: Column, image: str, numbers: Column) -> Column:
    """The image of an envelope, with number text in number fields as numbers."""
    def mended(name: Column, value: Column) -> Column:
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        # JSON numbers have no leading zeros.
        number = F.try_parse_json(F.regexp_replace(text, r"^(-?)0+(?=[0-9])", "$1"))
        return F.when(F.array_contains(numbers, name) & is_numeric_text(text), number).otherwise(value)

    whole = F.variant_get(v, f"$.{image}", "variant")
    return F.when(is_object(v, f"$.{image}"),
                  F.try_parse_json(F.to_json(F.transform_values(object_entries(v, f"$.{image}"), mended)))).otherwise(whole)


def mended_messages(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages (topic, partition, offset, reason, value as text) with
    ``original`` and a ``value`` in which two mistakes are undone: an envelope that
    is wrapped as a payload, and numbers that are quoted."""
    d = with_columns_once(quarantined, {"_v": parse_variant(F.col("value"))})
    op = json_type(F.col("_v"), "$.op")
    wrapped = (op.isNull() | (op == "VOID")) & is_object(F.col("_v"), "$.payload")
    d = with_columns_once(d, {"_e": F.when(wrapped, F.variant_get("_v", "$.payload", "variant")).otherwise(F.col("_v"))})
    e, numbers = F.col("_e"), _number_fields(F.col("topic"))
    kept = [F.variant_get(e, f"$.{name}", "variant").alias(name) for name in ("source", "op", "ts_ms", "transaction")]
    value = F.to_json(F.struct(*[_with_numbers(e, image, numbers).alias(image) for image in ("before", "after")], *kept))
    return d.select("topic", "partition", "offset", F.col("reason").alias("found"), F.col("value").alias("original"),
                    F.when(is_object(e), value).cast("binary").alias("value"))


def repair_outcomes(mended: DataFrame) -> DataFrame:
    """``mended_messages`` with ``outcome``: repaired if the message is usable now,
    ignored for tombstones, else lost; and op, ts_ms and row_id of repaired ones."""
    d = ch.classify_messages(mended)
    outcome = (F.when(F.col("found") == "tombstone", F.lit("ignored"))
               .when(F.col("reason").isNull(), F.lit("repaired")).otherwise(F.lit("lost")))
    v = F.col("v")
    known = {"op": json_text(v, "$.op"), "ts_ms": json_long(v, "$.ts_ms"),
             "row_id": F.coalesce(json_long(v, "$.after.id"), json_long(v, "$.before.id"))}
    return d.select("topic", "partition", "offset", F.col("found").alias("reason"), outcome.alias("outcome"), "original",
                    "value", *[F.when(outcome == "repaired", c).alias(name) for name, c in known.items()])
