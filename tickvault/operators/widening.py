"""Fields that row images carry beyond the declared ones, and tables widened by them.

The values are kept as text beside their JSON type. Only a reader turns them into
columns, of a type that fits all values so far. So a column can change from whole
numbers to fractions or text later without a stored value being lost or rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.jsonfit import json_kind, object_entries, parse_variant
from tickvault.functions.once import with_columns_once
from tickvault.operators import changes as ch


def events_with_fields(messages: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """``changes.change_events`` with ``fields``: the undeclared fields of the after
    image by name, each with the ``kind`` of its value and its ``text``. Names compare
    exactly. JSON null has neither kind nor text."""
    image = object_entries(parse_variant(ch.message_text(F.col("value"))), "$.after")
    declared = F.array(*map(F.lit, spec.image_names))

    def kept(name: Column, value: Column) -> Column:
        kind = json_kind(value)
        text = F.coalesce(F.try_variant_get(value, "$", "string"), F.to_json(value))
        return F.struct(kind.alias("kind"), F.when(kind.isNotNull(), text).alias("text"))

    d = with_columns_once(ch.topic_messages(messages, spec.name), {"_image": image})
    new = F.map_filter("_image", lambda name, value: ~F.array_contains(declared, name))
    d = with_columns_once(d, {"fields": F.transform_values(new, kept)})
    return ch.change_events(d, spec, keep=("fields",))


def new_fields(latest: DataFrame) -> DataFrame:
    """``field``, ``type`` and ``rows`` for every undeclared field of current rows,
    given the latest event of every key: the type that fits all its values (string if
    there are none), and the rows that have a value."""
    fields = latest.where(F.col("op") != "d").select(F.explode("fields").alias("field", "value"))
    kind = F.col("value.kind")
    counts = fields.groupBy("field").agg(
        F.count(kind).alias("rows"), F.count_if(kind == "boolean").alias("booleans"),
        F.count_if(kind == "bigint").alias("whole"), F.count_if(kind.isin("bigint", "double")).alias("numbers"))
    fits = (F.when(F.col("rows") == 0, F.lit("string")).when(F.col("booleans") == F.col("rows"), F.lit("boolean"))
            .when(F.col("whole") == F.col("rows"), F.lit("bigint"))
            .when(F.col("numbers") == F.col("rows"), F.lit("double")).otherwise(F.lit("string")))
    return counts.select("field", fits.alias("type"), "rows")


def column_names(fields: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each field: its own, with underscores behind it while another
    column has that name, as Spark's columns differ by more than case."""
    used, names = {t.lower() for t in taken}, {}
    for field in sorted(fields):
        name = field
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names[field] = name
    return names


def widened_rows(latest: DataFrame, spec: schemas.TableSpec, types: dict[str, str]) -> DataFrame:
    """The table that the latest events describe, with a column for every field in
    ``types``; null in rows without the field. Declared columns stay as they are."""
    names = column_names(list(types), [*spec.image_names, "op", "ts_ms"])
    return ch.event_rows(latest, spec, [
        F.try_element_at("fields", F.lit(field))["text"].cast(types[field]).alias(name) for field, name in names.items()])
