"""JSON type checks on parsed messages.

Messages are parsed once into a ``variant`` (``try_parse_json``); the
helpers below read JSON types from it without a second text parse. They
decide whether a value is one JSON object and whether a field fits its
declared Spark type:

* string fields take JSON strings and numbers;
* double fields take any JSON number;
* bigint fields take whole numbers only; int fields whole numbers in the
  32-bit range;
* JSON null and absent fields always fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


#: Follows the text when it is parsed, to tell whether the text ended there.
_END = "\u241e"


def parse_variant(text: Column) -> Column:
    """Variant of the JSON text; null when the text is not exactly one valid JSON
    value. The parser stops after the first value, so the text is wrapped in a list
    with a mark behind it: the list has two elements only if nothing else follows."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    marked = F.try_variant_get(both, "$[1]", "string").eqNullSafe(F.lit(_END))
    return F.when(marked & F.variant_get(both, "$[2]", "variant").isNull(), F.variant_get(both, "$[0]", "variant"))


def json_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` (``OBJECT<..>``, ``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``ARRAY<..>``), ``VOID``
    for JSON null and SQL null when the path is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def object_entries(v: Column, path: str = "$") -> Column:
    """The JSON object at ``path`` as ``map<string, variant>``; null when
    it is not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object. Casting to an empty
    struct tests the type without rendering the object's whole schema."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def _is_integral(typ: Column) -> Column:
    return typ.isin(*_INTEGRAL)


def _is_number(typ: Column) -> Column:
    return _is_integral(typ) | typ.startswith("DECIMAL(") | typ.isin("DOUBLE", "FLOAT")


def json_kind(v: Column, path: str = "$") -> Column:
    """The simplest column type that holds the JSON value at ``path``: boolean,
    bigint, double or string; null for JSON null and absent values."""
    typ = json_type(v, path)
    return (F.when(typ == "BOOLEAN", F.lit("boolean")).when(_is_integral(typ), F.lit("bigint"))
            .when(_is_number(typ), F.lit("double")).when(typ != "VOID", F.lit("string")))


def json_long(v: Column, path: str) -> Column:
    """A whole JSON number at ``path`` as bigint; null for anything else."""
    return F.when(_is_integral(json_type(v, path)), F.try_variant_get(v, path, "bigint"))


def json_text(v: Column, path: str) -> Column:
    """A JSON string at ``path``; numbers become their text, null otherwise."""
    typ = json_type(v, path)
    return F.when((typ == "STRING") | _is_number(typ), F.try_variant_get(v, path, "string"))
