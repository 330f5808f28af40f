"""Strict numeric text.

Exchange payloads carry prices and quantities as decimal text. Only an
optional minus, digits, an optional fraction and an optional exponent count
as a number; ``NaN``, empty text, ``-`` and ``1,5`` do not, even where a
lenient cast would accept them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal number text: optional minus, digits, optional fraction, optional exponent.
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_numeric_text(text: Column) -> Column:
    """True when ``text`` is decimal number text; null stays null."""
    return text.rlike(NUMERIC_TEXT)


def numeric_text_to_double(text: Column) -> Column:
    """Number text as a double; null for anything that is not number text."""
    return F.when(is_numeric_text(text), text.try_cast("double"))
