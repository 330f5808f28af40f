"""Evaluate expensive expressions once per row.

Catalyst substitutes a projected alias into every later filter and
projection that refers to it. For a JSON parse that means one parse per
reference. Passing the values through a one-element ``inline`` generator
makes them real columns of a ``Generate`` node, which the optimizer does not
inline through, so each row is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """``df`` plus the named expressions, each evaluated once per row."""
    keep = [c for c in df.columns if c not in exprs]
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))
