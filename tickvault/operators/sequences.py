"""Ordered scans within a group, split into bounded chunks.

A window ``partitionBy(group).orderBy(x)`` puts a whole group on one task;
one hot symbol, topic partition or key can hold a third of all rows. The
helpers here cut each group into chunks of the ordering value, run the
window inside each chunk, and stitch chunk borders with a small per-chunk
summary. A chunk holds at most ``chunk_width`` distinct values (for dense
integer sequences) or one time slice, so no task receives an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next_value(df: DataFrame, group: list[str], value: str, chunk: Column,
                    out: str = "next_value") -> DataFrame:
    """Add ``out``: the next larger ``value`` in the group (null at the end).

    ``df`` must hold each ``(group, value)`` once. ``chunk`` maps a row to a
    monotone chunk number of its value (for example ``floor(value / 1e6)``).
    """
    d = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*group, "_chunk").orderBy(value)
    d = d.withColumn(out, F.lead(value).over(inner))
    heads = (d.groupBy(*group, "_chunk").agg(F.min(value).alias("_head"))
             .withColumn("_next_head",
                         F.lead("_head").over(Window.partitionBy(*group).orderBy("_chunk")))
             .select(*group, "_chunk", "_next_head"))
    return (d.join(heads, [*group, "_chunk"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_next_head")))
            .drop("_chunk", "_next_head"))


def integer_gaps(distinct_values: DataFrame, group: list[str], value: str,
                 chunk_width: int = 1_000_000) -> DataFrame:
    """Holes between consecutive distinct integers of each group.

    One row per consecutive pair ``a < b`` with ``b - a > 1``: ``gap_start
    = a + 1``, ``gap_end = b - 1``, ``missing = b - a - 1``.
    """
    chunk = F.floor(F.col(value) / F.lit(chunk_width))
    d = with_next_value(distinct_values, group, value, chunk, "_next")
    return (d.where(F.col("_next") - F.col(value) > 1)
            .select(*group,
                    (F.col(value) + 1).alias("gap_start"),
                    (F.col("_next") - 1).alias("gap_end"),
                    (F.col("_next") - F.col(value) - 1).alias("missing")))
