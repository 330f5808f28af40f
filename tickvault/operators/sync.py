"""Keeping a relational mirror in sync with a serving table.

The copy is an insert-if-absent: existing mirror keys always win, so a sync
is a validation step, a per-key choice among repeated source rows and a
``left_anti`` join on the key. Rerunning it against the updated mirror
inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _source_order(source: DataFrame, key: str):
    """Within a key, rows are ordered by ``ts_ms`` then ``trade_id`` (if they have
    one), nulls last."""
    order = [F.col(c).asc_nulls_last() for c in ("ts_ms", "trade_id") if c in source.columns]
    return Window.partitionBy(key).orderBy(*order)


def split_rejects(source: DataFrame, key: str = "id") -> DataFrame:
    """Every source row with ``valid`` and a ``reason``: ``null_key`` or
    ``duplicate_key`` (every row of a key after the first)."""
    return _with_reason(source, key).select(key, "trade_id", "ts_ms", F.col("reason").isNull().alias("valid"), "reason")


def _with_reason(source: DataFrame, key: str) -> DataFrame:
    d = source.withColumn("_rn", F.row_number().over(_source_order(source, key)))
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.col("_rn") > 1, F.lit("duplicate_key")))
    return d.withColumn("reason", reason).drop("_rn")


def rejected_rows(source: DataFrame, key: str = "id") -> DataFrame:
    """Source rows that are never copied, whole, with the reason."""
    return _with_reason(source, key).where(F.col("reason").isNotNull())


def first_per_key(source: DataFrame, key: str = "id") -> DataFrame:
    """Source rows with a key, one per key: smallest ``ts_ms``, then ``trade_id``."""
    d = source.where(F.col(key).isNotNull())
    return (d.withColumn("_rn", F.row_number().over(_source_order(d, key)))
            .where("_rn = 1").drop("_rn"))


def insert_absent(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Source rows (one per key) whose key the target lacks. Only those are sorted."""
    return first_per_key(source.join(target.select(key), key, "left_anti").select(*source.columns), key)


def sync_result(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """The target after an insert-if-absent sync: target rows unchanged plus
    the absent source rows."""
    return target.unionByName(insert_absent(source, target, key).select(*target.columns))


def sync_counts(source: DataFrame, target: DataFrame, table_name: str,
                key: str = "id") -> DataFrame:
    """Rows read, inserted, skipped (key already present) and rejected.

    One pass: each source row is validated, flagged with whether the target
    holds its key (a left join on the key, whose target side is distinct),
    and the four counts are taken together, so ``read = inserted + skipped
    + rejected`` by construction.
    """
    checked = source.withColumn("_rn", F.row_number().over(_source_order(source, key)))
    valid = F.col(key).isNotNull() & (F.col("_rn") == 1)
    present = target.select(key).where(F.col(key).isNotNull()).distinct() \
        .withColumn("_present", F.lit(True))
    j = checked.join(present, key, "left")
    has = F.coalesce(F.col("_present"), F.lit(False))
    return j.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(valid & ~has, 1)).alias("inserted"),
        F.count(F.when(valid & has, 1)).alias("skipped"),
        F.count(F.when(~valid, 1)).alias("rejected")).select(
        F.lit(table_name).alias("table_name"), "read", "inserted", "skipped", "rejected")


def incremental_rows(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Source rows newer than the target's largest ``ts_ms`` whose key the
    target lacks, one per key. The watermark is a scalar subquery."""
    watermark = target.agg(F.max("ts_ms")).scalar()
    newer = source.where(F.col("ts_ms").isNotNull()
                         & (watermark.isNull() | (F.col("ts_ms") > watermark)))
    return insert_absent(newer, target, key)


def mirror_drift(serving: DataFrame, mirror: DataFrame, image: list[str],
                 key: str = "id") -> DataFrame:
    """Ids per drift status: only_serving, only_mirror, equal, differs."""
    s = serving.where(F.col(key).isNotNull()).select(key, F.struct(*image).alias("_s"))
    m = mirror.where(F.col(key).isNotNull()).select(key, F.struct(*image).alias("_m"))
    j = s.join(m, key, "full_outer")
    status = (F.when(F.col("_m").isNull(), F.lit("only_serving"))
              .when(F.col("_s").isNull(), F.lit("only_mirror"))
              .when(F.col("_s").eqNullSafe(F.col("_m")), F.lit("equal"))
              .otherwise(F.lit("differs")))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
