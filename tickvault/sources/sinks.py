"""Writers for landed and mirrored tables.

All writes are whole-DataFrame writes done by the executors; nothing passes
through the driver. Writers never delete: ``write_new_table`` refuses an
existing path (rebuild jobs write each run into a fresh folder), and
``append_table`` adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").format(fmt).options(**options).save(path)


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` as a new table at ``path``; fails if ``path`` exists."""
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                num_partitions: int | None = None, **properties: str) -> None:
    """Append ``df`` to a relational table in batches, one connection per
    partition (``numPartitions`` caps concurrent connections)."""
    w = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    w = w.option("batchsize", str(batch_size))
    if num_partitions:
        w = w.option("numPartitions", str(num_partitions))
    w.options(**properties).save()
