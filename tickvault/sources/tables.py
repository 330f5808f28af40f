"""Loading the landed tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.
Readers select only the columns a job needs so that the scan's
``ReadSchema`` stays narrow; filters applied afterwards reach the scan as
``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one landed table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """Named access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, list(columns) or None)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
