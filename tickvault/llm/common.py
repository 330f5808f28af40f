"""Helpers that several corpus operators share: tables that cut lineage,
schemas and connected components."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.session import checkpoint_root


def tables_dir(spark: SparkSession) -> str:
    """A new folder for written intermediates, under the shared folder."""
    return os.path.join(checkpoint_root(spark), "tickvault", "corpus", uuid.uuid4().hex)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again, so
    that later steps neither recompute it nor depend on any one executor."""
    path = tables_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with further columns, given as in DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b; null ends
    and loops are ignored); a component is named by its smallest node.

    Alternating large-star and small-star steps: each round replaces a node's
    neighbours by their minimum until every component is a star. Hubs are
    aggregated map-side, and the joins back are plain equi-joins that
    adaptive execution splits when skewed."""
    def counted(pairs):
        """``pairs`` written, and figures that tell whether a round changed them."""
        seen = Observation()
        pairs = written(pairs.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")))
        return pairs, seen.get

    pairs, seen = counted(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        if seen == before or seen["n"] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = seen
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(lowest.where("m < u")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs, seen = counted(small.union(lowest).distinct())
