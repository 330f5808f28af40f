"""Prepares the documents for training: bad ones go, one of each group of near
copies stays, languages are mixed to their weights, and the rest is packed into
sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import mixing, packing, quality_rules, quality_votes, shingle_join
from tickvault.llm.common import written
from tickvault.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their labelled neighbours vote for."""
    scored = quality_votes.classify(docs, quality_votes.quality_model(spark, tables_dir))
    return scored.where("predicted = 1").select(*docs.columns)


def reject_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.apply_rules(docs, quality_rules.rules_model(spark, tables_dir))
    return judged.where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies, and one row of each text
    that is repeated under one id or without any."""
    groups = shingle_join.similar_documents(docs)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(written(extra), "doc_id", "left_anti").withColumn("_digest", F.sha2("text", 256))
    # Few texts are left twice: only their rows are grouped.
    twice = written(left.where("text is not null").groupBy("_digest").count().where("count > 1").select("_digest"))
    first = (left.join(twice, "_digest", "left_semi").groupBy("_digest")
             .agg(F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row")))
    return left.join(twice, "_digest", "left_anti").select(*docs.columns).union(first.select("row.*"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once; those of scarce languages more often."""
    labelled = read_table(spark, tables_dir, "documents", ["doc_id", "lang"]).withColumnRenamed("lang", "domain")
    mixed = mixing.mixing_rates(docs, labelled, mixing.LANGUAGE_WEIGHTS, least=1.0)
    return mixing.repeated(mixed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(written(packing.token_pieces(docs)))


STAGES = [
    ("quality_classifier", reject_low_quality),
    ("quality_rules", reject_by_rules),
    ("near_copies", drop_near_copies),
    ("language_mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
