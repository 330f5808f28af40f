"""Mixing a corpus to target weights by soft domain membership.

A naive Bayes classifier, learnt from a labelled table, gives every document a
probability for each domain. Each document then gets a nonnegative rate (how often
it is used) such that the expected tokens per domain match the targets: a least
squares problem solved by projected gradient steps. A step needs only totals per
domain and pair of domains, so documents never leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import written
from tickvault.sources.tables import read_table

#: Labelled documents that the classifier learns from, at most.
SAMPLE = 2000
#: Hashed words told apart by the classifier.
BUCKETS = 1024
#: Words of a text depend on each other: together they count as this many.
EVIDENCE = 8
TOLERANCE = 1e-4
#: Target shares of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}


def text_words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]"), lambda w: w != "")


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def domain_classifier(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> list[list[float]]:
    """For each bucket of words, its log likelihood in each domain (at most
    BUCKETS rows). Learns from at most ``sample`` rows of ``labelled`` (doc_id,
    domain), the first by a hash of their ids; other domains and nulls are left
    out."""
    own = (labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.min("domain").alias("domain"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    words = (docs.select("doc_id", "text").join(F.broadcast(own), "doc_id")
             .select("domain", F.explode(text_words(F.col("text"))).alias("word")))
    counts = {(r["domain"], r["bucket"]): r["n"] for r in
              words.groupBy("domain", _bucket(F.col("word")).alias("bucket")).agg(F.count("*").alias("n")).collect()}
    totals = [sum(n for (d, _), n in counts.items() if d == domain) for domain in domains]
    return [[math.log((counts.get((d, b), 0) + 1) / (t + BUCKETS)) for d, t in zip(domains, totals)]
            for b in range(BUCKETS)]


def domain_posteriors(docs: DataFrame, table: list[list[float]], domains: list[str]) -> DataFrame:
    """``docs`` with tokens (its number of words) and memberships, the
    probability of each of ``domains``. Without words all are alike."""
    scores = F.lit([x for row in table for x in row])
    n = len(domains)
    buckets = F.transform(text_words(F.col("text")), lambda w: _bucket(w) * n)

    def likelihood(k: int) -> Column:
        return F.aggregate("_buckets", F.lit(0.0), lambda total, b: total + F.get(scores, b + k))

    sums = F.array(*map(likelihood, range(n)))
    scaled = F.transform("_sums", lambda s: F.exp((s - F.array_max("_sums")) / F.greatest(F.lit(1.0), F.col("tokens") / EVIDENCE)))
    return (docs.drop("tokens", "memberships").withColumn("_buckets", buckets)
            .withColumn("tokens", F.size("_buckets").cast("long")).withColumn("_sums", sums)
            .withColumn("_odds", scaled)
            .withColumn("memberships", F.transform("_odds", lambda o: o / F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)))
            .drop("_buckets", "_sums", "_odds"))


def fit_rates(members: DataFrame, weights: list[float], total: float | None = None,
              least: float = 0.0, tolerance: float = TOLERANCE) -> tuple[Column, float]:
    """The rate per row of ``members`` (tokens, memberships) that brings the
    expected tokens of domain k to ``weights[k]`` of ``total``, as near to 1 as
    possible and never below ``least``; and the largest gap that is left, as a share
    of the total. Without a total, it is the smallest for which no domain shrinks.
    Steps are repeated until the totals match or no step brings them nearer. The
    table is read once per step, so it should be a written one. A domain without any
    tokens cannot be reached and is ignored."""
    n = len(weights)
    belongs = [F.get("memberships", F.lit(k)) for k in range(n)]

    def free_rate(pulls):
        """The rate before it is cut off at the least one: 1, less the pull of each
        domain that a row belongs to."""
        return F.lit(1.0) - sum((b * float(p) for b, p in zip(belongs, pulls)), F.lit(0.0))

    def expected(pulls):
        """Tokens per domain, and how they react to the pulls: the overlap of the
        domains among rows that are not cut off."""
        rate = free_rate(pulls)
        rows = members.select("*", F.greatest(F.lit(least), rate).alias("rate"), (rate >= least).cast("int").alias("free"))
        row = rows.agg(*(F.sum(F.col("tokens") * F.col("rate") * b) for b in belongs),
                       *(F.sum(F.col("tokens") * F.col("free") * a * b) for a in belongs for b in belongs)).first()
        values = np.array([x or 0.0 for x in row])
        return values[:n], values[n:].reshape(n, n)

    share = np.array(weights) / sum(weights)
    pulls, size = np.zeros(n), 1.0
    now, overlap = expected(pulls)
    used = now > 0
    total = total or max((now[share > 0] / share[share > 0]).tolist(), default=0.0)

    def gap(tokens):
        return float(np.abs(tokens - share * total)[used].max(initial=0)) / total if total else 0.0

    while gap(now) > tolerance and size > 0.01:
        # A full step meets the targets unless it cuts off more rows.
        step = np.linalg.lstsq(overlap, np.where(used, now - share * total, 0), rcond=1e-12)[0]
        then, changed = expected(pulls + size * step)
        if gap(then) < (1 - size / 10) * gap(now):
            pulls, now, overlap, size = pulls + size * step, then, changed, min(1.0, 2 * size)
        else:
            size /= 2
    return F.greatest(F.lit(least), free_rate(pulls)), gap(now)


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float],
                 total: float | None = None, least: float = 0.0) -> DataFrame:
    """``docs`` with tokens, memberships, rate and gap, the largest share of all
    tokens that a domain is off its target."""
    domains = sorted(weights)
    table = domain_classifier(docs, labelled, domains)
    members = written(domain_posteriors(docs, table, domains))
    rate, gap = fit_rates(members.select("tokens", "memberships"), [weights[d] for d in domains], total, least)
    return members.withColumn("rate", rate).withColumn("gap", F.lit(gap))


def repeated(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` (doc_id, rate, ...) as often as its rate says: the
    whole part always, once more with the remainder's probability (decided by a
    hash of the id, so that a rerun agrees)."""
    rate = F.round("rate", 3)
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.coalesce("doc_id", F.lit(0))), F.lit(1 << 20)) / (1 << 20)
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their weights."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labelled = read_table(spark, tables_dir, "documents", ["doc_id", "lang"]).withColumnRenamed("lang", "domain")
    return mixing_rates(docs, labelled, LANGUAGE_WEIGHTS).drop("text")
