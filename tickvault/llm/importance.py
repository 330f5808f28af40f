"""Resampling documents by importance: those that read like a target text are
drawn more often.

Texts are compared by hashed word n-grams. A bucket's gain is the logarithm of how
much likelier it is in the target than in the corpus, a document's weight the sum
of its n-grams' gains. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement with chances in proportion to their
importance. The noise comes from a hash of the id, so a rerun draws the same ones.

A batch's texts are joined with separators and searched once for words. Separators
mark where documents end in the list of words, and n-grams that cross one are
masked. The checksum of an n-gram is combined from those of its words, so n-grams
are never written out.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import widened, written
from tickvault.sources.tables import read_table

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the others to draw, in percent.
PERCENT = 5
SEED = "42"
#: Letters and digits are words, as is everything outside ASCII. The separator is a match too.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+|\x00")
_NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes joined at most (but for a longer text), and bytes searched at a time.
_BATCH, _STEP = 1 << 23, 1 << 20


def _shift_tables(sizes: int) -> list[np.ndarray]:
    """What a CRC-32 turns into when zero bytes follow, as one table for each of
    its four bytes: first for 0 to ``sizes - 1`` bytes, then for ``sizes``, twice
    as many, and so on."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0xEDB88320), byte >> 1)
    tables = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]
    tables = [np.stack(tables)]
    for _ in range(sizes):
        tables.append(tables[-1] >> 8 ^ byte[tables[-1] & 255])
    while len(tables) < sizes + 26:
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_SIZES = 64
_TABLES = _shift_tables(_SIZES)
_SHORT = np.stack(_TABLES[:_SIZES])


def joined_crc(crc: np.ndarray, following: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts with others after them, from those of both and the
    number of bytes of the latter."""
    short = size % _SIZES
    crc = (_SHORT[short, 0, crc & 255] ^ _SHORT[short, 1, crc >> 8 & 255]
           ^ _SHORT[short, 2, crc >> 16 & 255] ^ _SHORT[short, 3, crc >> 24])
    rest, power = size // _SIZES, _SIZES
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        crc[odd] = _shifted(crc[odd], _TABLES[power])
        rest, power = rest >> 1, power + 1
    return crc ^ following


def text_features(texts: list[str | None], buckets: int = BUCKETS, run: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words per text, and for every run of 1 to ``run`` words of a text its
    bucket and the text's place in the list. A null text has no words."""
    joined = b"".join((t or "").replace("\0", " ").encode("utf-8", "surrogatepass").lower() + b"\0" for t in texts)
    crc, size, start = [], [], 0
    while start < len(joined):
        cut = _NO_WORD.search(joined, min(start + _STEP, len(joined) - 1))
        found = _WORD.findall(joined, start, cut.end())
        crc.append(np.fromiter(map(zlib.crc32, found), np.uint32, len(found)))
        size.append(np.fromiter(map(len, found), np.int64, len(found)))
        start = cut.end()
    if not crc:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    crc, size = np.concatenate(crc), np.concatenate(size)
    ends = np.flatnonzero((size == 1) & (crc == zlib.crc32(b"\0")))
    doc = np.searchsorted(ends, np.arange(len(crc)))
    word = np.ones(len(crc), bool)
    word[ends] = False
    blank = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    after_blank = joined_crc(blank, crc, size)
    found, owner, runs = [crc[word] % buckets], [doc[word]], crc
    for n in range(1, run):
        runs = joined_crc(runs[:-1], after_blank[n:], size[n:] + 1)
        # A run of one document starts and ends in it, and ends with a word.
        own = (doc[:-n] == doc[n:]) & word[n:]
        found.append(runs[own] % buckets)
        owner.append(doc[:-n][own])
    return np.diff(ends, prepend=-1) - 1, np.concatenate(found).astype(np.int64), np.concatenate(owner)


def _parts(batch: pa.RecordBatch, at: int):
    """(slice of ``batch``, its texts), with about ``_BATCH`` characters at most."""
    texts, start, held = batch.column(at).to_pylist(), 0, 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= _BATCH or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start:i + 1]
            start, held = i + 1, 0


def feature_counts(texts: DataFrame, buckets: int = BUCKETS, run: int = RUN) -> np.ndarray:
    """How many features of the whole column ``text`` fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in _parts(batch, 0):
                total += np.bincount(text_features(part, buckets, run)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    # At most one row per bucket.
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of the smoothed ratio of both shares of each
    bucket, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: int | None, seed: str = SEED) -> int:
    """Gumbel noise in thousandths, from a hash of the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, gains: np.ndarray, run: int = RUN, seed: str = SEED) -> DataFrame:
    """``docs`` (doc_id, text, ...) with n_features, weight, score and drawable
    (whether the text has enough words); existing columns of these names are
    replaced."""
    new = {"n_features": "long", "weight": "long", "score": "long", "drawable": "boolean"}
    docs = docs.drop(*new)
    ids, at = docs.columns.index("doc_id"), docs.columns.index("text")

    def score(batches):
        for batch in batches:
            for part, texts in _parts(batch, at):
                words, bucket, owner = text_features(texts, len(gains), run)
                features = np.bincount(owner, minlength=len(texts))
                weight = np.bincount(owner, gains[bucket], len(texts)).astype(np.int64)  # whole numbers, exact
                noise = np.array([gumbel_noise(i, seed) for i in part.column(ids).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, (features, weight, weight + noise, words >= LEAST_WORDS))],
                    [*part.schema.names, *new])

    return docs.mapInArrow(score, widened(docs, ", ".join(f"{name} {kind}" for name, kind in new.items())))


def draw(scored: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``scored`` (doc_id, score, drawable, ...) with rank: 1, 2, ... for the
    highest scores of ``percent`` of the drawable rows (rounded down), equal ones in
    the order of doc_id; null for the others. The table is read several times, so
    it should be a written one.

    Rows are dealt to tasks by ranges of scores and ranked within them, so no task
    sorts them all; ranges below the last drawn row are not sorted at all."""
    scored = scored.drop("rank")
    banded = written(scored.where("drawable").repartitionByRange(F.desc("score"), "doc_id")
                     .withColumn("_band", F.spark_partition_id()))
    # One row per task that wrote the ranges.
    bands = banded.groupBy("_band").agg(F.count("*").alias("_n")).selectExpr(
        "_band", "sum(_n) over (order by _band) - _n as _before", f"{percent} * sum(_n) over () div 100 as _wanted")
    banded = banded.join(F.broadcast(bands), "_band")
    ranked = (banded.where("_before < _wanted")
              .withColumn("rank", F.expr("_before + row_number() over (partition by _band order by score desc, doc_id)"))
              .withColumn("rank", F.expr("if(rank <= _wanted, rank, null)")))
    others = banded.where("_before >= _wanted").select(*scored.columns).union(scored.where("not drawable"))
    return ranked.select(*scored.columns, "rank").union(others.withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like the benchmark, and which are drawn."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    gains = bucket_gains(feature_counts(docs), feature_counts(read_table(spark, tables_dir, "benchmark", ["text"])))
    scored = written(importance_scores(docs, gains).drop("text"))
    return draw(scored).select("doc_id", "n_features", "weight", "score", "rank")
