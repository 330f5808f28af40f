"""Document quality by the votes of similar labelled documents.

Every text becomes a vector of hashed byte trigrams and surface traits, weighted
by rarity and projected onto the main directions of a labelled sample (latent
semantic analysis). The sample's vectors and labels are broadcast; each document
is compared with all of them by exact cosine, block by block, and its nearest
neighbours vote with their similarity as weight.

The sample is the only bounded part: at most ``SAMPLE`` labelled documents, the
first in the order of a hash of their ids. Every document is scored on its whole
text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import held_out, widened
from tickvault.sources.tables import read_table

SAMPLE = 2000
TRIGRAMS = 2048
#: Bands that each surface trait is divided into.
BANDS = 16
DIRECTIONS = 48
NEIGHBOURS = 15
LEAST_SCORE = 0.3
_STEP = 1 << 20


def text_terms(text: str | None) -> np.ndarray:
    """Term weights of a text: damped trigram counts of unit length, and one
    term for the band that each surface trait lies in."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(TRIGRAMS, np.int64)
    kinds = np.zeros(256, np.int64)
    for start in range(0, len(raw), _STEP):
        part = raw[start:start + _STEP + 2].astype(np.uint32)
        kinds += np.bincount(part[:_STEP], minlength=256)
        if len(part) > 2:
            mixed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35) >> 21
            counts += np.bincount(mixed, minlength=TRIGRAMS)
    grams = np.log1p(counts)
    norm = np.linalg.norm(grams)
    n = max(len(raw), 1)
    letters = max(kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum(), 1)
    words = raw.tobytes().split()
    again = sum(map(eq, words, words[1:])) / max(len(words) - 1, 1)
    traits = (kinds[list(b"#*$%&|<>{}[]\\^~_=+@")].sum() * 4 / n, kinds[65:91].sum() / letters,
              kinds[list(b".,;:!?")].sum() * 4 / n, kinds[48:58].sum() * 2 / n,
              again ** 0.5, min(np.log2(n) / BANDS, 1))
    bands = np.zeros((len(traits), BANDS))
    for row, value in zip(bands, traits):
        at = min(float(value), 1.0) * (BANDS - 1)
        low = int(at)
        row[low] = 1 - (at - low)
        row[min(low + 1, BANDS - 1)] += at - low
    return np.concatenate([grams / norm if norm else grams, bands.ravel() * 0.5]).astype(np.float32)


@dataclass
class LabelledVectors:
    """What scoring needs: a projection, and the sample's vectors and labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        found = (terms * self.weights) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the neighbours."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        cosine = self.project(terms) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) ** 4
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def main_directions(x: np.ndarray, count: int = DIRECTIONS, steps: int = 12) -> np.ndarray:
    """The first ``count`` right singular vectors of ``x``, as columns. Iterating on
    a few more directions than wanted takes a small part of the room that a full
    decomposition does."""
    held = np.random.default_rng(0).standard_normal((x.shape[1], min(count + 16, *x.shape)), np.float32)
    for _ in range(steps):
        held = np.linalg.qr(x.T @ (x @ held))[0]
    return held @ np.linalg.svd(x @ held, full_matrices=False)[2].T[:, :count]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LabelledVectors:
    """Learn from at most ``sample`` rows of ``labels`` (doc_id, label 0/1) whose
    texts are in ``docs``. Null labels are left out; of rows that repeat an id,
    the larger label counts. Held-out ids are never learnt from."""
    own = (labels.where("label in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
           .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def terms(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([text_terms(t).tobytes() for t in batch.column(2).to_pylist()], pa.binary())],
                ["doc_id", "label", "terms"])

    # At most `sample` rows, so the broadcast and the collected terms are bounded.
    rows = (docs.select("doc_id", "text").join(F.broadcast(own), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "label", "text").mapInArrow(terms, "doc_id long, label double, terms binary")
            .toArrow().sort_by("doc_id"))
    size = len(text_terms(""))
    x = np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.float32).reshape(-1, size)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 1
    directions = main_directions(x * weights) if len(x) else np.zeros((size, 1), np.float32)
    model = LabelledVectors(weights, directions, np.empty(0), rows.column("label").to_numpy())
    model.vectors = model.project(x)
    return model


def classify(docs: DataFrame, model: LabelledVectors, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with score (0 to 1, of its text alone) and predicted (1 if score
    >= ``least``); existing columns of these names are replaced. Null texts are
    scored as empty ones."""
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def score(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = shared.value.score(np.stack([text_terms(t) for t in part.column(at).to_pylist()]))
                found = np.clip(found.astype(np.float64), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found), pa.array((found >= least).astype(np.int32))],
                    [*part.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, widened(docs, "score double, predicted int"))


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> LabelledVectors:
    """The model of ``labels.quality`` over the documents."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("quality", "label")
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    return fit(docs, labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return (classify(docs, quality_model(spark, tables_dir))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
