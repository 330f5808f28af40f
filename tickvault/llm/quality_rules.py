"""Quality rules: counts over whole texts, judged by fixed limits and by
gradient-boosted trees.

The trees learn from labelled documents. Chosen statistics can only count against
a document: more symbols, repeated lines or repeated words never raise its score.
A trained forest is a few flat numpy arrays, so a batch of documents is scored by
stepping all rows through all trees at once.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import held_out, widened
from tickvault.sources.tables import read_table

SAMPLE = 4000
LEAST_WORDS = 50
MOST_REPEATED = 50
WINDOW = 3
LEAST_SCORE = 0.3

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, and how the score may move with each: -1 is down only.
FEATURES = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "exclamations": -1, "upper_share": -1,
            "distinct_share": 0, "word_length": 0, "words": 0}


def text_counts(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the values of FEATURES."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")  # bytes split at ASCII white space only
    words = raw.split()
    n, chars = len(words), len(text) - sum(map(text.count, _SPACES))
    seen = Counter(line for line in raw.split(b"\n") if line.strip())
    repeated = 0
    if n >= WINDOW:
        windows = list(zip(*(words[i:] for i in range(WINDOW))))
        times = Counter(windows)
        if len(times) < len(windows):
            covered = 0  # words before this place are counted
            for i, window in enumerate(windows):
                if times[window] > 1:
                    repeated += i + WINDOW - max(i, covered)
                    covered = i + WINDOW
    symbols, copies = len(_SYMBOLS.findall(text)), sum(seen.values()) - len(seen)
    counts = [n, chars, symbols, copies, repeated]
    some = max(n, 1)
    upper = sum(1 for w in words if len(w) > 1 and w.isupper())
    return counts, [symbols / some, copies / max(sum(seen.values()), 1), repeated / some, text.count("!") / some,
                    upper / some, len(set(words)) / some, chars / some, float(np.log1p(n))]


@dataclass
class Forest:
    """Trees as arrays of shape (trees, nodes): feature (-1 in a leaf), limit,
    left child (the right one follows it) and value."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))
        at = np.zeros((len(x), len(trees)), np.int64)
        while True:
            feature = self.feature[trees, at]
            inner = feature >= 0
            if not inner.any():
                break
            right = np.take_along_axis(x, np.maximum(feature, 0), 1) > self.limit[trees, at]
            at = np.where(inner, self.left[trees, at] + right, at)
        return 1 / (1 + np.exp(-self.base - self.value[trees, at].sum(1)))


def train_forest(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3,
                 rate: float = 0.2, penalty: float = 1.0, least_leaf: int = 5) -> Forest:
    """Boosted regression trees on the logistic loss. ``directions`` gives for
    each feature +1 or -1 where the score may only rise or fall with it, else 0:
    a split that breaks this is refused, and the values of later leaves stay on
    their side of the split's midpoint."""
    nodes = 2 ** (depth + 1) - 1
    forest = Forest(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes), np.int64),
                    np.zeros((trees, nodes)), 0.0)
    if not len(y):
        return forest
    share = (y.sum() + 1) / (len(y) + 2)
    forest.base = float(np.log(share / (1 - share)))
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, 65)[1:-1])) for column in x.T]
    bins = [np.searchsorted(l, column, side="left") for l, column in zip(limits, x.T)]
    total = np.full(len(y), forest.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        used = 1
        waiting = [(0, np.arange(len(y)), 0, -np.inf, np.inf)]
        while waiting:
            node, rows, level, low, high = waiting.pop()
            g, h = slope[rows].sum(), curve[rows].sum()
            value = float(np.clip(g / (h + penalty), low, high))
            best = (1e-6, None)
            for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least_leaf else ():
                own = bins[f][rows]
                size = len(limits[f]) + 1
                gl, hl, nl = (np.cumsum(np.bincount(own, w, size))[:-1] for w in (slope[rows], curve[rows], None))
                vl = np.clip(gl / (hl + penalty), low, high)
                vr = np.clip((g - gl) / (h - hl + penalty), low, high)
                gain = (gl * vl - vl**2 * (hl + penalty) / 2 + (g - gl) * vr - vr**2 * (h - hl + penalty) / 2
                        - g * value + value**2 * (h + penalty) / 2)
                fair = (nl >= least_leaf) & (len(rows) - nl >= least_leaf) & (directions[f] * (vr - vl) >= 0)
                gain = np.where(fair, gain, 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (vl[k] + vr[k]) / 2))
            if best[1] is None:
                forest.value[t, node] = rate * value
                total[rows] += rate * value
                continue
            f, k, middle = best[1]
            forest.feature[t, node], forest.limit[t, node], forest.left[t, node] = f, limits[f][k], used
            goes_right = bins[f][rows] > k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}[directions[f]]
            for side, part in enumerate((rows[~goes_right], rows[goes_right])):
                waiting.append((used + side, part, level + 1, *bounds[side]))
            used += 2
    return forest


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Forest:
    """Train on at most ``sample`` rows of ``labels`` (doc_id, label 0/1), the
    first by a hash of their ids; null labels and held-out ids are left out."""
    own = (labels.where("label in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
           .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([text_counts(t)[1] for t in batch.column(2).to_pylist()], pa.list_(pa.float64()))],
                ["doc_id", "label", "features"])

    # At most `sample` rows of a few numbers each.
    rows = (docs.select("doc_id", "text").join(F.broadcast(own), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "label", "text").mapInArrow(features, "doc_id long, label double, features array<double>")
            .toArrow().sort_by("doc_id"))
    x = np.array(rows.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    return train_forest(x, rows.column("label").to_numpy(), list(FEATURES.values()))


def apply_rules(docs: DataFrame, forest: Forest, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the COUNTS of each whole text (null: no words), rule_score,
    base_failed (fewer than 50 words, or over half of the words in repeated
    windows) and kept; existing columns of these names are replaced."""
    new = {**dict.fromkeys(COUNTS, "long"), "rule_score": "double", "base_failed": "boolean", "kept": "boolean"}
    docs = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    at = docs.columns.index("text")

    def judge(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts, features = zip(*map(text_counts, part.column(at).to_pylist()))
                counts, score = np.array(counts, np.int64), shared.value.score(np.array(features))
                failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, counts.T), pa.array(score), pa.array(failed), pa.array(~failed & (score >= least))],
                    [*part.schema.names, *new])

    return docs.mapInArrow(judge, widened(docs, ", ".join(f"{name} {kind}" for name, kind in new.items())))


def rules_model(spark: SparkSession, tables_dir: str) -> Forest:
    """Trees trained on ``labels.quality``."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("quality", "label")
    return fit(read_table(spark, tables_dir, "documents"), labels)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return apply_rules(docs, rules_model(spark, tables_dir)).select("doc_id", *COUNTS, "rule_score", "base_failed", "kept")
