"""Clusters, importance draws and chat texts against plain versions, on small
made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickvault.llm import chat_format, importance, sharded_kmeans


def plain_kmeans(vectors, k, rounds, scale, seed="2"):
    """(labels by id, centroids) with Python integers only."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    ints = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [ints[i] for i in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        labels = {i: near(v)[1] for i, v in ints.items()}
        for j in range(len(centroids)):
            own = [ints[i] for i in ints if labels[i] == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return {i: near(v)[::-1] for i, v in ints.items()}, centroids


def test_clusters_equal_plain_kmeans(spark):
    rng = random.Random(3)
    near = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    vectors = {i: [x + rng.gauss(0, 0.1) for x in near[i % 6]] for i in range(90)}
    vectors |= {200: vectors[1], 201: vectors[1], 202: [9000.0] * 5, 203: [-0.001] * 5}
    odd = [(300, None), (301, []), (302, [1.0] * 4), (303, [None] + [1.0] * 4), (304, [float("nan")] * 5), (305, [float("inf")] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster string")
    found, centroids = sharded_kmeans.kmeans(table.repartition(3), 7, 3, 5, columns=2)
    labels, expected = plain_kmeans(vectors, 7, 3, 256)
    assert centroids.tolist() == expected
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == labels


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {r.cluster for r in sharded_kmeans.kmeans(table, 40, 2, 2)[0].collect()} == {0}
    assert sharded_kmeans.kmeans(table.limit(0), 40, 2, 2)[0].collect() == []


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


ODD_TEXTS = ["", None, "one", "Ärger, ÄRGER 3x\0y", "a\0b", "x" * 300 + " " + "long" * 50_000, "the same text " * 9, "\0", "日本 語"]


def test_features_equal_plain_ones(monkeypatch):
    rng = random.Random(8)
    texts = ODD_TEXTS + [" ".join("".join(rng.choices("abÉ9-", k=rng.randint(1, 90))) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    for step in (1 << 20, 50):
        monkeypatch.setattr(importance, "_STEP", step)
        words, bucket, owner = importance.text_features(texts)
        for i, text in enumerate(texts):
            n, features = plain_features(text)
            assert words[i] == n
            assert Counter(bucket[owner == i].tolist()) == features


def test_drawn_documents_equal_a_plain_draw(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["good", "Bad", "ugly", "x1", "été"], k=rng.randint(0, 60))) for _ in range(300)] + ODD_TEXTS
    target = ["good good x1", None, "été"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int").repartition(5)
    corpus = importance.feature_counts(docs)
    gains = importance.bucket_gains(corpus, importance.feature_counts(spark.createDataFrame([(t,) for t in target], "text string")))
    s, t = (sum((plain_features(x)[1] for x in own), Counter()) for own in (texts, target))
    every, wanted = sum(s.values()), sum(t.values())
    expected = []
    for i, text in enumerate(texts):
        n, features = plain_features(text)
        weight = sum(c * math.floor(1000 * math.log((t[b] + 1) * (every + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b, c in features.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected.append([i, sum(features.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n >= 20])
    able = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:20 * len(able) // 100])}
    found = importance.draw(importance.importance_scores(docs, gains), 20)
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r.drawable, r.rank) for r in found.collect()) == [
        (*r, ranks.get(r[0])) for r in expected]


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    gains = importance.bucket_gains(importance.feature_counts(none), importance.feature_counts(none))
    assert importance.draw(importance.importance_scores(none, gains)).collect() == []


# Made-up chat turns: control strings, escaped ones, and texts that end like one.
SAID = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> \\", "<", "</s", "[/INST", " ", "", None, "é\n日本", "[SAYS]", "x" * 3000]


@pytest.mark.parametrize("piece", [1 << 24, 400])
def test_conversations_read_back(spark, piece):
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", "assistant", "system", "tool [SAYS] x", "", None]), rng.choice(SAID))
             for c in range(60) for t in range(rng.choice([1, 2, 5, 40]))]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, piece string")
    found = chat_format.conversation_digests(chat_format.format_conversations(table.repartition(6), piece)).collect()
    assert len(found) == 60
    for row in found:
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learnt))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_long_conversation_takes_several_rows(spark):
    table = spark.range(3000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "cast(id as string) as text")
    rows = chat_format.format_conversations(table, 2000).orderBy("piece").collect()
    assert len(rows) > 3 and not any(r.whole for r in rows)
    assert [t for r in rows for _, t in chat_format.read_turns(r.text)] == [str(i) for i in range(3000)]
    assert chat_format.format_conversations(table.limit(0)).collect() == []
