"""K-means over vectors whose columns are dealt to shards.

Vectors are cut into groups of rows and blocks of columns. In each round, a task
that holds one block of a group computes the exact partial distances of its rows
to the matching slice of every centroid. The parts are added per group, each
vector takes the nearest centroid, and every shard moves its own slice of the
centroids to the mean of the vectors assigned to them. A task holds one group at a
time, whatever the number of vectors or the size of a cluster.

All arithmetic is on integers, so results depend neither on the order of rows nor
on how they are partitioned.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import written
from tickvault.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
#: Length of the vectors that take part.
DIMENSIONS = 64
#: A component x counts as the integer floor(SCALE * x).
SCALE = 256
SEED = "2"
#: Vectors per group, and columns per shard.
ROWS, COLUMNS = 4096, 32
#: Larger integers are refused: their distances would not fit 64 bits.
_MOST = 1 << 27


def _pack(numbers: np.ndarray) -> bytes:
    """A table of integers in the fewest of 2, 4 or 8 bytes each, after one byte
    that says how many."""
    most = np.abs(numbers).max(initial=0)
    width = 2 if most < 1 << 15 else 4 if most < 1 << 31 else 8
    return bytes([width]) + numbers.astype(f"<i{width}").tobytes()


def _unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(rows, -1).astype(np.int64)


def usable_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, embedding) whose vector has ``dimensions`` components, none
    null, infinite, not a number or too large for exact distances."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < _MOST))
    return (vectors.where(F.size("embedding") == dimensions).where(fits)
            .select(F.col("vec_id").cast("long"), "embedding"))


def first_centroids(vectors: DataFrame, clusters: int, scale: int = SCALE, seed: str = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hash:
    at most ``clusters`` rows."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(drawn.alias("drawn"), "embedding").orderBy("drawn", "embedding").limit(clusters).collect()
    return np.floor(np.array([r.embedding for r in rows], np.float64) * scale).astype(np.int64)


def column_blocks(vectors: DataFrame, scale: int = SCALE, rows: int = ROWS, columns: int = COLUMNS) -> DataFrame:
    """(part, shard, ids, block): groups of at most ``rows`` vectors, one row for
    each block of ``columns`` components."""
    def cut(batches):
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                values = np.floor(values * scale).astype(np.int64).reshape(part.num_rows, -1)
                blocks = [_pack(values[:, s:s + columns]) for s in range(0, values.shape[1], columns)]
                ids = part.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{task}.{made}"] * len(blocks)), pa.array(range(len(blocks)), pa.int32()),
                     pa.array([ids] * len(blocks), pa.list_(pa.int64())), pa.array(blocks, pa.binary())],
                    ["part", "shard", "ids", "block"])
                made += 1

    return vectors.mapInArrow(cut, "part string, shard int, ids array<long>, block binary")


def partial_distances(blocks: DataFrame, centroids: np.ndarray, columns: int = COLUMNS) -> DataFrame:
    """``blocks`` with the squared distances of their rows to each centroid, over
    the block's own columns."""
    def measure(batches):
        for batch in batches:
            found = []
            for shard, ids, block in zip(*(batch.column(i) for i in (1, 2, 3))):
                own = centroids[:, shard.as_py() * columns:(shard.as_py() + 1) * columns]
                x = _unpack(block.as_py(), len(ids))
                # Doubles multiply faster; these products are exact in them.
                exact = max(np.abs(x).max(initial=0), np.abs(own).max(initial=0)) < 1 << 23
                dots = (x.astype(np.float64) @ own.T.astype(np.float64)).astype(np.int64) if exact else x @ own.T
                found.append(_pack((x * x).sum(1)[:, None] - 2 * dots + (own * own).sum(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             [*batch.schema.names, "distances"])

    return blocks.mapInArrow(measure, "part string, shard int, ids array<long>, block binary, distances binary")


def _nearest(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of a group (the first of equally near
    ones) and its squared distance, from the partial distances of all shards."""
    rows = len(table.column("ids")[0])
    total = sum(_unpack(d.as_py(), rows) for d in table.column("distances"))
    best = total.argmin(1)
    return best, total[np.arange(rows), best]


def moved(blocks: DataFrame, centroids: np.ndarray, columns: int = COLUMNS) -> np.ndarray:
    """The centroids after one round: each is the floored mean of the vectors
    nearest to it; one without vectors stays."""
    k = len(centroids)

    def sums(table):
        best, _ = _nearest(table)
        order = np.argsort(best, kind="stable")
        used, starts, n = np.unique(best[order], return_index=True, return_counts=True)
        found = []
        for block in table.column("block"):
            x = _unpack(block.as_py(), len(best))
            own = np.zeros((k, x.shape[1] + 1), np.int64)  # the last column counts vectors
            own[used, :-1], own[used, -1] = np.add.reduceat(x[order], starts), n
            found.append(own.tobytes())
        return pa.table({"shard": table.column("shard"), "sums": pa.array(found, pa.binary())})

    def add(batches):  # one row per task and shard is left to shuffle
        total = {}
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[shard] = total.get(shard, 0) + np.frombuffer(data, np.int64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                                             ["shard", "sums"])

    def move(key, table):
        shard = key[0].as_py()
        own = centroids[:, shard * columns:(shard + 1) * columns]
        total = sum(np.frombuffer(s.as_py(), np.int64) for s in table.column("sums")).reshape(k, -1)
        n = total[:, -1:]
        own = np.where(n > 0, total[:, :-1] // np.maximum(n, 1), own)
        return pa.table({"shard": table.column("shard")[:1], "slice": pa.array([own.tobytes()], pa.binary())})

    slices = (partial_distances(blocks, centroids, columns).groupBy("part").applyInArrow(sums, "shard int, sums binary")
              .mapInArrow(add, "shard int, sums binary").groupBy("shard").applyInArrow(move, "shard int, slice binary"))
    found = sorted(slices.collect())  # as large as the centroids
    return np.hstack([np.frombuffer(s.slice, np.int64).reshape(k, -1) for s in found])


def nearest_centroids(blocks: DataFrame, centroids: np.ndarray, columns: int = COLUMNS) -> DataFrame:
    """(vec_id, cluster, distance) for every vector; the distance is squared."""
    def label(table):
        best, distance = _nearest(table)
        return pa.table({"vec_id": pa.array(table.column("ids")[0].as_py(), pa.int64()),
                         "cluster": best.astype(np.int32), "distance": distance})

    return (partial_distances(blocks, centroids, columns).groupBy("part")
            .applyInArrow(label, "vec_id long, cluster int, distance long"))


def kmeans(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
           scale: int = SCALE, columns: int = COLUMNS, seed: str = SEED) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, embedding, ...): vec_id, cluster and the
    squared distance to its centroid, and the centroids after ``rounds`` rounds.

    Vectors that ``usable_vectors`` refuses are left out, other columns are
    ignored. Rows that repeat a vec_id count singly. With fewer vectors than
    ``clusters``, each starts a cluster; without any, there are no rows."""
    usable = usable_vectors(vectors, dimensions, scale)
    centroids = first_centroids(usable, clusters, scale, seed)
    if not len(centroids):
        return usable.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    blocks = written(column_blocks(usable, scale, columns=columns))
    for _ in range(rounds):
        centroids = moved(blocks, centroids, columns)
    return nearest_centroids(blocks, centroids, columns), centroids


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the clusters' inertia and a digest of
    their centroids."""
    found, centroids = kmeans(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    found = written(found)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row per cluster.
    known = (spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
             .join(found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")), "cluster")
             .selectExpr("*", "sum(cluster_inertia) over () as inertia"))
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
