"""Near duplicates among embeddings: every pair above a cosine, by cover trees.

Vectors of unit length are dealt into blocks around pivots, so near ones mostly
share a block. Each block gets a cover tree: nested nets whose radii halve from
level to level, with every node's true covering radius. Pairs of blocks, and then
pairs of nodes, are dropped when their centres lie farther apart than the link
distance and both covering radii; they link as a whole when even their farthest
members must. What is left is compared exactly, in double precision.

A task sees two blocks of bounded size and returns at most one row per vector: how
many links it found, and one member of the same component. Pairs are never listed.
"""

from __future__ import annotations

import math
import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import connected_components, written
from tickvault.sources.tables import read_table

COSINE = 0.95
#: Vectors per block, about; and pivots at most. More vectors share a pivot.
BLOCK = 4096
PIVOTS = 1024
#: Nodes with so few members are compared member by member.
LEAF = 16
#: Radius of a tree's widest net; wider levels are the blocks themselves.
TOP = 0.25
_ROUNDING = 1e-7


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree:
    """Nodes as arrays: members ``lo:hi`` of the reordered vectors (the first is
    the centre), covering radius, and children ``first:last``."""

    def __init__(self, vectors: np.ndarray):
        x = unit(vectors)
        self.order = np.empty(len(x), np.int64)
        nodes: list[list[float]] = [[0, len(x), 0.0, 0, 0]]
        waiting = [(0, np.arange(len(x)), TOP)]
        while waiting:
            node, rows, radius = waiting.pop()
            lo = int(nodes[node][0])
            self.order[lo:lo + len(rows)] = rows
            reach = np.sqrt(np.maximum(2 - 2 * (x[rows] @ x[rows[0]]), 0)).max()
            nodes[node][2] = reach if len(rows) > 1 else 0.0
            if len(rows) <= LEAF or reach < _ROUNDING:
                continue
            while radius >= reach:
                radius /= 2
            nodes[node][3] = len(nodes)
            for part in _net(x, rows, radius):
                nodes.append([lo, lo + len(part), 0.0, 0, 0])
                waiting.append((len(nodes) - 1, part, radius / 2))
                lo += len(part)
            nodes[node][4] = len(nodes)
        table = np.array(nodes)
        self.lo, self.hi, self.first, self.last = (table[:, i].astype(np.int64) for i in (0, 1, 3, 4))
        self.radius = table[:, 2]

    def children(self, node: int) -> np.ndarray:
        return np.arange(self.first[node], self.last[node]) if self.last[node] else np.array([node])


def _net(x: np.ndarray, rows: np.ndarray, radius: float) -> list[np.ndarray]:
    """``rows`` divided among centres farther than ``radius`` from each other;
    each part starts with its centre."""
    least = 1 - radius * radius / 2
    centres, members = [], []
    held = np.empty((len(rows), x.shape[1]))
    for start in range(0, len(rows), 256):
        part = rows[start:start + 256]
        if centres:
            near = x[part] @ held[:len(centres)].T
            best = near.argmax(1)
            inside = near[np.arange(len(part)), best] >= least
            for c in np.unique(best[inside]):
                members[c].append(part[inside & (best == c)])
            part = part[~inside]
        while len(part):
            held[len(centres)] = x[part[0]]
            centres.append(part[0])
            inside = x[part] @ x[part[0]] >= least
            inside[0] = True
            members.append([part[inside]])
            part = part[~inside]
    return [np.concatenate(m) for m in members]


class _Groups:
    """Union-find over the vectors of two blocks."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, others) -> None:
        root = self.find(i)
        for j in others:
            self.parent[self.find(int(j))] = root


def traverse(a: CoverTree, b: CoverTree, xa: np.ndarray, xb: np.ndarray, cosine: float, shift: int):
    """Links between the members of two trees (vectors in the trees' order): how
    many each member of ``a`` and of ``b`` has, and their groups, where member i
    of ``b`` is number ``i + shift``."""
    reach = math.sqrt(2 - 2 * cosine)
    rough_a, rough_b = xa.astype(np.float32), xb.astype(np.float32)
    links = np.zeros(len(xa), np.int64), np.zeros(len(xb), np.int64)
    groups = _Groups(max(len(xa), shift + len(xb)))
    waiting = [(0, 0)]
    while waiting:
        p, q = waiting.pop()
        if not a.last[p] and not b.last[q]:
            i, j = slice(a.lo[p], a.hi[p]), slice(b.lo[q], b.hi[q])
            near = xa[i] @ xb[j].T >= cosine
            links[0][i] += near.sum(1)
            links[1][j] += near.sum(0)
            for k in np.flatnonzero(near.any(1)):
                groups.join(a.lo[p] + k, shift + b.lo[q] + np.flatnonzero(near[k]))
            continue
        ours, theirs = a.children(p), b.children(q)
        for start in range(0, len(ours), 512):
            own = ours[start:start + 512]
            # Single precision finds the pairs within the widest radii, with
            # room for its rounding; only they need their own bound.
            widest = reach + a.radius[own].max() + b.radius[theirs].max()
            i, j = np.nonzero(rough_a[a.lo[own]] @ rough_b[b.lo[theirs]].T >= 1 - widest * widest / 2 - 1e-4)
            i, j = own[i], theirs[j]
            dots = np.einsum("ij,ij->i", xa[a.lo[i]], xb[b.lo[j]])
            apart = np.sqrt(np.maximum(2 - 2 * dots, 0))
            radii = a.radius[i] + b.radius[j]
            near = apart <= reach + radii + _ROUNDING
            whole = near & (apart + radii <= reach - _ROUNDING)
            for s, t in zip(i[whole], j[whole]):
                links[0][a.lo[s]:a.hi[s]] += b.hi[t] - b.lo[t]
                links[1][b.lo[t]:b.hi[t]] += a.hi[s] - a.lo[s]
                groups.join(a.lo[s], range(shift + b.lo[t], shift + b.hi[t]))
                groups.join(shift + b.lo[t], range(a.lo[s], a.hi[s]))
            waiting += zip(i[near & ~whole].tolist(), j[near & ~whole].tolist())
    return links, groups


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can link: an id, and only finite components that are not all 0."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null and embedding is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("long"), "embedding"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64) if len(column) else np.empty((0, 1))


def _blocks(vectors: DataFrame, length: int) -> DataFrame:
    """(block, tree, center, radius): the vectors of one length in blocks of bounded
    size, each with its cover tree."""
    vectors = vectors.where(F.size("embedding") == length)
    n = vectors.count()
    pivots = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding")
                     .limit(max(1, min(PIVOTS, n // BLOCK))).toArrow().column(0))
    pivots = unit(pivots) if len(pivots) else pivots

    def nearest(batches):
        for batch in batches:
            if batch.num_rows:
                cell = (unit(_matrix(batch.column(1))) @ pivots.T).argmax(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["vec_id", "embedding", "cell"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    cells = written(vectors.mapInArrow(nearest, f"vec_id long, embedding {kind}, cell int"))
    # One row per pivot: how many blocks its vectors need.
    needed = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts")))

    def grow(key, table):
        x = _matrix(table.column("embedding"))
        tree = CoverTree(x)
        ids = table.column("vec_id").to_numpy()[tree.order]
        x = x[tree.order].astype(np.float32 if kind == "array<float>" else np.float64)
        return pa.table({"block": [f"{length}.{key[0].as_py()}.{key[1].as_py()}"], "tree": [pickle.dumps((ids, x, tree))],
                         "center": [unit(x[:1])[0].tolist()], "radius": [float(tree.radius[0])]})

    return written(cells.join(needed, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
                   .select("cell", "part", "vec_id", "embedding").groupBy("cell", "part")
                   .applyInArrow(grow, "block string, tree binary, center array<double>, radius double"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, ...): vec_id, n_links (others
    with at least that cosine), component_id (the smallest vec_id reachable over
    links) and kept (whether that is itself).

    Null and zero vectors, and those with null or non-finite components, link
    with nothing. Vectors link with those of their own length only; there should be
    few different lengths. Rows that repeat a vec_id share the links of all of them."""
    valid = _valid_vectors(vectors)
    lengths = [r[0] for r in valid.select(F.size("embedding")).distinct().collect()]
    blocks = reduce(DataFrame.union, [_blocks(valid, n) for n in lengths or [0]])
    reach = math.sqrt(2 - 2 * cosine)
    # Number the blocks, and let each meet those from its own number on.
    sketch = written(blocks.selectExpr("row_number() over (order by block) as k", "count(*) over () as n", "block", "center", "radius"))
    other = sketch.selectExpr("k as j", "block as other", "center as center_b", "radius as radius_b")
    dot = F.aggregate(F.zip_with("center", "center_b", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot))
    pairs = (sketch.withColumn("j", F.explode(F.sequence("k", F.col("n").cast("int")))).join(other, "j")
             .where(F.size("center") == F.size("center_b"))
             .where(apart <= F.col("radius") + F.col("radius_b") + reach + _ROUNDING).select("block", "other"))
    sides = pairs.select(F.explode(F.array_distinct(F.array("block", "other"))).alias("side"), "block", "other")

    def compare(key, table):
        trees = {b: pickle.loads(t.as_buffer()) for b, t in zip(table.column("side").to_pylist(), table.column("tree"))}
        (ids, x, a), (ids_b, y, b) = trees[key[0].as_py()], trees[key[1].as_py()]
        same = key[0].as_py() == key[1].as_py()
        x = unit(x)
        shift = 0 if same else len(x)
        (links, links_b), groups = traverse(a, b, x, x if same else unit(y), cosine, shift)
        if same:
            links = np.maximum(links - 1, 0)  # without the link to itself
        else:
            links, ids = np.concatenate([links, links_b]), np.concatenate([ids, ids_b])
        found = np.flatnonzero(links)
        heads = [ids[groups.find(int(i))] for i in found]
        return pa.table({"vec_id": ids[found], "links": links[found], "head": pa.array(heads, pa.int64())})

    found = written(sides.join(blocks.select(F.col("block").alias("side"), "tree"), "side")
                    .groupBy("block", "other").applyInArrow(compare, "vec_id long, links long, head long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near duplicates among all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
