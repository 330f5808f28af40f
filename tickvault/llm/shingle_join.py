"""Exact join of documents whose sets of word n-grams are similar.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 80 %. The search is a T-occurrence search in the DivideSkip
manner: a set of n shingles can only have a partner that shares at least
T = ceil(0.8 n) of them, so its T - 1 longest inverted lists are set aside. The
remaining short lists are merged (Spark's shuffle sort plays the heap's part):
whoever reaches the threshold must appear in one of them. The long lists are
never merged; candidates are probed by binary search in the sorted sets.

List lengths come from a fixed-size table of counts over all documents. Only
the order of work depends on it: any common order gives the same result.

Large groups of copies never produce all their pairs. Each document is first
compared with the first document of its lists. Only documents that this leaves
in different components are then compared with each other, and copies with equal
sets are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import connected_components, written
from tickvault.sources.tables import read_table

WORDS = 5
PERCENT = 80
#: Slots of the table of shingle counts (32-bit each, so 4 MB per task).
SLOTS = 1 << 20
_PARTS = 32
#: Bits of the map that keeps most texts without a partner out of a shuffle (4 MB).
_BITS = 1 << 25
#: Longer lists count as this long.
_MOST = 32767
#: Inverted lists are named by the low 48 bits of a shingle. Shingles that share them
#: only share a list: sets are counted and compared by all 64 bits.
_LIST = (1 << 48) - 1
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct shingles of a text, as 64-bit hashes. Words are runs
    of anything but ASCII white space, with A-Z lower-cased. A text with fewer
    words is one shingle; one without words has none."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.int64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(h))
    n = len(h) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ h[i:i + n]) * _BASE
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def measured(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One pass over the texts that gives two kinds of rows: doc_id, n_shingles
    and digest per document (equal sets have equal digests), and part and counts,
    a piece of one task's table of how many shingles fall into each slot."""
    names = ["doc_id", "n_shingles", "digest", "part", "counts"]

    def measure(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            size, digest = [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_hashes(text, words)
                np.add.at(total, shingles & (SLOTS - 1), 1)
                size.append(len(shingles))
                digest.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            n = len(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        if total.any():
            counts = np.split(np.minimum(total, _MOST).astype(np.int16), _PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(_PARTS, pa.int64()), pa.nulls(_PARTS, pa.int64()), pa.nulls(_PARTS, pa.binary()),
                 pa.array(range(_PARTS), pa.int32()),
                 pa.array([c.tobytes() for c in counts])], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_shingles long, digest binary, part int, counts binary")


def _slot_counts(measures: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of SLOTS slots."""
    def add(key, table):
        total = sum(np.frombuffer(c.as_buffer(), np.int16).astype(np.int64) for c in table.column("counts"))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "counts": [np.minimum(total, _MOST).astype(np.int16).tobytes()]})

    parts = (measures.where("part is not null").select("part", "counts")
             .groupBy("part").applyInArrow(add, "part int, counts binary").collect())
    found = np.zeros((_PARTS, SLOTS // _PARTS), np.int64)
    for p in parts:
        found[p.part] = np.frombuffer(p.counts, np.int16)
    return found.reshape(-1)


def short_lists(docs: DataFrame, slot_counts: np.ndarray, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(shingle, doc_id, n_shingles, place): for each document, its entries in the
    inverted lists that remain after setting the T - 1 longest aside. ``place``
    counts them from the shortest list, from 0."""
    counts = docs.sparkSession.sparkContext.broadcast(slot_counts)

    def entries(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found, sizes, places = [], [], []
                for text in part.column(1).to_pylist():
                    shingles = shingle_hashes(text, words)
                    keep = len(shingles) + 1 - -(-percent * len(shingles) // 100) if len(shingles) else 0
                    lists = shingles & _LIST
                    order = np.argsort(counts.value[shingles & (SLOTS - 1)] << 48 | lists, kind="stable")
                    found.append(lists[order[:keep]])
                    sizes.append(len(shingles))
                    places.append(np.arange(keep))
                n = [len(f) for f in found]
                ids = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(np.repeat(ids, n)), pa.array(np.repeat(sizes, n)),
                     pa.array(np.concatenate(places))], ["shingle", "doc_id", "n_shingles", "place"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        entries, "shingle long, doc_id long, n_shingles long, place long")


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is in ``ids``, and a few others that share
    a bit with one. The map of bits has a fixed size, so it can be broadcast
    however many ids there are; with very many, it only lets more others through."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_BITS)) + 1
    bits = (ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(_at % 8 as int))")) != 0
    return (docs.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_at": at})
            .join(F.broadcast(bits), (F.col("_bucket") == F.col("bucket")) & is_set, "left_semi")
            .drop("_bucket", "_at"))


def linked(pairs: DataFrame, docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the overlap. Texts travel, not
    sets, as they take less room."""
    def probe(batches):
        last, many = None, None
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.as_py(), y.as_py()
                if many is None or y != last:  # pairs of one b follow each other
                    last, many = y, shingle_hashes(y, words)
                few = shingle_hashes(x, words)
                at = np.searchsorted(many, few)
                common = int((many[np.minimum(at, len(many) - 1)] == few).sum()) if len(many) else 0
                keep.append(100 * common >= percent * (len(few) + len(many) - common) and common > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = written(pairs)
    # Only texts of these documents are shuffled. Written, the table's size is
    # known, and a small one spares even that.
    ends = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = _likely(docs, ends).join(ends, "doc_id", "left_semi")

    def side(name):
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text")
            .mapInArrow(probe, "a long, b long"))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, ...): doc_id, n_shingles and
    component_id, the smallest doc_id reachable over links.

    Null and empty texts have no shingles and stay alone. Rows that repeat a
    doc_id count as one document that links by any of its texts. A null doc_id
    has a null component."""
    # Shingles take more room than the texts, so they are made anew where they
    # are needed; only their number and digest are kept for every document.
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    measures = written(measured(docs, words))
    slot_counts = _slot_counts(measures)
    sizes = measures.where("part is null").select("doc_id", "n_shingles", "digest")

    # Copies with equal sets link to the first of them, and go no further.
    digests = sizes.where("n_shingles > 0 and doc_id is not null").select("doc_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("one"))
    digests = written(digests.join(firsts, "digest").select("doc_id", "one"))
    copies = digests.where("doc_id != one").select(F.col("doc_id").alias("a"), F.col("one").alias("b"))
    settled = written(digests.groupBy("doc_id").agg(F.every(F.expr("doc_id != one")).alias("copy"))
                      .where("copy").select("doc_id"))

    # Of a family of near copies, the one with the fewest words of its own meets
    # the shared lists first. It is nearest to all others, so it heads the lists.
    first = F.expr("min(struct(place, doc_id, n_shingles)) over (partition by shingle)")
    many = F.expr("min(doc_id) over (partition by shingle) < max(doc_id) over (partition by shingle)")
    lists = written(short_lists(docs.join(settled, "doc_id", "left_anti"), slot_counts, words, percent)
                    .select("*", first.alias("first"), many.alias("many")).where("many")
                    .select("shingle", "doc_id", "n_shingles", "place", F.col("first.doc_id").alias("first"),
                            F.col("first.n_shingles").alias("n_first")))

    def reaches(most, size_a, size_b):
        """Whether sets that share at most ``most`` shingles can link."""
        return f"{100 + percent} * ({most}) >= {percent} * ({size_a} + {size_b})"

    # Every other document is compared with the head of most of its lists. They
    # share at most the n entries of their short lists and all long lists of one.
    heads = (lists.where("doc_id != first").groupBy("doc_id", "n_shingles", "first", "n_first")
             .agg(F.count("*").alias("n"))
             .where(reaches(f"n + ceil({percent} * greatest(n_shingles, n_first) / 100) - 1", "n_shingles", "n_first"))
             .groupBy("doc_id").agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("b"))
             .select(F.col("doc_id").alias("a"), "b"))
    edges = written(copies.union(linked(heads, docs, words, percent)))
    known = connected_components(edges)

    # What the lists still leave apart is compared pair by pair. All sets are in
    # one order, so after the first shingle that two sets share, they share at most
    # what follows it in the shorter rest. The smaller set of a linked pair has
    # that shingle so early that few of its entries need to be looked up.
    lists = (lists.join(known, lists.doc_id == known.node, "left")
             .select("shingle", "doc_id", "n_shingles", "place", F.coalesce("component", "doc_id").alias("component")))
    apart = lists.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    lists = written(lists.join(apart.select("shingle"), "shingle", "left_semi"))
    early = lists.where(reaches("n_shingles - place", "n_shingles", "n_shingles"))
    x, y = (df.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in df.columns[1:]))
            for df, side in ((early, "a"), (lists, "b")))
    rest = (x.join(y, "shingle")
            .where("component_a != component_b and (n_shingles_a, doc_id_a) < (n_shingles_b, doc_id_b)")
            .where(f"100 * n_shingles_a >= {percent} * n_shingles_b")
            .where(reaches("least(n_shingles_a - place_a, n_shingles_b - place_b)", "n_shingles_a", "n_shingles_b"))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    found = linked(rest, docs, words, percent)
    for end in ("a", "b"):
        found = found.join(known.toDF(end, "_head"), end, "left").withColumn(end, F.coalesce("_head", end)).drop("_head")
    merged = connected_components(found).toDF("component", "merged")
    return (sizes.select("doc_id", "n_shingles").join(known, F.col("doc_id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "doc_id")).join(merged, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("merged", "component").alias("component_id")))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
