"""Best-fit packing of tokenised documents into training sequences.

Documents end with a separator token. Only documents longer than a sequence are
cut: the first piece takes the remainder, the others fill a sequence each.

The rest is packed bulk-synchronously. Pieces of equal length are alike, so they
are range-sorted into runs by length and open gaps into runs by size. Each round
takes the longest waiting run, finds the smallest gaps that hold it (its
successors), gives gap i to the run's i-th piece, and updates the gaps. There are
at most ``length`` runs to plan, however many documents there are; ranking the
pieces within their run and looking up their places is done by Spark.
"""

from __future__ import annotations

import bisect
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import written
from tickvault.llm.tokens import encoder
from tickvault.sources.tables import read_table

LENGTH = 1024
SEPARATOR = 2
#: Slices that one length's pieces are ranked in, so that no length is one task.
SLICES = 64


def token_pieces(docs: DataFrame, length: int = LENGTH, separator: int = SEPARATOR,
                 ranks_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as pieces of at most ``length``
    tokens: doc_id, piece, start, length, ids_crc32 and, on request, the ids.
    A null or empty text is one piece with the separator alone."""
    make = encoder(docs.sparkSession, ranks_file)
    end = separator.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches):
        own = make()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = own.encode(text) + end
                n = len(ids) // 4
                starts = [0, *range(n % length or length, n, length)]
                for piece, (lo, hi) in enumerate(zip(starts, [*starts[1:], n])):
                    part = ids[4 * lo:4 * hi]
                    rows.append((doc_id, piece, lo, hi - lo, zlib.crc32(part)) + (part,) * with_ids)
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def plan_runs(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first
    sequence, offset) for runs of pieces in consecutive sequences.

    Longest first, each run goes to the smallest gaps that hold it; what finds
    none opens new sequences."""
    plan, sequences = [], 0
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by gap: (first sequence, how many)

    def add(gap: int, run: tuple[int, int]) -> None:
        if gap:
            if gap not in open_runs:
                bisect.insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append(run)

    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect.bisect_left(gaps, size)
            if at == len(gaps):
                each = length // size
                opened = -(-left // each)
                add(length, (sequences, opened))
                sequences += opened
                continue
            gap = gaps[at]
            first, n = open_runs[gap].pop()
            if not open_runs[gap]:
                del open_runs[gap], gaps[at]
            taken = min(n, left)
            if taken < n:
                add(gap, (first + taken, n - taken))
            plan.append((size, rank, taken, first, length - gap))
            add(gap - size, (first, taken))
            rank, left = rank + taken, left - taken
    return plan


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with sequence_id and offset: no sequence is longer than
    ``length``, and its pieces lie without gaps from 0. The table is read
    several times, so it should be a written one. No pieces give no rows."""
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in own]
    sliced = pieces.select(*own, F.pmod(F.xxhash64(*order), F.lit(SLICES)).alias("_slice"))
    groups = written(sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n")).selectExpr(
        "length", "_slice", "_n", "sum(_n) over (partition by length order by _slice) - _n as _before"))
    # At most one row for each length up to a sequence's.
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_runs(counts, length) or [(0, 0, 0, 0, 0)],
                                 "length long, _rank long, _taken long, _first long, offset long")
    ranked = (sliced.join(groups.select("length", "_slice", "_before"), ["length", "_slice"])
              .selectExpr(*own, "_before + row_number() over (partition by length, _slice order by "
                          + ", ".join(order) + ") - 1 as _place"))
    by_length = runs.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("_rank", "_first", "offset"))).alias("_runs"))
    # The last run that starts at or before a piece's place holds it.
    return (ranked.join(F.broadcast(by_length), "length")
            .withColumn("_run", F.expr("element_at(filter(_runs, r -> r._rank <= _place), -1)"))
            .selectExpr(*own, "_run._first + _place - _run._rank as sequence_id", "_run.offset as offset"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pack(written(token_pieces(docs)))
