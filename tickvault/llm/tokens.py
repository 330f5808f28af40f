"""Token ids of whole texts, and the exact histogram of encoded lengths."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import widened, written
from tickvault.sources.tables import read_table

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's White_Space characters, as a character class.
_SPACE = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern above never joins text across white space, except for one
#: leading blank, so these pieces can be encoded one by one.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: A token of the vocabulary that is not made of ranked pieces: wherever a text
#: holds it, it is one id, and what lies between is encoded on its own.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: Pieces remembered per Python worker, and the longest one worth it.
_REMEMBERED, _LONGEST = 300_000, 40


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder(dict):
    """Texts to token ids as little-endian unsigned 32-bit bytes. The ids of
    frequent pieces are remembered, which is several times faster than encoding
    every text anew."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table,
                                         special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode(piece), "<u4").tobytes()
        if len(piece) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        parts = (text or "").split(END_OF_TEXT)
        return END_OF_TEXT_ID.to_bytes(4, "little").join(b"".join(map(self.__getitem__, _PIECE.findall(p))) for p in parts)


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(ranks)


def encoder(spark: SparkSession, ranks_file: str | None = None):
    """A function for tasks that gives their worker's Encoder. The vocabulary
    (under 1 MB) is read once on the driver and broadcast, so executors need
    not have the file."""
    with open(ranks_file or default_ranks(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    return lambda: _encoder(ranks.value)


def token_lengths(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, the number of tokens of each whole text (0 for
    null); an existing column of that name is replaced."""
    docs = docs.drop("n_tokens")
    make = encoder(docs.sparkSession, ranks_file)
    at = docs.columns.index("text")

    def count(batches):
        own = make()
        for batch in batches:
            n = [len(own.encode(t)) // 4 for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())],
                                             [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, widened(docs, "n_tokens long"))


#: Lengths per band of the suffix sums: one task sums a band, another the bands.
BAND = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What every context limit would keep, from ``lengths`` (n_tokens).

    One row per occurring length L: documents and tokens of exactly that length,
    documents and tokens in longer ones, tokens left if every document is
    truncated at L, and the share of documents that fit (so the q-quantile is
    the first row with share_fitting >= q). An empty table gives no rows."""
    histogram = (lengths.where("n_tokens is not null").groupBy(F.col("n_tokens").alias("length"))
                 .agg(F.count("*").alias("documents"))
                 .selectExpr("length", "documents", "length * documents as tokens", f"length div {BAND} as band"))
    histogram = written(histogram)
    bands = (histogram.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
             .selectExpr("band", "sum(d) over () as all_documents", "sum(t) over () as all_tokens",
                         "coalesce(sum(d) over (order by band desc rows between unbounded preceding and 1 preceding), 0) as d",
                         "coalesce(sum(t) over (order by band desc rows between unbounded preceding and 1 preceding), 0) as t"))
    after = "over (partition by band order by length desc rows between unbounded preceding and 1 preceding)"
    return (histogram.join(bands, "band")
            .selectExpr("length", "documents", "tokens",
                        f"d + coalesce(sum(documents) {after}, 0) as documents_longer",
                        f"t + coalesce(sum(tokens) {after}, 0) as tokens_longer", "all_documents", "all_tokens")
            .selectExpr("length", "documents", "tokens", "documents_longer", "tokens_longer",
                        "all_tokens - tokens_longer + length * documents_longer as tokens_truncated",
                        "1 - documents_longer / all_documents as share_fitting"))


def truncated_tokens(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, which need not be
    an occurring length."""
    return histogram.agg(F.sum(F.least("length", F.lit(limit)) * F.col("documents"))).first()[0] or 0


def length_quantile(histogram: DataFrame, q: float) -> int | None:
    """The smallest length that at least the share ``q`` of documents fit in."""
    return histogram.where(F.col("share_fitting") >= q).agg(F.min("length")).first()[0]


def token_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and truncation losses for every context limit."""
    docs = read_table(spark, tables_dir, "documents", ["text"])
    return length_histogram(token_lengths(docs).select("n_tokens"))
