"""Comparing all words of a corpus with each other, chunk by chunk.

Documents are dealt into chunks of a few megabytes. Each chunk sends what it
wants to know about (hashed keys, each once) to the bucket that the key falls
in; a bucket sees the key's entries from all chunks and answers the chunks. A
key that fills a third of all rows reaches its bucket once per chunk only, so no
task receives a large group, and nothing but hashes crosses the network.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import words

CHUNK_BYTES = 16 << 20


def count_chunks(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Enough chunks for their size to stay bounded and for every shuffle partition to get some."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // chunk_bytes))


def deal(documents: DataFrame, n_chunks: int) -> DataFrame:
    """Id and text of every document with its chunk; ``version`` tells rows of one id with different texts apart."""
    version = F.xxhash64("text")
    chunk = F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.lit(n_chunks)).cast("int")
    return documents.select(chunk.alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"), F.coalesce("text", F.lit("")).alias("text"))


class KeySet:
    """A sorted set of 64-bit keys with a small table that rules most others out."""

    BITS = 22

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[self.keys >> np.uint64(64 - self.BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the values that are in the set, and their positions among its keys."""
        maybe = np.flatnonzero(self.seen[values >> np.uint64(64 - self.BITS)])
        if not len(self.keys):
            return maybe[:0], maybe[:0]
        at = np.minimum(np.searchsorted(self.keys, values[maybe]), len(self.keys) - 1)
        found = self.keys[at] == values[maybe]
        return maybe[found], at[found]


class Chunk:
    """Word hashes of all documents of a chunk, one after another."""

    def __init__(self, texts: pa.ChunkedArray, lower: bool = False):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, block in words.blocks(texts, lower):
            hashes.append(block.hashes())
            counts.append(block.counts)
        self.hashes, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.document = np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Place of each word in its document."""
        return np.arange(len(self.hashes)) - self.first[self.document]

    def whole_windows(self, size: int) -> np.ndarray:
        return np.arange(len(self.hashes)) + size <= self.first[self.document + 1]


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists of whole numbers."""
    flat = pc.list_flatten(column)
    return flat.to_numpy() if len(flat) else np.zeros(0, np.int64)


def by_group(group: np.ndarray, name: str, columns: dict[str, np.ndarray], fixed: dict[str, int] | None = None) -> pa.Table:
    """One row per group number, each column holding the list of its values."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64), len(group))
    out = {name: pa.array(group[edges[:-1]], pa.int32())}
    out |= {k: pa.array(np.full(len(edges) - 1, v), pa.int32()) for k, v in (fixed or {}).items()}
    offsets = pa.array(edges, pa.int32())
    for k, values in columns.items():
        out[k] = pa.ListArray.from_arrays(offsets, pa.array(values[order].view(np.int64) if values.dtype == np.uint64 else values[order]))
    return pa.table(out)
