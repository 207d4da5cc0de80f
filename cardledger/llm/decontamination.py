"""Benchmark decontamination: find documents that hold passages of benchmark items.

Spaced seeds make the search tolerant of replaced words. A seed looks at some
of the words in a short span and ignores the others, so a passage whose
changed words fall on ignored places still gives the same hash. All spans of
the benchmark are hashed under every seed, then all spans of every document.
Equal hashes name a place in an item and a place in a document; around that
place both texts are laid side by side and compared word by word.

An overlap counts when a stretch of at least ``LEAST_WORDS`` aligned words, or
a whole shorter item, agrees in at least ``LEAST_SHARE`` of its words. Words are
compared without regard to letter case.

Hits that lie on the same alignment are compared once. Where a phrase is repeated so often
that its hits outnumber the document's words, they are not listed: every alignment
with the items that hold the phrase is compared instead.

The benchmark is worked through in parts of about ``PART_WORDS`` words (or one longer item), so
what is sent to a task at once has a fixed bound. All parts work on the documents in one go.

Edge cases: null and empty texts overlap with nothing, on either side; items of
fewer than ``SPAN`` words are compared as a whole, word for word, and items with
under ``LEAST_ITEM`` words are too common to prove anything and are left out.
Repeated documents each get a row; repeated items are named once, and a null item id comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import words

SPAN = 11
# Places of a span that a seed compares. Together they hit every overlap of SPAN words or more that LEAST_SHARE accepts.
SEEDS = ((0, 1, 2, 4, 7, 10), (0, 3, 4, 6, 9, 10), (0, 2, 5, 6, 8, 10), (0, 1, 5, 6, 7, 8), (0, 1, 2, 5, 6, 7), (0, 1, 2, 3, 9, 10))
LEAST_WORDS = 13
LEAST_ITEM = 5
LEAST_SHARE = 0.8
# Hits for each word of a document above which they are not listed one by one.
MOST_HITS = 4
PART_WORDS = 2_000_000

_FILTER_BITS = 22


def _seed_hashes(hashes: np.ndarray, places: tuple[int, ...], salt: int) -> np.ndarray:
    """Hash of the words at the given places of the span that begins at each word."""
    n = max(len(hashes) - places[-1], 0)
    out = np.full(n, salt, np.uint64)
    for p in places:
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[p : n + p]
    return words.mix(out)


class SeedIndex:
    """Hashes of all spans of some benchmark items under every seed, with the place each came from."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        pieces, self.items = [], []
        self.ids = ids.to_pylist()
        for _, block in words.blocks(pc.utf8_lower(texts)):
            pieces.append(block.hashes())
            self.items += block.counts.tolist()
        self.first = np.concatenate([[0], np.cumsum(self.items, dtype=np.int64)]).astype(np.int64)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *pieces])
        item = np.repeat(np.arange(len(self.items)), self.items)
        length = np.asarray(self.items, np.int64)[item]
        keys, places = [], []
        for k, seed in enumerate(self.seeds()):
            n = max(len(item) - seed[-1], 0)
            whole = item[:n] == item[seed[-1] : n + seed[-1]]
            whole &= length[:n] >= SPAN if k < len(SEEDS) else length[:n] == len(seed)
            keys.append(_seed_hashes(self.hashes, seed, k)[whole])
            places.append(np.flatnonzero(whole))
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        self.keys, self.places = keys[order], np.concatenate(places)[order]
        self.item = item
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def seeds(self) -> list[tuple[int, ...]]:
        """The spaced seeds, then one that compares every word for each length of short item that occurs."""
        short = sorted({n for n in self.items if LEAST_ITEM <= n < SPAN})
        return [*SEEDS, *(tuple(range(n)) for n in short)]

    def alignments(self, block: words.Words, hashes: np.ndarray) -> np.ndarray:
        """Columns of (document, item, words by which the item is shifted) at which spans agree under some seed, each once."""
        found = [np.zeros((3, 0), np.int64)]
        for k, seed in enumerate(self.seeds()):
            keys = _seed_hashes(hashes, seed, k)
            at = np.flatnonzero(self.seen[keys >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.keys, keys[at], side=side) for side in ("left", "right"))
            document = np.searchsorted(block.first, at, side="right") - 1
            often = np.bincount(document, high - low, len(block.counts)) > MOST_HITS * np.maximum(block.counts, SPAN)
            some = ~often[document]
            n = np.where(some, high - low, 0)
            places = self.places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            found.append(np.unique(np.stack([np.repeat(document, n), self.item[places], np.repeat(at, n) - places]), axis=1))
            for d in np.flatnonzero(often):
                # Each distinct span of the document once.
                ranges = {(a, b) for a, b in zip(low[document == d].tolist(), high[document == d].tolist()) if b > a}
                for item in np.unique(np.concatenate([self.item[self.places[a:b]] for a, b in ranges])):
                    shifts = np.arange(block.first[d] - self.first[item + 1] + 1, block.first[d + 1] - self.first[item])
                    found.append(np.stack([np.full_like(shifts, d), np.full_like(shifts, item), shifts]))
        return np.unique(np.concatenate(found, axis=1), axis=1)


def best_stretch(equal: np.ndarray, least: int) -> tuple[int, int] | None:
    """The longest stretch, at least ``least`` long, that begins and ends on equal words with enough equal between."""
    starts = np.flatnonzero(equal)
    if len(starts) < LEAST_SHARE * least:
        return None
    # A stretch has enough equal words if this balance is no lower after it than before it.
    balance = np.concatenate([[0], np.cumsum(np.where(equal, round(100 * (1 - LEAST_SHARE)), -round(100 * LEAST_SHARE)))])
    lowest = np.minimum.accumulate(balance[starts])
    first = starts[np.searchsorted(-lowest, -balance[starts + 1])]
    sizes = starts + 1 - first
    best = int(np.argmax(sizes))
    return (int(first[best]), int(starts[best]) + 1) if sizes[best] >= least else None


def overlaps(block: words.Words, index: SeedIndex) -> dict[int, dict]:
    """For each contaminated document of a block: the items found and the [start, end) word stretches they cover."""
    hashes = block.hashes()
    found: dict[int, dict] = {}
    for d, item, shift in index.alignments(block, hashes).T.tolist():
        start = max(int(block.first[d]), int(index.first[item]) + shift)
        end = min(int(block.first[d + 1]), int(index.first[item + 1]) + shift)
        least = min(LEAST_WORDS, index.items[item])
        stretch = best_stretch(hashes[start:end] == index.hashes[start - shift : end - shift], least) if end - start >= least else None
        if stretch:
            at_document = found.setdefault(d, {"items": set(), "spans": set()})
            at_document["items"].add(index.ids[item])
            at_document["spans"].add((start + stretch[0] - int(block.first[d]), start + stretch[1] - int(block.first[d])))
    return found


def _parts(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes over consecutive parts of the benchmark, each of a bounded number of words."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text.split())
        if size >= PART_WORDS:
            yield SeedIndex(pa.array(ids), pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield SeedIndex(pa.array(ids), pa.array(texts, pa.string()))


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document.

    Columns: doc_id, item_ids (the items found), spans (start and end word of
    each overlap, end exclusive).
    """
    spark = documents.sparkSession
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    columns = "item_ids array<long>, spans array<struct<start:long,end:long>>"
    searched = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text", "CAST(array() AS array<long>) AS item_ids", "CAST(array() AS array<struct<start:long,end:long>>) AS spans")
    for index in _parts(benchmark):
        sent = spark.sparkContext.broadcast(index)

        def task(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                items, spans = batch.column("item_ids").to_pylist(), batch.column("spans").to_pylist()
                for first, block in words.blocks(pc.utf8_lower(batch.column("text"))):
                    for d, found in overlaps(block, sent.value).items():
                        items[first + d] = sorted({*items[first + d], *found["items"]}, key=lambda i: (i is None, i))
                        known = {(s["start"], s["end"]) for s in spans[first + d]}
                        spans[first + d] = [{"start": a, "end": b} for a, b in sorted(known | found["spans"])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(items, pa.list_(pa.int64())), pa.array(spans, span)],
                    ["doc_id", "text", "item_ids", "spans"],
                )

        searched = searched.mapInArrow(task, f"doc_id long, text string, {columns}")
    return searched.where("size(spans) > 0").drop("text")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text overlaps with no benchmark item, with all their columns."""
    spark = documents.sparkSession
    for index in _parts(benchmark):
        sent = spark.sparkContext.broadcast(index)

        def task(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, block in words.blocks(pc.utf8_lower(batch.column("text"))):
                    clean[[first + d for d in overlaps(block, sent.value)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(task, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and where they stand."""
    return find_overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
