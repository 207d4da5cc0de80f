"""Periodic runs: stretches in which a text repeats the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds its period at least four times, has at least six words, and can't be
extended by a neighbouring word. Runs of one text may overlap.

The words of a block of texts are compressed by pairs: in each step every pair of
neighbouring symbols that occurs more often than the pairs it overlaps with gets
a symbol of its own, until no pair repeats; what is left is joined two by two. Each
run lies across the boundary of the smallest symbol that contains it. So each
symbol's boundary is searched once, however often the symbol occurs, and what is
found there is carried to all its places. Parts of the same run, found in symbols
that end within it, are merged at the end. The steps are array operations on
all texts of a block; equal 64-bit hashes count as equal words.

Edge cases: a null or empty text has no words and no runs. Rows are handled one by
one, so repeated rows get equal results, and null ids stay. A long text is one block,
so memory grows with the longest text, not with the table. Columns other than the id
and the text never matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import words

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Possible periods that are compared at once.
BLOCK_PERIODS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, kept string"


class _Spans:
    """Comparison of word spans by prefix sums of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.words = hashes
        self.powers = np.full(len(hashes) + 1, _BASE)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.powers[:-1], out=self.sums[1:])

    def repeat(self, start: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``start`` stand again ``period`` words later."""
        here = self.sums[start + length] - self.sums[start]
        return here * self.powers[period] == self.sums[start + period + length] - self.sums[start + period]

    def reach(self, start: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``start`` on (or before it) equal those ``period`` words later, up to ``most``."""
        length = np.zeros_like(start)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            rows = np.flatnonzero(longer <= most)
            at = start[rows] - longer[rows] if back else start[rows]
            rows = rows[self.repeat(at, period[rows], longer[rows])]
            length[rows] = longer[rows]
        return length


def _frequent_pairs(pairs: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Positions of the pairs that repeat and are more frequent than the pairs they overlap with."""
    buckets = (pairs >> np.uint64(64 - max(len(pairs), 2).bit_length() - 1)).astype(np.int64)
    counts = np.bincount(buckets[linked])
    count = np.where(linked, counts[np.minimum(buckets, len(counts) - 1)] if len(counts) else 0, 0)
    # Ties go by hash, so equal pairs win or lose everywhere alike.
    rank = np.where(count > 1, (count.astype(np.uint64) << np.uint64(32)) | (pairs >> np.uint64(32)), np.uint64(0))
    around = np.concatenate([[np.uint64(0)], rank, [np.uint64(0)]])
    top = np.flatnonzero((rank > 0) & (rank >= around[:-2]) & (rank >= around[2:]))
    # Of pairs that overlap with their like, every second one.
    place = np.arange(len(top))
    begins = np.append(True, np.diff(top) > 1)[: len(top)]
    return top[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]


def _every_second(starts: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Positions 0, 2, 4 and so on of each text that has a symbol after them."""
    place = np.arange(len(starts))
    begins = np.append(True, ~linked)
    return np.flatnonzero(((place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0)[:-1] & linked)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """For each key the place of one equal key, nearly always the same one for all of them."""
    buckets = (keys >> np.uint64(64 - max(len(keys), 2).bit_length() - 1)).astype(np.int64)
    place = np.arange(len(keys))
    owner = np.zeros(int(buckets.max(initial=0)) + 1, np.int64)
    owner[buckets] = place
    owner = owner[buckets]
    return np.where(keys[owner] == keys, owner, place)


def _across(spans: _Spans, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs within words ``start`` to ``end`` that hold the words on both sides of ``middle``, one stretch per row.

    Returns columns of (row, first word, end, period). One side of such a run has two
    periods or more, which leaves half of that side's length as possible periods.
    """
    found = []
    for side, room in ((0, (end - middle) // 2), (1, (middle - start) // 2)):
        total = np.cumsum(room)
        for at in range(0, int(total[-1]) if len(total) else 0, BLOCK_PERIODS):
            number = np.arange(at, min(at + BLOCK_PERIODS, int(total[-1])))
            row = np.searchsorted(total, number, side="right")
            period = number - (total[row] - room[row]) + 1
            first = middle[row] - 1 - (period if side else 0)
            fits = (spans.words[first] == spans.words[first + period]) & (spans.words[first + 1] == spans.words[first + 1 + period])
            row, period, first = row[fits], period[fits], first[fits]
            fits = spans.repeat(middle[row] - (2 * period if side else 0), period, period)
            row, period, first = row[fits], period[fits], first[fits]
            low = first - spans.reach(first, period, first - start[row], back=True)
            high = first + spans.reach(first, period, end[row] - period - first, back=False) + period
            fits = high - low >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([row[fits], low[fits], high[fits], period[fits]]))
    return _smallest_periods(np.concatenate(found, axis=1)) if found else np.zeros((4, 0), np.int64)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of stretches with the same row and words, the one with the smallest period, in order."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))[: runs.shape[1]]]


def _merged(runs: np.ndarray) -> np.ndarray:
    """Join parts of the same run: stretches of equal period that share a whole period."""
    low, high, period = runs[:, np.lexsort((runs[0], runs[2]))]
    if len(low):
        # Ends so far, of this period only.
        shift = period * (int(high.max()) + 1)
        reached = np.maximum.accumulate(high + shift) - shift
        begins = np.append(True, (period[1:] != period[:-1]) | (low[1:] + period[1:] > reached[:-1]))
        heads = np.flatnonzero(begins)
        low, high, period = low[heads], np.maximum.reduceat(high, heads), period[heads]
    return _smallest_periods(np.stack([np.zeros_like(low), low, high, period]))[1:]


def find_runs(block: words.Words) -> np.ndarray:
    """All runs of the texts of a block: columns of (first word, end, period), by first word, words counted over the block."""
    spans = _Spans(block.hashes())
    symbols = spans.words.copy()
    opens = np.zeros(len(symbols) + 1, bool)
    opens[block.first] = True
    starts, ends = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    found, repeating = [np.zeros((3, 0), np.int64)], True
    while (linked := ~opens[starts[1:]]).any():
        pairs = words.mix(symbols[:-1] * np.uint64(words.FACTOR) + symbols[1:])
        left = _frequent_pairs(pairs, linked) if repeating else np.zeros(0, np.int64)
        if not len(left):
            repeating, left = False, _every_second(starts, linked)
        begin, end = starts[left], ends[left + 1]
        same = _distinct(pairs[left])
        once = np.flatnonzero((same == np.arange(len(left))) & (end - begin >= LEAST_WORDS))
        row, low, high, period = _across(spans, begin[once], starts[left[once] + 1], end[once])
        if len(row):
            # Carry the runs of each symbol to all places where it was put.
            symbol = once[row]
            at, to = np.searchsorted(symbol, same), np.searchsorted(symbol, same, side="right")
            place = np.repeat(np.arange(len(left)), to - at)
            run = np.arange(len(place)) - np.repeat(np.cumsum(to - at) - (to - at), to - at) + at[place]
            moved = begin[place] - begin[symbol[run]]
            found.append(np.stack([low[run] + moved, high[run] + moved, period[run]]))
        symbols[left], ends[left] = pairs[left], end
        stay = np.ones(len(symbols), bool)
        stay[left + 1] = False
        symbols, starts, ends = symbols[stay], starts[stay], ends[stay]
    return _merged(np.concatenate(found, axis=1))


def _kept_text(block: words.Words, dropped: np.ndarray) -> pa.Array:
    """The words of each text that aren't dropped, joined by spaces."""
    kept = np.flatnonzero(~dropped)
    after = np.searchsorted(kept, block.first)
    last = np.zeros(len(kept), bool)
    last[after[1:][after[1:] > after[:-1]] - 1] = True
    data = np.append(np.where(words.SPACE[block.data], np.uint8(0x20), block.data), np.uint8(0x20))
    # Each kept word with the byte after it, a space, but for the last of its text.
    edge = np.zeros(len(data) + 1, np.int8)
    edge[block.starts[kept]] += 1
    edge[block.ends[kept] + ~last] -= 1
    taken = np.cumsum(edge[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(taken))[block.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())


def describe_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[pa.Array]]]:
    """The columns of ``RESULT`` for blocks of texts: (number of the first text, columns)."""
    for at, block in words.blocks(texts):
        low, high, period = find_runs(block)
        edge = np.zeros(len(block.starts) + 1, np.int64)
        np.add.at(edge, low + period, 1)
        np.add.at(edge, high, -1)
        row = np.searchsorted(block.first, low, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (low - block.first[row], high - low, period)], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(low, block.first), pa.int32())
        yield at, [pa.array(block.counts), pa.ListArray.from_arrays(offsets, runs), _kept_text(block, np.cumsum(edge[:-1]) > 0)]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per document its id, number of words, all runs by start and period, and the text with each run cut to its first period.

    Where runs overlap, a word goes if any run repeats it.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, columns in describe_texts(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(columns[0]))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "runs", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, {RESULT}")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run that holds its period most often, and digests of all runs and of the kept text.

    Equal numbers of periods go to the smaller start, then the smaller period. ``exponent_milli``
    is a thousand times the number of periods, rounded down. Without runs these columns are null.
    """

    def better(best, run):
        # Exact comparison of length / period; the runs come by start and period, so the first of equals stays.
        wins = best["length"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(wins, run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", F.aggregate("runs", none, better)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )
