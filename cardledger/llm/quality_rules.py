"""Quality rules: keep the documents whose wording resembles trusted text.

Two judgements are combined. Base rules reject a document with fewer than ten
words or with over a fifth of its words in repeated five-word windows. The
others are scored by a log-likelihood ratio: words and word pairs are hashed
into buckets, one multinomial is estimated from trusted documents and one from
all documents, and a document's score is the mean log ratio of the two over
its words and pairs, so long and short texts compare. A document is kept when
the score reaches a fixed threshold.

Counts of the raw corpus cover every word of every document. The trusted
multinomial comes from at most ``MOST_TRUSTED`` documents, chosen by a hash of
their id. Ratios of buckets that trusted text has hardly had a chance to show
are drawn towards one.

Edge cases: a null or empty text has no words and fails the base rules; rows
are judged one by one, so repeated rows get equal results and null ids stay;
without trusted documents every ratio is one and the base rules decide alone.
Columns other than the id and the text never matter, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import words

# Buckets for words and again for pairs: the model has this bound at any corpus size.
BUCKETS = 1 << 16
# Trusted documents that the target multinomial is estimated from.
MOST_TRUSTED = 20_000
# Words that a bucket must be expected to hold in trusted text before its ratio counts half.
PRIOR_COUNT = 10.0
# Least mean log ratio of a kept document.
LEAST_SCORE = -0.1

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def _buckets(block: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, bucket of the pair it begins (0 if none), and whether it begins one."""
    hashes = block.hashes()
    pairs = np.zeros(len(hashes), np.int64)
    pairs[: max(len(hashes) - 1, 0)] = words.window_hashes(hashes, 2) % np.uint64(BUCKETS)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), pairs, block.whole_windows(2)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences per bucket over all rows of a task, and over its trusted rows."""
    totals = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for at, block in words.blocks(batch.column("text")):
            single, pairs, paired = _buckets(block)
            good = np.repeat(trusted[at : at + len(block.counts)], block.counts)
            for k, rows in enumerate((np.ones(len(good), bool), good)):
                totals[k, :BUCKETS] += np.bincount(single[rows], minlength=BUCKETS)
                totals[k, BUCKETS:] += np.bincount(pairs[rows & paired], minlength=BUCKETS)
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "seen", "trusted"]
    )


def fit_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw frequency for each word bucket, then each pair bucket.

    ``trusted`` holds the ``doc_id`` of documents known to be good. Only
    per-bucket sums, ``2 * BUCKETS`` rows at most, reach the driver.
    """
    chosen = (
        trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED).withColumn("trusted", F.lit(True))
    )
    flagged = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    sums = (
        flagged.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_buckets, "bucket int, seen long, trusted long")
        .groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    counts = np.zeros((2, 2, BUCKETS))
    for k, name in enumerate(("seen", "trusted")):
        counts[k].reshape(-1)[sums["bucket"].to_numpy()] = sums[name].to_numpy()
    seen, good = counts
    expected = seen * (good.sum(axis=1) / np.maximum(seen.sum(axis=1), 1))[:, None]
    return np.log((good + PRIOR_COUNT) / (expected + PRIOR_COUNT)).reshape(-1)


def _repeats(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values that each belong to a document: which have an equal before them, and which have any equal."""
    order = np.lexsort((hashes, group))
    equal = (group[order][1:] == group[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, any_equal = np.zeros(len(group), bool), np.zeros(len(group), bool)
    later[order[1:][equal]] = True
    any_equal[order[1:][equal]] = True
    any_equal[order[:-1][equal]] = True
    return later, any_equal


def _duplicate_lines(block: words.Words) -> np.ndarray:
    """Per document: lines that hold a word and equal an earlier line."""
    n_documents = len(block.offsets) - 1
    breaks = np.flatnonzero(block.data == ord("\n"))
    starts = np.concatenate([block.offsets[:-1], breaks + 1])
    document = np.concatenate([np.arange(n_documents), np.searchsorted(block.offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, document))
    starts, document = starts[order], document[order]
    last = np.append(document[1:] != document[:-1], True)
    ends = np.where(last, block.offsets[document + 1], np.append(starts[1:], 0) - 1)
    worded = np.searchsorted(block.starts, starts) < np.searchsorted(block.starts, ends)
    later, _ = _repeats(document[worded], block.hash_spans(starts[worded], ends[worded]))
    return np.bincount(document[worded][later], minlength=n_documents)


def judge(texts: pa.Array, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``RESULT`` for each text."""
    parts = []
    for _, block in words.blocks(texts):
        n_words = block.counts
        hashes = block.hashes()
        inside = np.concatenate([[0], np.cumsum(~words.SPACE[block.data] & ((block.data & 0xC0) != 0x80))])
        symbols = np.searchsorted(np.flatnonzero(_SYMBOL[block.data]), block.offsets)
        windows = np.flatnonzero(block.whole_windows(REPEAT_WINDOW))
        _, repeated = _repeats(block.document_of_word()[windows], words.window_hashes(hashes, REPEAT_WINDOW)[windows])
        n_repeated = words.sum_by_document(block, words.covered(windows[repeated], REPEAT_WINDOW, len(hashes)).astype(np.int64))
        single, pairs, paired = _buckets(block)
        total = words.sum_by_document(block, ratios[single] + np.where(paired, ratios[BUCKETS + pairs], 0.0))
        score = total / np.maximum(2 * n_words - 1, 1)
        failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
        parts.append({
            "n_words": n_words, "word_chars": np.diff(inside[block.offsets]), "n_symbols": np.diff(symbols),
            "n_dup_lines": _duplicate_lines(block), "n_repeat_words": n_repeated,
            "base_failed": failed, "kept": ~failed & (score >= LEAST_SCORE), "score": score,
        })
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def describe_quality(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per document: its id, the measures behind the rules, the score and whether it is kept."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = judge(batch.column("text"), ratios)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, {RESULT}")


def keep_good(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The rows whose document passes, with all their columns."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(judge(batch.column("text"), ratios)["kept"]))

    return documents.mapInArrow(task, documents.schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, trusting those labelled as good."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return describe_quality(documents, fit_ratios(documents, trusted))
