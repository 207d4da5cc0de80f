"""Remove passages that occur earlier in the corpus, word for word.

A window of ``WINDOW`` words is a repeat if the same words also start earlier: in a
document with a smaller id, or further up in the same document. All words that
a repeated window covers are removed; windows are judged on the texts as given.

Comparing every window would shuffle a hash per word of the corpus. Instead,
shorter anchors are hashed only where the word's place in its document, modulo
``PERIOD``, is in a difference cover: residues whose differences give every number.
Two equal windows, wherever they start, then have an anchor at the same offset,
so a window can only repeat if it holds an anchor that occurs twice. Repeated
anchors are extended to the windows around them, and those are compared in full
by 128 bits of hash.

Edge cases: null and empty texts have no words. Rows with equal id and text are
one document and get equal results; rows that share only the id are ordered by a
hash of their text. A null id counts as the smallest. Other columns don't matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import chunks, words

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_SECOND_FACTOR = 0xA24BAED4963EE407
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(chunk: chunks.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors of a chunk and the words that they start at."""
    at = np.flatnonzero(_IN_COVER[chunk.places() % PERIOD] & chunk.whole_windows(ANCHOR))
    return words.window_hashes(chunk.hashes, ANCHOR)[at], at


def _ask_anchors(n_buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(_anchors(chunks.Chunk(table["text"]))[0])
        bucket = (keys % np.uint64(n_buckets)).astype(np.int32)
        return chunks.by_group(bucket, "bucket", {"keys": keys}, {"chunk": table["chunk"][0].as_py()})

    return ask


def _answer_anchors(table: pa.Table) -> pa.Table:
    """Tell each chunk which of its anchors other chunks have too."""
    keys = chunks.numbers(table["keys"])
    chunk = np.repeat(table["chunk"].to_numpy(), np.asarray(table["keys"].combine_chunks().value_lengths()))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    shared = order[np.append(equal, False) | np.append(False, equal)]
    return chunks.by_group(chunk[shared], "chunk", {"keys": keys[shared]})


def _first_of_key(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by (two key columns, id, version, start); where each key begins, and which rows are not its first place."""
    order = np.lexsort(columns[::-1])
    ordered = [c[order] for c in columns]
    begins = np.append(True, (ordered[0][1:] != ordered[0][:-1]) | (ordered[1][1:] != ordered[1][:-1]))[: len(order)]
    run = np.cumsum(begins) - 1
    heads = np.flatnonzero(begins)
    later = np.zeros(len(order), bool)
    for c in ordered[2:]:
        later |= c != c[heads][run]
    return order, begins, later


def _owners(table: pa.Table, chunk: chunks.Chunk, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id (nulls smallest), version and place in the document of the given words, no wider than needed."""
    ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    row = chunk.document[at]
    versions = (table["version"].to_numpy() >> 32).astype(np.int32)
    return ids[row], versions[row], (at - chunk.first[row]).astype(np.int32)


def _ask_windows(n_buckets: int):
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunks.Chunk(table["text"])
        keys, at = _anchors(chunk)
        distinct, counts = np.unique(keys, return_counts=True)
        repeated = np.concatenate([distinct[counts > 1], chunks.numbers(answers["keys"]).view(np.uint64)])
        found = at[chunks.KeySet(repeated).find(keys)[0]]
        # A window of which the anchor is part starts up to PERIOD - 1 words before it.
        edge = np.zeros(len(chunk.hashes) + 1, np.int64)
        np.add.at(edge, np.maximum(found - PERIOD + 1, 0), 1)
        np.add.at(edge, found + 1, -1)
        starts = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & chunk.whole_windows(WINDOW))
        first, second = (words.window_hashes(chunk.hashes, WINDOW, f)[starts].view(np.int64) for f in (words.FACTOR, _SECOND_FACTOR))
        ids, versions, places = _owners(table, chunk, starts)
        order, begins, later = _first_of_key(first, second, ids, versions, places)
        head = order[begins]
        run = np.cumsum(begins) - 1
        here = np.bincount(run, later, minlength=len(head)).astype(bool).astype(np.int8)
        columns = {"first": first[head], "second": second[head], "id": ids[head], "version": versions[head], "place": places[head], "again": here}
        bucket = (first[head].view(np.uint64) % np.uint64(n_buckets)).astype(np.int32)
        return chunks.by_group(bucket, "bucket", columns, {"chunk": table["chunk"][0].as_py() if len(table) else 0})

    return ask


def _answer_windows(table: pa.Table) -> pa.Table:
    """Tell each chunk which windows repeat, and whether even its first one (``lost``) has an earlier equal elsewhere."""
    names = ("first", "second", "id", "version", "place", "again")
    columns = [chunks.numbers(table[n]) for n in names]
    chunk = np.repeat(table["chunk"].to_numpy(), np.asarray(table["first"].combine_chunks().value_lengths()))
    order, _, later = _first_of_key(*columns[:5])
    keep = later | (columns[5][order] > 0)
    rows = order[keep]
    answer = {"first": columns[0][rows], "second": columns[1][rows], "lost": later[keep].astype(np.int8)}
    return chunks.by_group(chunk[rows], "chunk", answer)


def _remove(table: pa.Table, answers: pa.Table) -> pa.Table:
    chunk = chunks.Chunk(table["text"])
    repeated, second, lost = (chunks.numbers(answers[n]) for n in ("first", "second", "lost"))
    whole = np.flatnonzero(chunk.whole_windows(WINDOW))
    hashes = words.window_hashes(chunk.hashes, WINDOW)
    at = whole[chunks.KeySet(repeated.view(np.uint64)).find(hashes[whole])[0]]
    keys = hashes[at].view(np.int64), words.window_hashes(chunk.hashes, WINDOW, _SECOND_FACTOR)[at].view(np.int64)
    order, begins, later = _first_of_key(*keys, *_owners(table, chunk, at))
    known = dict(zip(zip(repeated.tolist(), second.tolist()), lost.tolist()))
    heads = order[begins]
    answered = np.array([known.get(k, -1) for k in zip(keys[0][heads].tolist(), keys[1][heads].tolist())], np.int64)[np.cumsum(begins) - 1]
    removed = words.covered(at[order[(answered == 1) | (answered == 0) & later]], WINDOW, len(chunk.hashes))
    n_removed = np.bincount(chunk.document[removed], minlength=len(table))
    kept = []
    for row, text in enumerate(table["text"]):
        tokens = text.as_py().encode().split()
        if n_removed[row]:
            gone = removed[chunk.first[row] : chunk.first[row + 1]].tolist()
            tokens = [t for t, g in zip(tokens, gone) if not g]
        kept.append(b" ".join(tokens).decode())
    return pa.table({"doc_id": table["doc_id"], "n_words": chunk.counts, "n_removed": n_removed, "kept": pa.array(kept, pa.string())})


def remove_repeated_passages(documents: DataFrame, chunk_bytes: int = chunks.CHUNK_BYTES) -> DataFrame:
    """Each document's id, number of words, number of words removed, and the words kept, joined by spaces."""
    n = chunks.count_chunks(documents, chunk_bytes)
    dealt = chunks.deal(documents, n).groupBy("chunk")
    anchors = dealt.applyInArrow(_ask_anchors(n), "bucket int, chunk int, keys array<long>")
    shared = anchors.groupBy("bucket").applyInArrow(_answer_anchors, "chunk int, keys array<long>")
    windows = dealt.cogroup(shared.groupBy("chunk")).applyInArrow(
        _ask_windows(n),
        "bucket int, chunk int, first array<long>, second array<long>, id array<long>, version array<int>, place array<int>, again array<tinyint>",
    )
    repeats = windows.groupBy("bucket").applyInArrow(_answer_windows, "chunk int, first array<long>, second array<long>, lost array<tinyint>")
    return dealt.cogroup(repeats.groupBy("chunk")).applyInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed, with a digest of it."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
