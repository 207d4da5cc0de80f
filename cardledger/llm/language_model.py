"""Score documents with a language model learned from the corpus itself.

Most documents are learned from; one in ten, by a checksum of the id, is held
out. Three steps run over the whole corpus:

1. Words of the documents learned from are counted, all of them. The most
   frequent get a number of their own in the recurrent model (``gru``).
2. Every document asks for the counts of its words, chunk by chunk. This gives
   its likelihood under word frequencies alone (``base_score``), and for words
   without a number their probability among the rare ones.
3. The recurrent model is trained in ``ROUNDS`` rounds; each takes its share of the
   documents, so each is learned from once. In a round every task starts from the
   same weights and learns from its part, and the weights are averaged by the
   number of tokens. The model then scores every document from beginning to end.

A text counts as its words (A-Z lower-cased) and one end token. Words are told
apart by 64 bits of hash.

Edge cases: null and empty texts are one end token. Rows are scored one by one,
so repeated rows get equal results. A null id is learned from. Without any
document to learn from, all words are equally new. Other columns don't matter.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import session
from cardledger.llm import chunks, gru, words

# Learning rate of each round over a share of the documents.
ROUNDS = (0.01, 0.007, 0.004, 0.002)
# Added to every word's count, and to that of one word never seen.
PRIOR = 0.1
END = np.uint64(0x5BD1E9955BD1E995)

# Weights are summed in blocks of this many, in two steps that each see a small part of all tasks.
_BLOCK = 1 << 14
_FAN = 64


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def _tokens(ids: pa.ChunkedArray | pa.Array, texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, where each document's begin, and which documents are held out."""
    chunk = chunks.Chunk(texts, lower=True)
    tokens = np.insert(chunk.hashes, chunk.first[1:], END)
    held = np.fromiter(map(is_held_out, ids.to_pylist()), bool, len(ids))
    return tokens, chunk.first + np.arange(len(chunk.first)), held


def _count_words(n_buckets: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tokens, offsets, held = _tokens(batch.column("doc_id"), batch.column("text"))
                keys, counts = np.unique(tokens[np.repeat(~held, np.diff(offsets))], return_counts=True)
                bucket = (keys % np.uint64(n_buckets)).astype(np.int32)
                yield from chunks.by_group(bucket, "bucket", {"keys": keys, "counts": counts}).to_batches()

    return task


def _sum_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a bucket (sorted as unsigned numbers) and their total counts."""
    keys, counts = chunks.numbers(table["keys"]).view(np.uint64), chunks.numbers(table["counts"])
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, minlength=len(distinct)).astype(np.int64)


def _summarise(table: pa.Table) -> pa.Table:
    """A bucket's number of words and tokens, and its most frequent words."""
    keys, counts = _sum_counts(table)
    return _most_frequent(table["bucket"][0].as_py(), len(keys), int(counts.sum()), keys, counts)


def _merge(table: pa.Table) -> pa.Table:
    """The same for several buckets together."""
    totals = (int(table[n].to_numpy().sum()) for n in ("distinct", "tokens"))
    return _most_frequent(0, *totals, chunks.numbers(table["keys"]).view(np.uint64), chunks.numbers(table["counts"]))


def _most_frequent(bucket: int, distinct: int, tokens: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    top = np.lexsort((keys, -counts))[: gru.COMMON]
    lists = [pa.array([v[top].astype(np.int64).tolist()], pa.list_(pa.int64())) for v in (keys.view(np.int64), counts)]
    return pa.table([pa.array([bucket], pa.int32()), [distinct], [tokens], *lists], names=["bucket", "distinct", "tokens", "keys", "counts"])


class Vocabulary:
    """What the whole corpus says about words: totals, and the most frequent ones by rank."""

    def __init__(self, documents: DataFrame, n_buckets: int):
        spark = documents.sparkSession
        stored = session.new_run_dir(spark, "word-counts")
        schema = "bucket int, distinct long, tokens long, keys array<long>, counts array<long>"
        (
            documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_count_words(n_buckets), "bucket int, keys array<long>, counts array<long>")
            .groupBy("bucket").applyInArrow(_summarise, schema)
            # Each group merges about as many buckets as there are groups.
            .groupBy(F.pmod("bucket", F.lit(math.isqrt(n_buckets)))).applyInArrow(_merge, schema)
            .write.parquet(stored)
        )
        buckets = spark.read.parquet(stored)
        totals = buckets.agg(F.sum("distinct"), F.sum("tokens")).first()
        self.distinct, self.tokens = totals[0] or 0, totals[1] or 0
        entries = buckets.select(F.explode(F.arrays_zip("keys", "counts")).alias("w")).select("w.keys", "w.counts")
        common = entries.orderBy(F.desc("counts"), "keys").limit(gru.COMMON).toArrow()
        self.keys = common["keys"].to_numpy().view(np.uint64)
        self.counts = np.zeros(gru.COMMON)
        self.counts[: len(self.keys)] = common["counts"].to_numpy()
        self.rare_tokens = self.tokens - int(self.counts.sum())
        self.rare_distinct = self.distinct - len(self.keys)


def _ask_counts(n_buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens, offsets, held = _tokens(table["doc_id"], table["text"])
        keys = np.unique(tokens)
        learned, times = np.unique(tokens[np.repeat(~held, np.diff(offsets))], return_counts=True)
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, learned)] = times
        bucket = (keys % np.uint64(n_buckets)).astype(np.int32)
        return chunks.by_group(bucket, "bucket", {"keys": keys, "counts": counts}, {"chunk": table["chunk"][0].as_py()})

    return ask


def _answer_counts(table: pa.Table) -> pa.Table:
    """Tell each chunk the total count of every word it has."""
    distinct, counts = _sum_counts(table)
    keys = chunks.numbers(table["keys"])
    chunk = np.repeat(table["chunk"].to_numpy(), np.asarray(table["keys"].combine_chunks().value_lengths()))
    return chunks.by_group(chunk, "chunk", {"keys": keys, "counts": counts[np.searchsorted(distinct, keys.view(np.uint64))]})


def _encode(vocabulary: Vocabulary):
    ranks = np.argsort(vocabulary.keys)
    common = vocabulary.keys[ranks]
    floor = math.log10(vocabulary.tokens + PRIOR * (vocabulary.distinct + 1))
    rare_floor = math.log10(vocabulary.rare_tokens + PRIOR * (vocabulary.rare_distinct + 1))

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, offsets, held = _tokens(table["doc_id"], table["text"])
        keys, counts = chunks.numbers(answers["keys"]).view(np.uint64), chunks.numbers(answers["counts"])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        number = np.full(len(keys), gru.RARE, np.int16)
        if len(common):
            near = np.minimum(np.searchsorted(common, keys), len(common) - 1)
            known = common[near] == keys
            number[known] = ranks[near[known]]
        word = np.searchsorted(keys, tokens)
        chance = np.log10(counts + PRIOR)

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values[word])])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        n_tokens = np.diff(offsets)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": held, "n_tokens": n_tokens, "n_known": total((counts > 0).astype(np.int64)),
            "base_score": total(chance) - n_tokens * floor,
            "rare_score": total(np.where(number == gru.RARE, chance - rare_floor, 0.0)),
            "tokens": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(number[word])),
        })

    return encode


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each row's begin."""
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])


def _train(weights: np.ndarray, rate: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = gru.Trainer(weights, rate), 0
        for batch in batches:
            if len(batch):
                tokens, offsets = _lists(batch.column("tokens"))
                trainer.learn(tokens, offsets)
                seen += len(tokens)
        if seen:
            blocks = [trainer.flat[at : at + _BLOCK].astype(np.float64) * seen for at in range(0, gru.SIZE, _BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([zlib.crc32(trainer.flat.tobytes()) % _FAN] * len(blocks), pa.int32()), pa.array([float(seen)] * len(blocks)), pa.array(blocks, pa.list_(pa.float64()))],
                ["block", "part", "seen", "weights"],
            )

    return task


def _add(table: pa.Table) -> pa.Table:
    total = np.sum([row.values.to_numpy() for row in table["weights"]], axis=0)
    return pa.table({
        "block": table["block"][:1], "part": table["part"][:1], "seen": [float(np.sum(table["seen"].to_numpy()))],
        "weights": pa.array([total], pa.list_(pa.float64())),
    })


def train(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights after one pass over all documents that aren't held out."""
    weights = gru.initial(vocabulary.counts, vocabulary.rare_tokens)
    schema = "block int, part int, seen double, weights array<double>"
    learned = encoded.where("NOT held_out")
    for number, rate in enumerate(ROUNDS):
        share = learned.where(F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(len(ROUNDS))) == number).select("tokens")
        parts = share.mapInArrow(_train(weights, rate), schema)
        sums = parts.groupBy("block", "part").applyInArrow(_add, schema).groupBy("block").applyInArrow(_add, schema)
        rows = sums.orderBy("block").collect()
        if rows:
            weights = np.concatenate([np.array(r.weights) / r.seen for r in rows]).astype(np.float32)
    return weights


def score_documents(documents: DataFrame) -> DataFrame:
    """Each document's id, tokens, and log10 likelihood under word frequencies and under the recurrent model."""
    spark = documents.sparkSession
    n = chunks.count_chunks(documents)
    vocabulary = Vocabulary(documents, n)
    dealt = chunks.deal(documents, n).groupBy("chunk")
    asked = dealt.applyInArrow(_ask_counts(n), "bucket int, chunk int, keys array<long>, counts array<long>")
    answers = asked.groupBy("bucket").applyInArrow(_answer_counts, "chunk int, keys array<long>, counts array<long>")
    stored = session.new_run_dir(spark, "encoded-words")
    dealt.cogroup(answers.groupBy("chunk")).applyInArrow(
        _encode(vocabulary),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, rare_score double, tokens array<smallint>",
    ).write.parquet(stored)
    encoded = spark.read.parquet(stored)
    weights = train(encoded, vocabulary)
    learned_from = vocabulary.tokens

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = gru.score(weights, *_lists(batch.column("tokens"))) / math.log(10) + batch.column("rare_score").to_numpy()
                names = ["doc_id", "held_out", "n_tokens", "n_known"]
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, names), pa.array(np.full(len(batch), learned_from)), batch.column("base_score"), pa.array(found)],
                    [*names, "train_tokens", "base_score", "score"],
                )

    return encoded.mapInArrow(
        task, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from nine tenths of the documents and score all of them."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
