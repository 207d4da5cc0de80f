"""Language of texts, word by word, so that texts which switch languages are seen as such.

A linear-chain conditional random field gives every word a probability for each
language. A word speaks for itself by its beginnings and endings, the letter groups within
it and a lexicon, and through learned transitions by its neighbours: forward and backward
messages along the whole text carry them. A text's language is the one with the
greatest share of its words, and that share is the score.

The lexicon counts every word of every labelled document, in ``LEXICON`` hashed
buckets. The weights are fitted to passages of ``PASSAGE_WORDS`` words from at most ``MOST_DOCUMENTS``
documents of each language, chosen by a hash of the id. Passages of different
languages follow each other in training, so the field learns to switch.

Edge cases: a text that is null or has no letter gets ``und`` and a score of 0, and
so do all texts if no labelled document has a word. Rows are judged one by one: repeated rows
get equal results and null ids stay, though rows with a null id train only the lexicon.
Columns other than id, text and, in training, language don't matter.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardledger.llm import words

UNKNOWN = "und"
# Documents of each language that the weights are fitted to, and the length and number of the passages taken from each.
MOST_DOCUMENTS = 1500
PASSAGE_WORDS = 30
PASSAGES = 4
# Hashed buckets of letter groups, of beginnings and endings, and of whole words.
FEATURES = 1 << 16
LEXICON = 1 << 16
AFFIX_BYTES = (2, 3, 4)
# Words that a bucket of the lexicon must have been expected to hold before it says much.
PRIOR_COUNT = 2.0

CHAIN_WORDS = 90
CHAINS = 64
STEPS = 400
RATE = 0.03
# Long texts are worked on in segments of this many words at once.
SEGMENT = 128
# Least log potential of a word for a language, relative to the best.
LEAST_POTENTIAL = -30.0

RESULT = "lang_pred string, score double, passages array<struct<start:long,length:long,lang:string>>"


@dataclasses.dataclass
class Field:
    """A fitted field; its size depends on the number of languages alone."""

    languages: list[str]
    start: np.ndarray
    transitions: np.ndarray
    weights: np.ndarray
    lexicon: np.ndarray
    trust: np.ndarray


@dataclasses.dataclass
class Features:
    """Feature numbers of words: letter groups by word from ``first``, affixes as columns, lexicon bucket."""

    groups: np.ndarray
    first: np.ndarray
    affixes: np.ndarray
    bucket: np.ndarray


def describe_words(block: words.Words) -> Features:
    data, half = block.data, FEATURES // 2
    before, after = np.full_like(data, 0x20), np.full_like(data, 0x20)
    before[1:], after[:-1] = data[:-1], data[1:]
    before[block.starts], after[block.ends - 1] = 0x20, 0x20
    inside = ~words.SPACE[data]
    groups = (before[inside].astype(np.uint32) << 16) | (data[inside].astype(np.uint32) << 8) | after[inside]
    lengths = block.ends - block.starts
    affixes = []
    for size in AFFIX_BYTES:
        affixes += [
            block.hash_spans(block.starts, np.minimum(block.starts + size, block.ends)),
            block.hash_spans(np.maximum(block.ends - size, block.starts), block.ends) * np.uint64(words.FACTOR),
        ]
    return Features(
        ((groups * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(half), np.cumsum(lengths) - lengths,
        np.array([(a >> np.uint64(32)) % np.uint64(half) + np.uint64(half) for a in affixes]).reshape(len(affixes), -1).astype(np.int64),
        (block.hashes() % np.uint64(LEXICON)).astype(np.int64),
    )


def _evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log frequency of words in each language (last axis) against the mean over languages."""
    rate = np.log(counts / np.maximum(totals, 1) + PRIOR_COUNT / max(totals.sum(), 1))
    return rate - rate.mean(axis=-1, keepdims=True)


def _potentials(found: Features, weights: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """How well each word fits each language, the best fit being one."""
    if not len(found.first):
        return np.ones((0, weights.shape[1]))
    score = np.add.reduceat(weights[found.groups], found.first, axis=0) + evidence
    for column in found.affixes:
        score += weights[column]
    return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), LEAST_POTENTIAL))


def _forward(potentials: np.ndarray, transitions: np.ndarray, message: np.ndarray) -> np.ndarray:
    """Messages after each word (first axis), from the messages before the first; scaled, as only ratios matter."""
    out = np.empty((len(potentials), *message.shape))
    for t, fit in enumerate(potentials):
        message = (message @ transitions) * fit
        message /= message.max(axis=1, keepdims=True)
        out[t] = message
    return out


def _backward(potentials: np.ndarray, transitions: np.ndarray, message: np.ndarray) -> np.ndarray:
    """Messages that each word gets from the words after it."""
    out = np.empty((len(potentials), *message.shape))
    for t in reversed(range(len(potentials))):
        out[t] = message
        message = (message * potentials[t]) @ transitions.T
        message /= message.max(axis=1, keepdims=True)
    return out


def word_probabilities(potentials: np.ndarray, first: np.ndarray, start: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, given its whole text; text d has words ``first[d]`` to ``first[d + 1]``.

    Texts are cut into segments whose effect on a message is a small matrix. Messages
    first pass over whole segments, then within all segments at once.
    """
    counts, n_languages = np.diff(first), len(start)
    n_segments = -(-counts // SEGMENT)
    begins = np.cumsum(n_segments) - n_segments
    text = np.repeat(np.arange(len(counts)), n_segments)
    number = np.arange(len(text)) - begins[text]
    word = np.arange(len(potentials))
    row = word - np.repeat(first[:-1], counts)
    column = np.repeat(begins, counts) + row // SEGMENT
    # Places after the end of a text fit every language alike, and transitions from each language sum to one.
    dense = np.ones((SEGMENT, len(text), n_languages))
    dense[row % SEGMENT, column] = potentials
    ahead, behind = np.tile(start, (len(text), 1)), np.ones((len(text), n_languages))
    long = np.flatnonzero(n_segments[text] > 1)
    if len(long):
        effect = np.zeros((len(text), n_languages, n_languages))
        unit = np.tile(np.eye(n_languages), (len(long), 1, 1))
        for t in range(SEGMENT):
            unit = (unit @ transitions) * dense[t, long][:, None]
            unit /= unit.max(axis=(1, 2), keepdims=True)
        effect[long] = unit
        order = long[np.argsort(number[long], kind="stable")]
        steps = np.split(order, np.searchsorted(number[order], np.arange(1, n_segments.max())))
        for segments in steps[1:]:
            ahead[segments] = np.einsum("ni,nij->nj", ahead[segments - 1], effect[segments - 1])
            ahead[segments] /= ahead[segments].max(axis=1, keepdims=True)
        for segments in reversed(steps[1:]):
            behind[segments - 1] = np.einsum("nij,nj->ni", effect[segments], behind[segments])
            behind[segments - 1] /= behind[segments - 1].max(axis=1, keepdims=True)
    joint = _forward(dense, transitions, ahead) * _backward(dense, transitions, behind)
    found = joint[row % SEGMENT, column]
    return found / found.sum(axis=1, keepdims=True)


def _count_words(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    """Occurrences per lexicon bucket and language over all rows of a task."""
    totals = np.zeros((len(languages), LEXICON), np.int64)
    for batch in batches:
        spoken = pc.index_in(batch.column("lang"), pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
        for at, block in words.blocks(batch.column("text"), lower=True):
            bucket = (block.hashes() % np.uint64(LEXICON)).astype(np.int64)
            language = np.repeat(spoken[at : at + len(block.counts)].astype(np.int64), block.counts)
            totals += np.bincount(language * LEXICON + bucket, minlength=totals.size).reshape(totals.shape)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], ["cell", "n"])


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages spread evenly over each whole text."""
    for batch in batches:
        rows, passages = [], []
        for row, text in enumerate(batch.column("text")):
            tokens = text.as_py().encode().split()
            room = max(len(tokens) - PASSAGE_WORDS, 0)
            for at in sorted({room * k // max(PASSAGES - 1, 1) for k in range(PASSAGES)}) if tokens else ():
                rows.append(row)
                passages.append(b" ".join(tokens[at : at + PASSAGE_WORDS]).decode())
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows, pa.int64())), pa.array(passages, pa.string())], ["lang", "text"])


def _select(found: Features, chosen: np.ndarray) -> Features:
    """Features of the chosen words, in their order."""
    ends = np.append(found.first[1:], len(found.groups))
    sizes = (ends - found.first)[chosen]
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(first - found.first[chosen], sizes)
    return Features(found.groups[at], first, found.affixes[:, chosen], found.bucket[chosen])


def _fit_weights(passages: pa.Table, languages: list[str], counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, trust in the lexicon and transitions, by stochastic ascent of the labels' likelihood."""
    rng = np.random.default_rng(0)
    spoken = pc.index_in(passages["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    blocks = list(words.blocks(passages["text"], lower=True))
    parts = [describe_words(block) for _, block in blocks]
    label = np.concatenate([np.repeat(spoken[at : at + len(b.counts)], b.counts) for at, b in blocks])
    lengths = np.concatenate([b.counts for _, b in blocks])
    shifts = np.cumsum([0, *(len(p.groups) for p in parts)])
    found = Features(
        np.concatenate([p.groups for p in parts]), np.concatenate([p.first + s for p, s in zip(parts, shifts)]),
        np.concatenate([p.affixes for p in parts], axis=1), np.concatenate([p.bucket for p in parts]),
    )
    n_languages = len(languages)
    # A word must not vouch for itself, so its own occurrence is taken out of the lexicon.
    evidence = _evidence(counts[found.bucket] - np.eye(n_languages)[label], totals)
    begins = np.cumsum(lengths) - lengths
    values = [np.zeros((FEATURES, n_languages)), np.zeros(n_languages), 3.0 * np.eye(n_languages)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    stream = np.zeros(0, np.int64)
    for step in range(1, STEPS + 1):
        while len(stream) < CHAINS * CHAIN_WORDS:
            order = rng.permutation(len(lengths))
            sizes = lengths[order]
            stream = np.append(stream, np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begins[order], sizes))
        chosen, stream = stream[: CHAINS * CHAIN_WORDS], stream[CHAINS * CHAIN_WORDS :]
        part, truth = _select(found, chosen), np.eye(n_languages)[label[chosen]]
        weights, trust, logits = values
        transitions = np.exp(logits - logits.max(axis=1, keepdims=True))
        transitions /= transitions.sum(axis=1, keepdims=True)
        # Words by place in their chain, then chain, then language.
        fit = _potentials(part, weights, trust * evidence[chosen]).reshape(CHAINS, CHAIN_WORDS, -1).swapaxes(0, 1)
        ahead = _forward(fit, transitions, np.full((CHAINS, n_languages), 1 / n_languages))
        behind = _backward(fit, transitions, np.ones((CHAINS, n_languages)))
        likely = ahead * behind
        likely /= likely.sum(axis=2, keepdims=True)
        wrong = truth - likely.swapaxes(0, 1).reshape(truth.shape)
        pairs = ahead[:-1, :, :, None] * transitions * (fit[1:] * behind[1:])[:, :, None]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        true = truth.reshape(CHAINS, CHAIN_WORDS, -1)
        moves = np.einsum("cti,ctj->ij", true[:, :-1], true[:, 1:]) - pairs.sum(axis=(0, 1))
        sizes = np.diff(np.append(part.first, len(part.groups)))
        places = np.concatenate([part.groups, part.affixes.reshape(-1)])
        owners = np.concatenate([np.repeat(np.arange(len(chosen)), sizes), np.tile(np.arange(len(chosen)), len(part.affixes))])
        slopes = [
            np.stack([np.bincount(places, wrong[owners, k], FEATURES) for k in range(n_languages)], axis=1),
            (wrong * evidence[chosen]).sum(axis=0), moves - transitions * moves.sum(axis=1, keepdims=True),
        ]
        for value, (mean, square), slope in zip(values, moments, slopes):
            slope = slope / len(chosen)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights, trust, logits = values
    transitions = np.exp(logits)
    return weights, trust, transitions / transitions.sum(axis=1, keepdims=True)


def fit_field(labelled: DataFrame) -> Field | None:
    """Fit the field to documents (``doc_id``, ``text``, ``lang``); None if none of them has both a language and a word."""
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    spoken = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not spoken:
        return None
    languages = [r.lang for r in spoken]
    cells = labelled.select("text", "lang").mapInArrow(lambda b: _count_words(b, languages), "cell long, n long")
    summed = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), LEXICON))
    counts.reshape(-1)[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    counts, totals = counts.T, counts.sum(axis=1)
    # Ids are chosen first, so texts are neither sorted nor shuffled. Of a frequent language a share
    # of about twice the number is drawn by another hash before its ids are put in order.
    share = F.create_map(*(F.lit(v) for r in spoken for v in (r.lang, min(1.0, 2 * MOST_DOCUMENTS / r["count"]))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang").where("doc_id IS NOT NULL").where(drawn).withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= MOST_DOCUMENTS).select("doc_id").distinct()
    )
    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    passages = sample.mapInArrow(_cut_passages, "lang string, text string").toArrow()
    if not len(passages):
        return None
    # The order in which tasks finish must not matter.
    passages = passages.sort_by([("lang", "ascending"), ("text", "ascending")])
    weights, trust, transitions = _fit_weights(passages, languages, counts, totals)
    start = np.array([r["count"] for r in spoken], float)
    return Field(languages, start / start.sum(), transitions, weights, _evidence(counts, totals), trust)


def _passages(best: np.ndarray, block: words.Words, languages: list[str]) -> pa.Array:
    """Stretches of words of one language in each text."""
    changes = np.ones(len(best), bool)
    changes[1:] = best[1:] != best[:-1]
    changes[block.first[:-1][block.counts > 0]] = True
    heads = np.flatnonzero(changes)
    lengths = np.diff(np.append(heads, len(best)))
    row = np.searchsorted(block.first, heads, side="right") - 1
    spoken = pa.array(languages, pa.string()).take(pa.array(best[heads]))
    stretches = pa.StructArray.from_arrays([pa.array(heads - block.first[row]), pa.array(lengths), spoken], ["start", "length", "lang"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, block.first), pa.int32()), stretches)


def predict_languages(documents: DataFrame, field: Field | None) -> DataFrame:
    """Per document its id, language, score, and the stretches of words that each language was found in."""

    def judge(texts: pa.Array) -> Iterator[tuple[int, list[pa.Array]]]:
        for at, block in words.blocks(texts, lower=True):
            n = len(block.counts)
            found = describe_words(block)
            fit = _potentials(found, field.weights, field.trust * field.lexicon[found.bucket])
            likely = word_probabilities(fit, block.first, field.start, field.transitions)
            # Numbers and signs take their neighbours' language but have no say.
            letters = np.append(0, np.cumsum((block.data >= 0x80) | ((block.data >= ord("a")) & (block.data <= ord("z")))))
            spelled = letters[block.ends] > letters[block.starts]
            share = np.stack([words.sum_by_document(block, p) for p in (likely * spelled[:, None]).T], axis=1)
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
            known = pc.fill_null(pc.match_substring_regex(texts.slice(at, n), "\\p{L}"), False).to_numpy(zero_copy_only=False)
            best = share.argmax(axis=1)
            name = pc.if_else(pa.array(known), pa.array(field.languages, pa.string()).take(pa.array(best)), UNKNOWN)
            score = np.where(known, np.clip(share[np.arange(n), best], 0, 1), 0.0)
            yield at, [name, pa.array(score), _passages(likely.argmax(axis=1), block, field.languages)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, columns in judge(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(columns[0]))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "lang_pred", "score", "passages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    if field is None:
        return documents.selectExpr("doc_id", f"'{UNKNOWN}' AS lang_pred", "0D AS score", "CAST(array() AS array<struct<start:long,length:long,lang:string>>) AS passages")
    return documents.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, {RESULT}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by a checksum of the id, is held out from fitting."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    field = fit_field(documents.where(~held_out))
    return predict_languages(documents, field).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "passages")
