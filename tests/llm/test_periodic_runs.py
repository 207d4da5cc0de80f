"""Periodic runs against a search over all periods of every text."""

import hashlib
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.llm import periodic_runs
from tests.llm.rows import ODD, documents, words


def _runs(tokens):
    """(start, length, period) of every run, by comparing the words for each period."""
    found = {}
    for q in range(1, len(tokens) // 4 + 1):
        start = 0
        for i in range(len(tokens) - q + 1):
            if i == len(tokens) - q or tokens[i] != tokens[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _described(texts):
    rows = []
    for _, columns in periodic_runs.describe_texts(pa.array(texts, pa.string())):
        rows += zip(*(c.to_pylist() for c in columns))
    return [(n, [tuple(r.values()) for r in runs], kept) for n, runs, kept in rows]


def _expected(text):
    tokens = [t.decode() for t in (text or "").encode().split()]
    runs = _runs(tokens)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return len(tokens), runs, " ".join(t for i, t in enumerate(tokens) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", min_size=1, max_size=6), st.integers(1, 9)), max_size=8), max_size=4))
def test_runs_of_texts_made_of_repeated_pieces(parts):
    texts = [" ".join("".join(piece * times for piece, times in text)) for text in parts]
    assert _described(texts) == [_expected(t) for t in texts]


def test_runs_in_longer_texts():
    rng = random.Random(2)
    texts = ["a " * 3000, "b a " * 500 + "b", words(4, 5000)]
    for k in range(40):
        base = words(k % 7, 200).split()
        text = [rng.choice(base) for _ in range(400)]
        for _ in range(4):
            at, q = rng.randrange(400), rng.randint(1, 60)
            text[at:at] = text[at : at + q] * rng.randint(2, 6)
        texts.append("\n".join(text))
    texts += [texts[5], texts[5] + " " + texts[5]] * 2
    assert _described(texts) == [_expected(t) for t in texts]


def test_runs_of_odd_rows(spark):
    texts = [*ODD, "x " * 5, "x " * 6, " a b\t" * 4, "ü a a a a a a ü"]
    found = sorted(periodic_runs.collapse_runs(documents(spark, texts)).collect())
    assert [(r.n_words, [tuple(x) for x in r.runs], r.kept) for r in found] == [_expected(t) for t in texts]
    assert periodic_runs.collapse_runs(documents(spark, [])).collect() == []


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", [None, "a b c", "a " * 7 + "b " + "c d " * 7, "a " * 8 + "b " + "c " * 8, "a a a a a a b " * 5])
def test_summary_of_runs(spark, text):
    row = periodic_runs.summarize_runs(periodic_runs.collapse_runs(documents(spark, [text]))).first()
    _, runs, kept = _expected(text)
    start, length, period = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    milli = length and 1000 * length // period
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    assert tuple(row) == (0, len(runs), start, length, period, milli, _digest(lines), _digest(kept))
