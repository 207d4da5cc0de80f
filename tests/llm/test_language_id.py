"""Language identification: exact probabilities, held-out accuracy, and texts that switch languages."""

import itertools
import random

import numpy as np
import pytest

from cardledger.llm import language_id
from tests.llm.rows import ODD

# Languages made up for these tests: each joins syllables of its own, and some that they share.
SYLLABLES = {"aa": "ka to mi ren sol la", "bb": "zhu gri üsch ver la to", "cc": "ção nha lh mi ver os"}


def _text(rng, language, n):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


def _labelled(spark, rows):
    return spark.createDataFrame([(i, t, l, "clash") for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(1)
    rows = [(_text(rng, l, rng.randint(1, 80)), l) for l in SYLLABLES for _ in range(60)]
    return language_id.fit_field(_labelled(spark, [*rows, (None, "aa"), ("ka to", None), ("", "bb"), *rows[:5]]))


def _by_paths(fit, start, transitions):
    """Probabilities of the labels of each word, by the weight of every sequence of labels."""
    found = np.zeros_like(fit)
    for path in itertools.product(range(len(start)), repeat=len(fit)):
        weight = (start @ transitions)[path[0]] * np.prod([transitions[a, b] for a, b in itertools.pairwise(path)])
        weight *= np.prod([f[k] for f, k in zip(fit, path)])
        for t, k in enumerate(path):
            found[t, k] += weight
    return found / found.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("segment", [1, 2, 3, 128])
def test_probabilities_equal_those_of_all_paths(monkeypatch, segment):
    monkeypatch.setattr(language_id, "SEGMENT", segment)
    rng = np.random.default_rng(2)
    lengths = [0, 1, 7, 2, 0, 3, 5, 6]
    first = np.cumsum([0, *lengths])
    fit, start, transitions = rng.random((first[-1], 3)), rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3)
    found = language_id.word_probabilities(fit, first, start, transitions)
    for a, b in itertools.pairwise(first):
        if b > a:
            assert found[a:b] == pytest.approx(_by_paths(fit[a:b], start, transitions))


def test_held_out_texts(spark, field):
    rng = random.Random(9)
    rows = [(_text(rng, l, 12), l) for l in SYLLABLES for _ in range(50)]
    found = language_id.predict_languages(_labelled(spark, rows), field).collect()
    assert sum(r.lang_pred == rows[r.doc_id][1] for r in found) >= 147
    assert all(1 / 3 <= r.score <= 1 for r in found)


def test_text_that_switches_languages(spark, field):
    rng = random.Random(4)
    mixed = " ".join([_text(rng, "aa", 40), _text(rng, "bb", 200), "12 34", _text(rng, "cc", 60)])
    found = language_id.predict_languages(_labelled(spark, [(mixed, None)]), field).first()
    assert found.lang_pred == "bb" and 0.6 < found.score < 0.72
    assert [p.lang for p in found.passages] == ["aa", "bb", "cc"]
    assert [p.length for p in found.passages] == pytest.approx([40, 201, 61], abs=4)
    assert [p.start for p in found.passages][1:] == list(itertools.accumulate(p.length for p in found.passages))[:-1]


def test_odd_texts(spark, field):
    texts = [*ODD, "12 + 34", "日本", "to " * 30_000]
    found = {r.doc_id: r for r in language_id.predict_languages(_labelled(spark, [(t, None) for t in texts]), field).collect()}
    unknown = [k for k, t in enumerate(texts) if not any(c.isalpha() for c in t or "")]
    assert [k for k, r in sorted(found.items()) if r.lang_pred == "und"] == unknown
    assert all((r.score == 0) == (k in unknown) and r.score <= 1 for k, r in found.items())
    assert language_id.predict_languages(_labelled(spark, []), field).collect() == []


def test_without_labelled_texts(spark):
    rows = _labelled(spark, [("ka to", None), (None, "aa"), ("", "bb")])
    assert language_id.fit_field(rows) is None and language_id.fit_field(rows.limit(0)) is None
    assert {(r.lang_pred, r.score) for r in language_id.predict_languages(rows, None).collect()} == {("und", 0.0)}


def test_one_language(spark):
    field = language_id.fit_field(_labelled(spark, [("ka to mi", "aa")]))
    assert language_id.predict_languages(_labelled(spark, [("x y", None)]), field).first().lang_pred == "aa"
