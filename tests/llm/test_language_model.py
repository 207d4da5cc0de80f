import math
import random
from collections import Counter

import numpy as np

from cardledger.llm import gru, language_model
from tests.llm.rows import ODD, documents, words


def test_base_scores_and_held_out_likelihood(spark):
    rng = random.Random(3)
    # Two vocabularies that never mix: what came before tells which one comes next.
    kinds = [words(k, 60).split() for k in (1, 2)]
    texts = [" ".join(rng.choice(kinds[k % 2]) for _ in range(120)) for k in range(400)] + ODD
    rows = language_model.score_documents(documents(spark, texts)).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for k, t in enumerate(tokens) if not language_model.is_held_out(k) for w in t)
    n, v = sum(seen.values()), len(seen)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), rel_tol=1e-9)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert 20 < len(held) < 60 and sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_gradient_and_carried_state():
    rng = np.random.default_rng(0)
    weights = gru.initial(rng.integers(1, 100, gru.COMMON).astype(float), 50.0) + rng.normal(0, 0.05, gru.SIZE).astype(np.float32)
    tokens = rng.integers(0, gru.COMMON + 1, 300)
    together = gru.score(weights, tokens, np.array([0, 200, 200, 300]))
    alone = [gru.score(weights, tokens[a:b], np.array([0, b - a]))[0] for a, b in ((0, 200), (200, 200), (200, 300))]
    assert np.allclose(together, alone, rtol=1e-4)
    trainer = gru.Trainer(weights, 0.0)
    trainer.learn(tokens[: gru.STEPS], np.array([0, gru.STEPS]))
    slope = trainer.mean / 0.1
    for k in np.argsort(-np.abs(slope))[:200:40]:
        up, down = weights.copy(), weights.copy()
        up[k] += 0.01
        down[k] -= 0.01
        ends = np.array([0, gru.STEPS])
        change = -(gru.score(up, tokens[: gru.STEPS], ends) - gru.score(down, tokens[: gru.STEPS], ends))[0] / 0.02 / gru.STEPS
        assert math.isclose(change, slope[k], rel_tol=0.05, abs_tol=1e-3)


def test_no_documents(spark):
    assert language_model.score_documents(documents(spark, [])).count() == 0
