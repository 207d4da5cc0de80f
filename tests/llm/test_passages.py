import hashlib
import random
from itertools import combinations

import pytest

from cardledger.llm import decontamination, substring_dedup
from tests.llm.rows import ODD, documents, words

SCHEMA = ("doc_id", "n_words", "n_removed", "kept")


def _by_hand(rows):
    """Remove words in 20-word windows that start earlier, comparing every window."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        tokens = (text or "").encode().split()
        gone = set()
        for k in range(len(tokens) - 19):
            window = tuple(tokens[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        out[doc_id] = (len(tokens), len(gone), b" ".join(t for k, t in enumerate(tokens) if k not in gone).decode())
    return out


def test_repeated_passages_equal_a_comparison_of_all_windows(spark):
    shared, looped = words(1, 45), words(2, 25)
    texts = [*ODD, shared, words(3, 30) + " " + shared, f"{looped} {looped} {looped}", words(4, 19), words(4, 19), words(5, 20), words(5, 20)]
    texts += [f"{words(k, k % 17)} {shared[: 40 * (k % 9)]} {words(k + 50, 9)}" for k in range(10, 60)] + ["w " * 100]
    found = substring_dedup.remove_repeated_passages(documents(spark, texts), chunk_bytes=1000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == _by_hand(list(enumerate(texts)))


def test_repeated_rows_and_null_ids(spark):
    text = words(1, 30)
    found = substring_dedup.remove_repeated_passages(documents(spark, [text, text, text], [4, 4, None])).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in found) == [(False, 30), (False, 30), (True, 0)]
    assert substring_dedup.remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("changed", [(), (3,), (3, 11, 19)])
def test_benchmark_passages_are_found_despite_replaced_words(spark, changed):
    item = words(7, 24)
    passage = [f"new{k}" if k in changed else w.upper() for k, w in enumerate(item.split())]
    texts = [*ODD, f"{words(8, 50)} {' '.join(passage)} {words(9, 20)}", words(10, 80), " ".join(item.split()[:6])]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "short item of six whole words"), (5, "too short")], "item_id long, text string")
    docs = documents(spark, [*texts, "here a short item of six whole words stands"])
    found = {r.doc_id: r for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert {k: r.item_ids for k, r in found.items()} == {7: [1], 10: [4]}
    assert [tuple(s) for s in found[7].spans] == [(50, 74)]
    left = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3, 4, 5, 6, 8, 9] and left.columns == docs.columns


def _overlap_by_hand(text, item):
    """The longest accepted stretch over all alignments, by trying every start and end."""
    a, b, best = text.lower().split(), item.lower().split(), 0
    least = min(13, len(b))
    for shift in range(-len(b) + 1, len(a)):
        equal = [0 <= k < len(a) and a[k] == w for k, w in enumerate(b, shift)]
        for i in range(len(b)):
            for j in range(i + least, len(b) + 1):
                if equal[i] and equal[j - 1] and 5 * sum(equal[i:j]) >= 4 * (j - i):
                    best = max(best, j - i)
    return best


def test_overlaps_equal_a_comparison_at_every_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_WORDS", 60)
    rng = random.Random(4)
    vocabulary = words(1, 40).split()
    items = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 30))) for _ in range(14)] + ["w " * 30, "x y " * 12, "x\ny\tz " * 9]
    texts = []
    for k in range(70):
        item = rng.choice(items).split()
        part = item[rng.randrange(3) : len(item) - rng.randrange(3)]
        part = [w if rng.random() > 0.15 else "changed" for w in part]
        texts.append(" ".join(rng.choices(vocabulary, k=9) + part + rng.choices(vocabulary, k=9)))
    texts += ["w " * 3000, "x y " * 700, "", None]
    rows = [(k if k else None, t) for k, t in enumerate(items)] + [(16, None), (3, items[3])]
    found = decontamination.find_overlaps(documents(spark, texts), spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert len({r.doc_id for r in found}) == len(found)
    got = {r.doc_id: (set(r.item_ids), max(s.end - s.start for s in r.spans)) for r in found}
    expected = {}
    for d, text in enumerate(texts):
        sizes = {k or None: n for k, item in enumerate(items) if text and (n := _overlap_by_hand(text[:400], item))}
        if sizes:
            expected[d] = (set(sizes), max(sizes.values()))
    assert got == expected


def test_seeds_hit_every_accepted_overlap():
    for size in range(decontamination.SPAN, 26):
        masks = [sum(1 << p + k for p in seed) for seed in decontamination.SEEDS for k in range(size - seed[-1])]
        # One word in five may differ; with fewer changes, the same places are hit.
        for changed in combinations(range(1, size - 1), size // 5):
            gaps = sum(1 << k for k in changed)
            assert any(not gaps & m for m in masks), (size, changed)


def test_digest_column_is_the_sha256_of_what_is_kept(spark, sf001):
    row = substring_dedup.documents_without_repeats(spark, sf001).where("n_removed = 0").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
