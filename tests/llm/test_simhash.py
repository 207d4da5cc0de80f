from itertools import combinations

import numpy as np
import xxhash

from cardledger.llm import simhash
from tests.llm.rows import ODD, documents, words


def _fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[k : k + 3]) for k in range(max(len(tokens) - 2, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    group = {k: k for k in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_some_mask_hides_any_three_bits():
    for positions in (list(range(64)), list(range(0, 60, 2))):
        masks = simhash.covering_masks(positions)
        for bits in combinations(positions, 3):
            assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    base = words(1, 400)
    near = [" ".join(w if k != 7 * n else "changed" for k, w in enumerate(base.split())) for n in range(25)]
    texts = [*ODD, *near, base, base, *(words(k, 60) for k in range(20, 40))]
    want = {k: _fingerprint(t) for k, t in enumerate(texts)}
    groups = _groups(want)
    assert len(set(groups.values())) < len(texts) - 5
    docs = documents(spark, texts)
    for limit in (simhash.BUCKET_LIMIT, 1):
        found = simhash.simhash_groups(docs, bucket_limit=limit).collect()
        assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {k: (want[k], groups[k]) for k in want}
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == docs.columns


def test_links_join_what_steps_within_the_radius_connect():
    far = 0xFFFF << 40
    chain = np.array([0, 0b111, 0b111111, far, far | 1], np.uint64)
    tails, heads = simhash.close_links(chain)
    assert sorted(zip(tails.tolist(), heads.tolist())) == [(0, 7), (7, 63), (far, far | 1)]


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = words(1, 40)
    found = simhash.simhash_groups(documents(spark, [text, text, text, words(2, 40)], [5, 5, None, None])).collect()
    assert sorted((r.doc_id is None, r.component_id or -1) for r in found) == [(False, 5), (False, 5), (True, -1), (True, 5)]
    assert simhash.keep_one_of_each(documents(spark, [text, text], [5, 5])).count() == 1
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    a, b, c, d = (words(k, 60) for k in range(50, 54))
    kept = simhash.keep_one_of_each(documents(spark, [a, b, b, c, d, d, None], [None, None, None, 7, 7, 8, None])).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == sorted([("", None), (a, None), (b, None), (c, 7), (d, 7)])
