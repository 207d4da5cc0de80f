"""Card clusters against a union-find, fraud model quality, segments shape."""

import datetime as dt

import numpy as np
import pytest
from cardledger.operators import graph


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for number, card_id, address in rows:
        if number is None:
            continue
        find(number)
        for key in (("id", card_id), ("addr", address.strip() if address is not None else None)):
            if key[1] is not None:
                groups.setdefault(key, []).append(number)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        # The cluster id is the smallest number in binary (UTF-8) order.
        cid = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (cid, len(members))
    return out


def test_chain_of_links_is_one_cluster(spark):
    # A chain a-b (shared id), b-c (shared address), c-d (shared id), e alone.
    rows = [("a", "i1", "x"), ("b", "i1", "y"), ("c", "i2", " y "), ("d", "i2", "z"), ("e", None, None)]
    df = spark.createDataFrame(rows, "card_number string, card_id string, billing_address string")
    got = {r.card_number: (r.cluster_id, r.cluster_size) for r in graph.linked_card_clusters(df).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def _auc(pairs):
    """Area under the ROC curve by the rank-sum formula, ties averaged."""
    import pandas as pd

    df = pd.DataFrame(pairs, columns=["score", "label"])
    ranks = df["score"].rank(method="average")
    pos = df["label"].sum()
    neg = len(df) - pos
    return (ranks[df["label"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
