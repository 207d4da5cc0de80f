"""Damaged card numbers and refunds against plain comparisons."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from cardledger.jobs import cards
from cardledger.operators import damaged_cards, fraud_sources, level_shifts, refunds
from cardledger.operators.changes import dedupe_transactions
from cardledger.sources import card_index
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (cards.resolve_damaged_cards, cards.RESOLVE_DAMAGED_CARDS_SQL), (cards.common_fraud_merchants, cards.COMMON_FRAUD_MERCHANTS_SQL),
    (cards.card_history_lookup, cards.CARD_HISTORY_LOOKUP_SQL),
])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


def _fits(damaged, full):
    left = damaged.replace(" ", "")
    return len(left) <= 16 and all(a in ("*", b) for a, b in zip(left, full))


def test_damaged_numbers_against_every_full_number(spark):
    """The card numbers are made up for this test."""
    rng = random.Random(6)
    full = ["".join(rng.choice("12") for _ in range(16)) for _ in range(40)]
    rows = [(n, rng.choice(["a", "b", "c", None])) for n in full for _ in range(2)]
    for n in full * 3:
        hidden = "".join("*" if rng.random() < rng.choice([0.2, 0.8]) else d for d in n)
        damaged = rng.choice([n[: rng.randint(1, 15)], hidden, hidden[:9], f" {n[:4]} {n[4:]}", f"{n[:4]} {hidden[4:]}"])
        rows.append((damaged, rng.choice(["a", "b", "c", "d", None])))
    odd = ["", " ", "*" * 16, "*" * 17, full[0] + "1", "1%", "1_", "x" * 16, full[0] + "\n", "١٢"]
    rows += [(n, k) for n in odd for k in ("a", "d", None)] + [(None, "a"), *rows[:9]]
    known = {(n, k) for n, k in rows if n in full}
    expected = {}
    for n, k in {(n, k) for n, k in rows if n is not None and n not in full}:
        own = {f for f, card in known if card == k and k is not None and _fits(n, f)}
        found = own or {f for f, _ in known if _fits(n, f)}
        expected[n, k] = (min(found) if len(found) == 1 else None, len(found))
    got = damaged_cards.resolve_damaged_cards(spark.createDataFrame(rows, "card_number string, card_id string")).collect()
    assert {(r.card_number, r.card_id): (r.full_number, r.candidates) for r in got} == expected and len(got) == len(expected)


def _served_one_by_one(rows):
    """rows: (id, card, merchant, date, amount, is_refund)."""
    free = {r[0]: r for r in rows if not r[5]}
    found = {}
    for number, card, merchant, date, amount, _ in sorted((r for r in rows if r[5]), key=lambda r: (r[3], r[0])):
        fits = [p for p in free.values() if p[1:3] == (card, merchant) and p[3] < date and p[4] >= amount]
        best = max(fits, key=lambda p: (p[3], p[0]), default=(None,) * 5)
        free.pop(best[0], None)
        found[number] = (best[0], card, merchant, amount, best[4])
    return found


@pytest.mark.parametrize("segment_rows", [1, 7, 50_000])
def test_refunds_equal_those_served_one_by_one(spark, segment_rows):
    rng = random.Random(8)
    day = dt.datetime(2025, 1, 1)
    rows = [
        (k, rng.choice("aaab"), rng.choice("xxy"), day + dt.timedelta(hours=rng.randrange(60), minutes=rng.choice([0, 30])), float(rng.randint(1, 30)), rng.random() < 0.4)
        for k in range(260)
    ]
    table = [
        (k, c, m, d, a, rng.choice([" refund", "Refund"]) if r else "PURCHASE", "completed ") for k, c, m, d, a, r in rows
    ] + [
        (1000, "a", "x", day, 99.0, "Purchase", "Failed"), (None, "a", "x", day, 99.0, "Purchase", "Completed"), (1001, None, "x", day, 99.0, "Purchase", "Completed"),
        (1002, "a", None, day, 9.0, "Refund", "Completed"), (1003, "a", "x", None, 99.0, "Purchase", "Completed"), (1004, "a", "x", day, 0.0, "Refund", "Completed"),
        (1005, "a", "x", day, None, "Refund", "Completed"), (1006, "a", "x", day, 99.0, "Withdrawal", "Completed"),
    ]
    df = spark.createDataFrame(
        table, "transaction_id long, card_number string, merchant_id string, transaction_date timestamp_ntz, transaction_amount double, "
        "transaction_type string, transaction_status string"
    )
    got = refunds.match_refunds(df, segment_rows).collect()
    assert {r.refund_id: tuple(r)[1:] for r in got} == _served_one_by_one(rows) and len(got) == sum(r[5] for r in rows)


def test_refunds_of_the_transactions(spark, sf01):
    current = dedupe_transactions(spark.read.parquet(f"{sf01}/card_txn.parquet")).where(
        "transaction_id IS NOT NULL AND card_number IS NOT NULL AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0 "
        "AND lower(trim(transaction_status)) = 'completed' AND lower(trim(transaction_type)) IN ('refund', 'purchase')"
    )
    rows = [tuple(r) for r in current.selectExpr(
        "transaction_id", "card_number", "merchant_id", "transaction_date", "transaction_amount", "lower(trim(transaction_type)) = 'refund'"
    ).collect()]
    assert {r.refund_id: tuple(r)[1:] for r in cards.match_refunds(spark, sf01).collect()} == _served_one_by_one(rows)


def test_sign_test():
    for throws in (1, 2, 7, 40, 301):
        for heads in range(throws + 1):
            exact = sum(math.comb(throws, k) for k in range(heads, throws + 1)) / 2**throws
            assert fraud_sources.at_least(heads, throws) == pytest.approx(exact, rel=1e-10)
    assert fraud_sources.at_least(500_000_000, 1_000_000_000) == pytest.approx(0.5, abs=1e-4)


def test_only_the_merchant_that_leaked_cards_is_suspicious(spark):
    """Visits and frauds made up for this test: forty cards were at one merchant within a month before their first fraud."""
    rng = random.Random(2)
    begin, rows = dt.datetime(2025, 1, 1), [(0, "first", "m0", dt.datetime(2025, 1, 1), False)]
    for card in range(200):
        fraud = begin + dt.timedelta(days=rng.randint(60, 300))
        for _ in range(40):
            rows.append((len(rows), f"c{card}", f"m{rng.randrange(30)}", fraud - dt.timedelta(days=rng.uniform(0.01, 59.9)), None))
        rows.append((len(rows), f"c{card}", "shop", fraud, True))
        if card < 40:
            rows.append((len(rows), f"c{card}", "leak", fraud - dt.timedelta(days=rng.uniform(0.01, 29.9)), False))
    df = spark.createDataFrame(rows, "transaction_id long, card_number string, merchant_id string, transaction_date timestamp_ntz, fraud_flag boolean")
    found = fraud_sources.common_fraud_merchants(df).collect()
    assert [r.merchant_id for r in found if r.suspicious] == ["leak"] and len(found) == 31


def _cheapest(values, least):
    """Least cost over all cuttings, tried one by one."""
    price = 4 * math.log(len(values)) * np.var(values)
    spread = lambda a, b: float(np.var(values[a:b])) * (b - a)
    best = {0: 0.0}
    for b in range(least, len(values) + 1):
        best[b] = min((best[a] + spread(a, b) + price * (a > 0) for a in best if b - a >= least), default=math.inf)
    return best[len(values)]


def test_levels_cost_least():
    rng = np.random.default_rng(3)
    for n in (1, 5, 9, 10, 40, 90):
        for _ in range(15):
            values = rng.normal(0, 1, n) + np.repeat(rng.normal(0, 3, 9), 10)[:n]
            levels = level_shifts.cut_levels(values, 5)
            assert [a for a, _, _ in levels] + [n] == [0] + [b + 1 for _, b, _ in levels]
            assert all(b - a >= 4 for a, b, _ in levels) or n < 10
            cost = sum(((values[a : b + 1] - m) ** 2).sum() for a, b, m in levels) + 4 * math.log(n) * np.var(values) * (len(levels) - 1)
            assert cost == pytest.approx(_cheapest(values, 5) if n >= 10 else np.var(values) * n)
    assert len(level_shifts.cut_levels(np.ones(100))) == 1


def test_planted_shifts_are_found(spark):
    """Turnover made up for this test: one merchant doubles after 100 days, one stays, one has a single row."""
    rng, begin = random.Random(1), dt.datetime(2025, 1, 1)
    rows = [(2 * d + k, m, begin + dt.timedelta(days=d, hours=5), 100.0 * (1 + (k and d >= 100)) + rng.uniform(-9, 9)) for d in range(200) for k, m in enumerate("ab")]
    rows += [(900, "c", begin, 5.0), (901, "c", begin, None), (None, "a", begin, 1e6), (902, None, begin, 1e6), (903, "b", None, 1e6)]
    df = spark.createDataFrame(rows, "transaction_id long, merchant_id string, transaction_date timestamp_ntz, transaction_amount double")
    found = sorted(tuple(r) for r in level_shifts.merchant_level_shifts(df, 2).collect())
    day = lambda d: (begin + dt.timedelta(days=d)).date()
    assert [r[:3] for r in found] == [("a", day(0), day(199)), ("b", day(0), day(99)), ("b", day(100), day(199)), ("c", day(0), day(199))]
    assert found[2][3] == pytest.approx(200, abs=2) and found[3][3] == 5 / 200


def test_lookup_reads_only_the_folders_of_its_cards(spark, sf01, tmp_path, monkeypatch):
    table = spark.read.parquet(f"{sf01}/txn_warehouse.parquet")
    card_index.file_by_card(table, str(tmp_path / "cards"), folders=16)
    some = [r.card_id for r in table.where("card_id IS NOT NULL").select("card_id").distinct().orderBy("card_id").limit(3).collect()]
    asked = spark.createDataFrame([(c,) for c in [*some, some[0], "unknown", None]], "card_id string")
    expected = table.where(table.card_id.isin(some))
    for most in (1000, 2):
        monkeypatch.setattr(card_index, "MOST_FILTERED", most)
        found = card_index.card_history(spark, str(tmp_path / "cards"), asked, folders=16)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [folder" in plan and ("PushedFilters: [In(card_id" in plan or most == 2)
    none = spark.createDataFrame([], "card_id string")
    assert card_index.card_history(spark, str(tmp_path / "cards"), none, folders=16).isEmpty()
