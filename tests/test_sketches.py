"""Approximate figures against exact ones, and sampling laws."""

import math

from pyspark.sql import functions as F

from cardledger.jobs import analytics as jobs


def _txn(spark, d):
    return spark.read.parquet(f"{d}/card_txn.parquet").where("transaction_date is not null").withColumn(
        "month", F.date_format("transaction_date", "yyyy-MM")
    )


def test_distinct_cards_within_five_percent(spark, sf01):
    exact = {r[0]: r[1] for r in _txn(spark, sf01).where("card_number is not null").groupBy("month")
             .agg(F.count_distinct("card_number")).collect()}
    got = {r.month: r.cards_estimate for r in jobs.approx_distinct_cards_by_month(spark, sf01).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, sf01):
    rows = _txn(spark, sf01).where("transaction_amount is not null").select("month", "transaction_amount").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month, []).append(r.transaction_amount)
    got = {r.month: r for r in jobs.approx_amount_quantiles_by_month(spark, sf01).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m].rows == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_merchants_bounds(spark, sf01):
    t = _txn(spark, sf01).where("merchant_id is not null")
    n = {r[0]: r[1] for r in t.groupBy("month").count().collect()}
    exact = {(r[0], r[1]): r[2] for r in t.groupBy("month", "merchant_id").count().collect()}
    got = {(r.month, r.merchant_id): r.rows_estimate for r in jobs.heavy_merchants_by_month(spark, sf01).collect()}
    for (m, k), c in exact.items():
        if c >= 0.02 * n[m]:
            assert (m, k) in got
    for (m, k), c in got.items():
        assert exact[(m, k)] >= 0.015 * n[m]
        assert abs(c - exact[(m, k)]) <= 0.005 * n[m]


def test_sample_is_reproducible_and_binomial(spark, sf01):
    a = jobs.sample_transactions_by_month(spark, sf01)
    b = jobs.sample_transactions_by_month(spark, sf01)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    n = {r[0]: r[1] for r in _txn(spark, sf01).groupBy("month").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy(F.date_format("transaction_date", "yyyy-MM")).count().collect()}
    for m, total in n.items():
        assert abs(kept.get(m, 0) - 0.01 * total) <= 4 * math.sqrt(0.0099 * total)
