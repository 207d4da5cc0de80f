"""Quality checks and current-version jobs against the reference SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.jobs import changes as change_jobs
from cardledger.jobs import quality as quality_jobs
from cardledger.operators import changes, quality
from tests.compare import assert_matches_sql

CASES = [
    (quality_jobs.check_not_null, quality_jobs.CHECK_NOT_NULL_SQL),
    (quality_jobs.check_card_length, quality_jobs.CHECK_CARD_LENGTH_SQL),
    (quality_jobs.check_column_widths, quality_jobs.CHECK_COLUMN_WIDTHS_SQL),
    (quality_jobs.check_primary_key, quality_jobs.CHECK_PRIMARY_KEY_SQL),
    (quality_jobs.validate_transactions, quality_jobs.VALIDATE_TRANSACTIONS_SQL),
    (quality_jobs.quarantine_invalid_rows, quality_jobs.QUARANTINE_INVALID_ROWS_SQL),
    (change_jobs.dedupe_transactions, change_jobs.DEDUPE_TRANSACTIONS_SQL),
    (change_jobs.apply_change_feed, change_jobs.APPLY_CHANGE_FEED_SQL),
    (change_jobs.restate_months_after_changes, change_jobs.RESTATE_MONTHS_AFTER_CHANGES_SQL),
    (change_jobs.upsert_extract_into_warehouse, change_jobs.UPSERT_EXTRACT_INTO_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


def test_assign_ids_numbers_missing_rows_above_max(spark, sf01):
    df = quality_jobs.assign_missing_ids(spark, sf01)
    src = spark.read.parquet(f"{sf01}/card_txn.parquet")
    top = src.agg(F.max("transaction_id")).first()[0]
    missing = src.where("transaction_id is null").count()
    assert df.count() == src.count()
    new_ids = sorted(r[0] for r in df.where(F.col("transaction_id") > top).select("transaction_id").collect())
    assert new_ids == list(range(top + 1, top + missing + 1))


def _row(spark, **kw):
    base = {c: None for c in schema.SOURCE_COLUMNS}
    base.update(kw)
    return spark.createDataFrame([tuple(base[c] for c in schema.SOURCE_COLUMNS)], schema.source_schema())


def test_assign_ids_order(spark):
    t = dt.datetime
    rows = (
        _row(spark, transaction_id=10, created_at=t(2024, 1, 1))
        .unionByName(_row(spark, card_number="b", created_at=t(2024, 1, 3)))
        .unionByName(_row(spark, card_number="a", created_at=None))
        .unionByName(_row(spark, card_number="c", created_at=t(2024, 1, 2)))
    )
    got = {r.card_number: r.transaction_id for r in quality.assign_ids(rows).collect()}
    assert got == {None: 10, "c": 11, "b": 12, "a": 13}


def test_apply_defaults_fills_only_missing(spark):
    now = dt.datetime(2025, 1, 15)
    df = _row(spark, transaction_id=1, fraud_flag=None).drop("fraud_alert_sent", "created_at", "updated_at")
    out = quality.apply_defaults(df, now).first()
    assert out.fraud_flag is None and out.fraud_alert_sent is False
    assert out.created_at == now and out.updated_at == now


FEED = (
    "change_seq long, transaction_id long, op string, transaction_status string, fraud_flag boolean, "
    "fraud_alert_sent boolean, updated_at timestamp_ntz, received_at timestamp_ntz"
)


def test_change_feed_order_and_ties(spark):
    t = dt.datetime
    start = _row(spark, transaction_id=1, transaction_status="Pending", updated_at=t(2024, 1, 1))
    for key, updated in ((2, None), (3, t(2024, 1, 1)), (4, t(2024, 1, 1))):
        start = start.unionByName(_row(spark, transaction_id=key, transaction_status="Pending", updated_at=updated))
    feed = spark.createDataFrame(
        [
            # id 1: a stale change loses; of two changes at the same time both apply, the greater seq last.
            (1, 1, "U", "Failed", None, None, t(2024, 1, 1), t(2024, 1, 2)),
            (3, 1, "U", "Completed", None, False, t(2024, 1, 5), t(2024, 1, 9)),
            (2, 1, "U", "Reversed", True, True, t(2024, 1, 5), t(2024, 1, 9)),
            (2, 1, "U", "Reversed", True, True, t(2024, 1, 5), t(2024, 1, 9)),
            # id 2: delete then a later update that is ignored.
            (4, 2, "D", None, None, None, t(2024, 1, 2), t(2024, 1, 3)),
            (5, 2, "U", "Completed", None, None, t(2024, 1, 4), t(2024, 1, 3)),
            # unknown id.
            (6, 9, "U", "Completed", None, None, t(2024, 1, 4), t(2024, 1, 3)),
            # id 4: an update and a delete at the same time.
            (7, 4, "U", "Completed", None, None, t(2024, 1, 4), t(2024, 1, 3)),
            (8, 4, "D", None, None, None, t(2024, 1, 4), t(2024, 1, 3)),
        ],
        FEED,
    )
    out = {r.transaction_id: r for r in changes.apply_change_feed(start, feed).collect()}
    assert set(out) == {1, 3}
    assert (out[1].transaction_status, out[1].fraud_flag, out[1].fraud_alert_sent) == ("Completed", True, False)
    assert out[1].updated_at == t(2024, 1, 5)
    assert out[3].transaction_status == "Pending"
    assert changes.unknown_changes(start, feed).count() == 1


def test_change_feed_equals_one_change_after_another(spark):
    """Changes made up at random, with many equal times, against applying them one by one."""
    rng = random.Random(3)
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    state = {k: ["Pending", None, False, rng.choice([None, *t[:3]])] for k in range(40)}
    start = spark.createDataFrame(
        [tuple({"transaction_id": k, "transaction_status": v[0], "fraud_alert_sent": v[2], "updated_at": v[3]}.get(c) for c in schema.SOURCE_COLUMNS) for k, v in state.items()],
        schema.source_schema(),
    )
    feed = [
        (seq, rng.randrange(42), rng.choice("UUUUUD"), rng.choice([None, "Completed", "Failed"]), rng.choice([None, True, False]), rng.choice([None, True]), rng.choice(t), t[4])
        for seq in range(160)
    ]
    begun = {k: v[3] for k, v in state.items()}
    for seq, key, op, *values, updated, _ in sorted(feed, key=lambda c: (c[6], c[0])):
        if key in state and (begun[key] is None or updated > begun[key]):
            if op == "D":
                del state[key]
            else:
                state[key] = [*(old if new is None else new for old, new in zip(state[key], values)), updated]
    shuffled = feed + feed[::5]
    rng.shuffle(shuffled)
    got = changes.apply_change_feed(start, spark.createDataFrame(shuffled, FEED)).collect()
    assert {r.transaction_id: [r.transaction_status, r.fraud_flag, r.fraud_alert_sent, r.updated_at] for r in got} == state
