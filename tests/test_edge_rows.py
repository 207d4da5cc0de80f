"""Period bounds, status case and NULL handling on hand-made rows.

The rows are invented for the test: three cards A, B, C and a NULL card, with
amounts and dates placed on the edges of December 2024.
"""

import datetime as dt

import pytest

from cardledger import schema
from cardledger.functions.periods import Period
from cardledger.operators import filters
from cardledger.plans import reports

A, B, C = "4000000000000001", "4000000000000002", "4000000000000003"
T = dt.datetime

# id, card, amount, transaction_date, status
ROWS = [
    (1, A, 100.00, T(2024, 12, 1, 0, 0, 0), "Completed"),
    (2, A, 50.50, T(2024, 12, 31, 23, 59, 59), "Completed"),
    (3, A, 20.00, T(2024, 12, 10, 12), "Failed"),
    (4, A, 999.00, T(2025, 1, 1), "Completed"),
    (5, B, 10.00, T(2024, 12, 5, 12), "completed"),
    (6, B, 30.00, T(2024, 12, 6, 12), "Pending"),
    (7, B, 888.00, T(2024, 11, 30, 23, 59, 59), "Completed"),
    (8, C, 777.00, T(2023, 12, 15, 12), "Completed"),
    (9, None, 5.00, T(2024, 12, 7, 12), "Completed"),
    (10, C, None, T(2024, 12, 8, 12), "Completed"),
    (11, A, 29.50, T(2024, 12, 20, 12), "Completed"),
    (12, C, 1.00, None, "Completed"),
    (13, B, 20.00, T(2024, 12, 9, 12), None),
]
PERIOD = Period.before(T(2025, 1, 15))


@pytest.fixture(scope="module")
def edge(spark):
    full = []
    for i, card, amount, when, status in ROWS:
        row = {c: None for c in schema.SOURCE_COLUMNS}
        row.update(transaction_id=i, card_number=card, transaction_amount=amount, transaction_date=when,
                   transaction_status=status, transaction_type="Refund" if i == 11 else "Purchase")
        full.append(tuple(row[c] for c in schema.SOURCE_COLUMNS))
    return spark.createDataFrame(full, schema.source_schema())


def _figures(df):
    return {r.card_number: (r.total_spent, r.transaction_count, r.avg_transaction_amount) for r in df.collect()}


def test_period_bounds(edge):
    ids = {r.transaction_id for r in filters.filter_previous_month(edge, T(2025, 1, 15)).collect()}
    assert ids == {1, 2, 3, 5, 6, 9, 10, 11, 13}
    assert ids == {r.transaction_id for r in filters.filter_period(edge, Period(2024, 12)).collect()}


def test_completed_report(edge):
    rep = reports.report_completed(edge, PERIOD, money_scale=2)
    assert sorted(r.transaction_id for r in rep.collect()) == [1, 2, 9, 10, 11]
    assert {r.transaction_status for r in rep.collect()} == {"COMPLETED"}
    f = _figures(rep)
    assert f[A] == (180.0, 3, 60.0) and f[C] == (None, 1, None) and f[None] == (None, None, None)
    assert B not in f
    assert rep.columns == list(schema.REPORT_COLUMNS)
    assert {(r.year, r.month) for r in rep.collect()} == {(2024, 12)}


def test_all_report(edge):
    rep = reports.report_all(edge, PERIOD, money_scale=2)
    rows = {r.transaction_id: r for r in rep.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 9, 10, 11, 13]
    assert rows[5].transaction_status == "COMPLETED" and rows[13].transaction_status is None
    f = _figures(rep)
    assert f[A] == (200.0, 4, 50.0) and f[B] == (60.0, 3, 20.0) and f[C] == (None, 1, None)
    assert f[None] == (None, None, None)


def test_ignore_case_admits_lower_case(edge):
    rep = reports.report_completed(edge, PERIOD, money_scale=2, ignore_case=True)
    assert sorted(r.transaction_id for r in rep.collect()) == [1, 2, 5, 9, 10, 11]


def test_summary_order(edge):
    rows = reports.monthly_card_summary(edge, PERIOD, money_scale=2).orderBy("position").collect()
    assert [r.card_number for r in rows] == [A, B, None, C]
    assert [(r.total_spent, r.total_transactions, r.avg_transaction_amount) for r in rows] == [
        (200.0, 4, 50.0), (60.0, 3, 20.0), (5.0, 1, 5.0), (None, 1, None)
    ]
    assert [r.position for r in rows] == [1, 2, 3, 4] and {r.month for r in rows} == {"2024-12"}


def test_year_rollover():
    assert Period.before(T(2025, 1, 1)) == Period(2024, 12)
    assert Period.before(T(2024, 2, 29, 12)) == Period(2024, 1)
    assert Period(2024, 12).end == T(2025, 1, 1)
