"""Laws that tie the reports, filters and summaries together."""

import datetime as dt

from pyspark.sql import functions as F

from cardledger import schema
from cardledger.functions.periods import Period
from cardledger.operators import filters, usage
from cardledger.plans import reports


def _txn(spark, d):
    return spark.read.parquet(f"{d}/card_txn.parquet")


def test_attach_keeps_the_row_count(spark, sf01):
    df = _txn(spark, sf01)
    assert usage.attach_card_usage(df, money_scale=2).count() == df.count()


def test_previous_month_equals_the_period_for_any_as_of_in_january(spark, sf01):
    df = _txn(spark, sf01)
    period = filters.filter_period(df, Period(2024, 12))
    for as_of in (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 15, 13, 30), dt.datetime(2025, 1, 31, 23, 59, 59)):
        month = filters.filter_previous_month(df, as_of)
        assert month.exceptAll(period).isEmpty() and period.exceptAll(month).isEmpty()


def test_completed_ids_are_a_subset_and_ignore_case_a_superset(spark, sf01):
    df = _txn(spark, sf01)
    p = Period(2024, 12)
    completed = reports.report_completed(df, p, 2).select("transaction_id")
    every = reports.report_all(df, p, 2).select("transaction_id")
    assert completed.exceptAll(every).isEmpty()
    exact = filters.filter_completed(df)
    blind = filters.filter_completed(df, ignore_case=True)
    assert exact.exceptAll(blind).isEmpty()


def test_report_totals_equal_the_summary(spark, sf01):
    df = _txn(spark, sf01)
    p = Period(2024, 12)
    rep = reports.report_all(df, p, 2).where("card_number is not null").select(
        "card_number", "total_spent", F.col("transaction_count").alias("total_transactions"), "avg_transaction_amount"
    ).distinct()
    summary = reports.monthly_card_summary(df, p, 2).where("card_number is not null").select(
        "card_number", "total_spent", "total_transactions", "avg_transaction_amount"
    )
    assert rep.exceptAll(summary).isEmpty() and summary.exceptAll(rep).isEmpty()


def test_every_month_report_equals_each_month(spark, sf01):
    df = _txn(spark, sf01)
    every = reports.report_all_every_month(df, 2)
    for p in (Period(2024, 1), Period(2024, 12), Period(2025, 7)):
        one = reports.report_all(df, p, 2)
        part = every.where((F.col("year") == p.year) & (F.col("month") == p.month)).select(*schema.REPORT_COLUMNS)
        assert part.exceptAll(one).isEmpty() and one.exceptAll(part).isEmpty()
