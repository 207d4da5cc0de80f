"""The monthly reports.

Both reports keep one row per transaction of the period and attach the
card's figures for that period: the completed report over rows whose status
is exactly 'Completed', the all-transactions report over every row. Report
rows carry every source column, full card number and CVV included; a report
that leaves the secure zone should go through :func:`mask_report`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.functions.periods import Period, month_label
from cardledger.operators.filters import (
    derive_year_month,
    filter_completed,
    filter_months,
    filter_period,
    normalize_status,
    stamp_period,
)
from cardledger.operators.ordering import with_position
from cardledger.operators.usage import attach_card_usage, attach_usage_of_sets, card_usage


def _source_columns(df: DataFrame) -> DataFrame:
    return df.select(*schema.SOURCE_COLUMNS)


def report_completed(
    df: DataFrame, period: Period, money_scale: int | None = None, ignore_case: bool = False
) -> DataFrame:
    """The period's completed transactions, each with its card's figures over completed rows only."""
    rows = filter_completed(_source_columns(filter_period(df, period)), ignore_case=ignore_case)
    return stamp_period(attach_card_usage(rows, money_scale=money_scale), period).select(*schema.REPORT_COLUMNS)


def report_all(df: DataFrame, period: Period, money_scale: int | None = None) -> DataFrame:
    """The period's transactions of every status, each with its card's figures over all of them."""
    rows = normalize_status(_source_columns(filter_period(df, period)))
    return stamp_period(attach_card_usage(rows, money_scale=money_scale), period).select(*schema.REPORT_COLUMNS)


def report_all_every_month(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """The all-transactions report of every month at once.

    Each row's period is its own transaction month and its figures are its
    card's for that month; for each period the rows equal :func:`report_all`.
    One aggregation and one join replace a job per month.
    """
    rows = normalize_status(_source_columns(df.where(F.col("transaction_date").isNotNull())))
    rows = rows.withColumns(
        {"year": F.year("transaction_date").cast("int"), "month": F.month("transaction_date").cast("int")}
    )
    keys = ["year", "month", "card_number"]
    figures = session.stored(card_usage(rows, keys, money_scale).where(F.col("card_number").isNotNull()), "card-usage")
    joined = rows.join(figures, on=keys, how="left")
    return joined.select(*schema.REPORT_COLUMNS)


def mask_report(report: DataFrame) -> DataFrame:
    """Replace the card number by twelve '*' and its last four characters and drop the CVV.

    A number shorter than four characters is kept as it is; NULL stays NULL.
    Apply after the figures are computed, which group by the full number.
    """
    number = F.col("card_number")
    masked = F.when(F.length(number) < 4, number).otherwise(F.concat(F.lit("*" * 12), F.right(number, F.lit(4))))
    return report.withColumns({"card_number": masked, "cvv_code": F.lit(None).cast("string")})


def monthly_card_summary(df: DataFrame, period: Period, money_scale: int | None = None) -> DataFrame:
    """One row per card for the period, any status, biggest spender first.

    ``position`` numbers the cards from 1 by total_spent descending, NULL
    totals last, ties by card number with NULL first.
    """
    rows = filter_period(df, period)
    totals = card_usage(rows, "card_number", money_scale).withColumnRenamed(
        "transaction_count", "total_transactions"
    )
    totals = totals.select(
        F.lit(period.label).alias("month"),
        "card_number",
        "total_transactions",
        "total_spent",
        "avg_transaction_amount",
    )
    order = [F.col("total_spent").desc_nulls_last(), F.col("card_number").asc_nulls_first()]
    return with_position(totals, order).withColumn("position", F.col("position").cast("int"))


def month_of(df: DataFrame) -> DataFrame:
    """Add the 'yyyy-MM' label of each transaction as ``month_label``."""
    return df.withColumn("month_label", month_label(F.col("transaction_date")))


def reports_for_periods(
    df: DataFrame, periods: list[tuple[int, int]], completed: bool, money_scale: int | None = None
) -> DataFrame:
    """Either report for several (year, month) periods at once; each period's rows equal the single-period report.

    Rows are filed under their own transaction month and the figures are per (period, card).
    """
    rows = _source_columns(filter_months(df, periods))
    rows = derive_year_month(filter_completed(rows) if completed else normalize_status(rows))
    keys = ["year", "month", "card_number"]
    figures = session.stored(card_usage(rows, keys, money_scale).where(F.col("card_number").isNotNull()), "card-usage")
    return rows.join(figures, on=keys, how="left").select(*schema.REPORT_COLUMNS)


def with_figures(df: DataFrame, sets: dict[str, Column], money_scale: int | None = None) -> DataFrame:
    """The dated rows stored in the order of their months, with the card's figures of the month over each set of rows."""
    dated = derive_year_month(df.where(F.col("transaction_date").isNotNull()))
    return session.stored(attach_usage_of_sets(dated, ["year", "month", "card_number"], sets, money_scale), "report-rows")


def report_from_figures(df: DataFrame, periods: list[tuple[int, int]], completed: bool) -> DataFrame:
    """Either report for several periods from rows that carry the figures of both, as ``completed`` and ``every``."""
    rows = filter_months(df, periods)
    rows = filter_completed(rows) if completed else normalize_status(rows)
    return rows.select("*", "completed.*" if completed else "every.*").select(*schema.REPORT_COLUMNS)
