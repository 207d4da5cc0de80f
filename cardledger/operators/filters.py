"""Row filters and column stamps used by the loads and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.periods import Period, in_period, in_range

DATE = "transaction_date"
STATUS = "transaction_status"


def derive_year_month(df: DataFrame, ts: str = DATE) -> DataFrame:
    """Add integer ``year`` and ``month`` from the transaction time (NULL for a NULL time)."""
    return df.withColumns({"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int")})


def filter_period(df: DataFrame, period: Period, ts: str = DATE) -> DataFrame:
    """Rows whose timestamp falls in ``period``.

    The test is a half-open range, which Parquet can push down. When the frame
    carries the partition columns, equality predicates on them are added too,
    so that a scan of the partitioned table reads only the period's folder.
    """
    cond = in_period(F.col(ts), period)
    if "year" in df.columns and "month" in df.columns:
        cond = cond & (F.col("year") == period.year) & (F.col("month") == period.month)
    return df.where(cond)


def filter_months(df: DataFrame, months: list[tuple[int | None, int | None]], ts: str = DATE) -> DataFrame:
    """Rows dated in any of the (year, month) pairs; pairs with a NULL match nothing.

    Each run of adjoining months is one date range, which Parquet can push down.
    """
    wanted = sorted({Period(y, m) for y, m in months if y is not None and m is not None}, key=lambda p: p.start)
    cond = F.lit(False)
    first = None
    for period in wanted:
        first = first or period
        if period.next() not in wanted:
            cond = cond | in_range(F.col(ts), first.start, period.end)
            first = None
    return df.where(cond)


def filter_previous_month(df: DataFrame, as_of: dt.datetime, ts: str = DATE) -> DataFrame:
    """Rows from the first instant of the month before ``as_of`` up to, not including, its end."""
    return filter_period(df, Period.before(as_of), ts)


def normalize_status(df: DataFrame, column: str = STATUS) -> DataFrame:
    """Upper-case the status in place; blanks are kept and NULL stays NULL."""
    return df.withColumn(column, F.upper(F.col(column)))


def filter_completed(df: DataFrame, ignore_case: bool = False, column: str = STATUS) -> DataFrame:
    """Keep rows whose original status is exactly 'Completed', shown upper-cased.

    The comparison happens before the case change, so 'completed' or
    ' Completed' do not pass. ``ignore_case=True`` also admits any letter case
    (blanks still matter).
    """
    status = F.col(column)
    kept = df.where(F.lower(status) == "completed") if ignore_case else df.where(status == "Completed")
    return normalize_status(kept, column)


def stamp_period(df: DataFrame, period: Period) -> DataFrame:
    """Set ``year`` and ``month`` of every row to the period, replacing any existing columns."""
    return df.withColumns({"year": F.lit(period.year).cast("int"), "month": F.lit(period.month).cast("int")})
