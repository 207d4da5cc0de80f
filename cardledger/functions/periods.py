"""Reporting periods.

A run reports the calendar month before its as-of time. A period is kept as
a half-open range of wall-clock timestamps, so a filter on it is a plain
range that Parquet can prune by row-group statistics, and, on the warehouse
table, also a pair of partition predicates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Period:
    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month out of range: {self.month}")

    @classmethod
    def before(cls, as_of: dt.datetime | dt.date | str) -> "Period":
        """The calendar month before ``as_of``; January gives December of the year before."""
        d = _as_datetime(as_of)
        if d.month == 1:
            return cls(d.year - 1, 12)
        return cls(d.year, d.month - 1)

    @property
    def start(self) -> dt.datetime:
        return dt.datetime(self.year, self.month, 1)

    @property
    def end(self) -> dt.datetime:
        if self.month == 12:
            return dt.datetime(self.year + 1, 1, 1)
        return dt.datetime(self.year, self.month + 1, 1)

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def previous(self) -> "Period":
        return Period.before(self.start)

    def next(self) -> "Period":
        if self.month == 12:
            return Period(self.year + 1, 1)
        return Period(self.year, self.month + 1)


def _as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (no time zone)."""
    return F.lit(value).cast("timestamp_ntz")


def in_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``; NULL timestamps are outside."""
    return (ts >= ntz(start)) & (ts < ntz(end))


def in_period(ts: Column, period: Period) -> Column:
    return in_range(ts, period.start, period.end)


def month_label(ts: Column) -> Column:
    """The month of a timestamp as 'yyyy-MM' text; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the timestamp's month, as timestamp_ntz."""
    return F.trunc(ts.cast("date"), "MM").cast("timestamp_ntz")


def previous_month_bounds(as_of: Column) -> Column:
    """Struct of year, month, start and end of the calendar month before ``as_of``.

    ``end`` is midnight of the first day of as_of's month and ``start`` the
    same a month earlier; the time of day in ``as_of`` does not matter.
    """
    end_date = F.trunc(as_of.cast("date"), "MM")
    start_date = F.add_months(end_date, -1)
    return F.struct(
        F.year(start_date).cast("int").alias("period_year"),
        F.month(start_date).cast("int").alias("period_month"),
        start_date.cast("timestamp_ntz").alias("period_start"),
        end_date.cast("timestamp_ntz").alias("period_end"),
    )
