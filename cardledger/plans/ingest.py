"""Loads into the warehouse table.

The month-end load takes the period's rows from the source as delivered,
types them to the table schema, files them under the period's partition and
replaces only that partition. An empty period writes nothing, so a failed or
empty extract never erases a loaded month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.functions.periods import Period
from cardledger.operators.filters import derive_year_month, filter_months, filter_period, stamp_period
from cardledger.sources import tables
from cardledger.sources.files import WriteResult, write_partitioned


def typed_rows(df: DataFrame) -> DataFrame:
    """The 22 source columns bound by name and cast to the table types.

    A missing or an extra column is an error: rows of another shape are not
    the source table.
    """
    missing = [c for c in schema.SOURCE_COLUMNS if c not in df.columns]
    extra = [c for c in df.columns if c not in schema.SOURCE_COLUMNS]
    if missing or extra:
        raise ValueError(f"source rows do not match the schema: missing {missing}, extra {extra}")
    return df.select(*[F.col(c).cast(schema.TYPES[c]).alias(c) for c in schema.SOURCE_COLUMNS])


def period_rows(source: DataFrame, period: Period) -> DataFrame:
    """The source rows of one period as delivered, typed and stamped with the period."""
    return stamp_period(typed_rows(filter_period(source, period)), period)


def ingest_month(source: DataFrame, table: str, as_of: dt.datetime, mode: str | None = "replace_period") -> WriteResult:
    """Load the month before ``as_of`` into the table; skipped when the month has no rows.

    ``replace_period`` replaces that month's partition only; ``replace_table``
    replaces the whole table with the month, dropping every other partition.
    """
    return tables.load_rows(period_rows(source, Period.before(as_of)), table, mode)


def ingest_months(source: DataFrame, table: str, months: list[tuple[int, int]]) -> WriteResult:
    """Replace the listed months of the table with the source's rows, as delivered, in one write.

    A month that the source has no rows of stays as it is.
    """
    rows = derive_year_month(filter_months(typed_rows(source), months))
    return tables.load_rows(rows, table, "replace_period")


def reload_months(source: DataFrame, months: DataFrame, path: str) -> None:
    """Rewrite the listed (year, month) partitions of a table folder from the source, in one write."""
    rows = derive_year_month(filter_months(typed_rows(source), tables.partition_values(months)))
    write_partitioned(rows.select(*schema.TABLE_COLUMNS), path, "replace_period", rebalance=True)
