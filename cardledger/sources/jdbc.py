"""Parallel extract from the relational source over JDBC.

The period filter is a plain range on the transaction time, which Spark
pushes into each partition's WHERE clause, so the database returns only the
period. The read is split into ``num_partitions`` ranges of the numeric key
column, each fetched by its own task. Credentials come from the
environment, never from code, and a failing source raises instead of
looking like an empty month.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.functions.periods import Period, in_period

USER_VARIABLE = "CARDLEDGER_DB_USER"
PASSWORD_VARIABLE = "CARDLEDGER_DB_PASSWORD"


@dataclass(frozen=True)
class Source:
    url: str
    table: str = "CreditCardTransactions"
    key_column: str = "transaction_id"
    num_partitions: int = 64
    fetch_size: int = 10_000


def credentials(env: dict[str, str] | None = None) -> dict[str, str]:
    """User and password from the environment; raises when either is missing."""
    env = os.environ if env is None else env
    missing = [v for v in (USER_VARIABLE, PASSWORD_VARIABLE) if not env.get(v)]
    if missing:
        raise RuntimeError(f"set {' and '.join(missing)} to read the source database")
    return {"user": env[USER_VARIABLE], "password": env[PASSWORD_VARIABLE]}


def read_options(source: Source, lower: int, upper: int, env: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a partitioned JDBC read between key bounds ``lower`` and ``upper``."""
    return {
        "url": source.url,
        "dbtable": source.table,
        "partitionColumn": source.key_column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(source.num_partitions),
        "fetchsize": str(source.fetch_size),
        "preferTimestampNTZ": "true",
        "pushDownPredicate": "true",
        **credentials(env),
    }


def key_bounds(spark: SparkSession, source: Source, period: Period, env: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key of the period, asked of the database itself (one small row)."""
    start, end = period.start.isoformat(sep=" "), period.end.isoformat(sep=" ")
    query = (
        f"(SELECT MIN({source.key_column}) AS lo, MAX({source.key_column}) AS hi FROM {source.table} "
        f"WHERE transaction_date >= '{start}' AND transaction_date < '{end}') bounds"
    )
    opts = {"url": source.url, "dbtable": query, "preferTimestampNTZ": "true", **credentials(env)}
    row = spark.read.format("jdbc").options(**opts).load().first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def jdbc_extract(spark: SparkSession, source: Source, period: Period, env: dict[str, str] | None = None) -> DataFrame:
    """The period's rows from the source, read in parallel, typed as the 22 source columns."""
    lower, upper = key_bounds(spark, source, period, env)
    raw = spark.read.format("jdbc").options(**read_options(source, lower, upper + 1, env)).load()
    rows = raw.where(in_period(F.col("transaction_date"), period))
    return rows.select(*[F.col(c).cast(schema.TYPES[c]).alias(c) for c in schema.SOURCE_COLUMNS])
