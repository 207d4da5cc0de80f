"""Approximate and sampled monthly figures.

Distinct cards use HyperLogLog++ and amount quantiles a Greenwald-Khanna
style summary, both merged from per-task partial states, so no month's rows
ever meet in one task. Heavy merchants are found from exact per-month
counts: a grouped count pre-aggregates in every task and its result has one
row per (month, merchant), so exact counting is already cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.periods import month_label


def _months(df: DataFrame) -> DataFrame:
    return df.where(F.col("transaction_date").isNotNull()).withColumn("month", month_label(F.col("transaction_date")))


def approx_distinct_cards(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL card numbers per month (relative standard deviation ``rsd``)."""
    return (
        _months(df)
        .where(F.col("card_number").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("card_number", rsd).alias("cards_estimate"))
    )


def approx_amount_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and estimated median, 90th and 99th percentile amount per month.

    The rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    rows = _months(df).where(F.col("transaction_amount").isNotNull())
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "month", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_merchants(df: DataFrame, share: float = 0.02) -> DataFrame:
    """Merchants holding at least ``share`` of a month's rows, with their row counts.

    Month totals are one row per month and are broadcast to the per-merchant
    counts.
    """
    rows = _months(df).where(F.col("merchant_id").isNotNull())
    per_merchant = rows.groupBy("month", "merchant_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_merchant.join(F.broadcast(per_month), "month")
        .where(F.col("rows_estimate") >= F.lit(share) * F.col("_n"))
        .select("month", "merchant_id", "rows_estimate")
    )


def sample_by_month(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each dated row of Parquet files kept independently with probability ``fraction``.

    A row is drawn by a hash of ``seed``, its file's name and its place in the
    file, so the sample doesn't depend on how Spark splits the files, and
    repeated rows are drawn separately. Every month's kept count is binomial
    around ``fraction`` of its rows.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where((F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40))) & F.col("transaction_date").isNotNull())
