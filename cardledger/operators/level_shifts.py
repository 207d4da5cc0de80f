"""Days on which a merchant's daily card turnover changed its level for good.

The rows are first summed to one value per merchant and day, so a merchant has no
more values than the table has days, however many rows it holds. Each series
is then cut into levels at least cost: the squared distances from the levels' means, and a
fixed price for each cut. Dynamic programming over the days finds the cheapest cutting
exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import session
from cardledger.operators.usage import money_total

LEAST_DAYS = 28
# Price of a cut in units of ln(days) * variance.
CUT_PRICE = 4.0


def cut_levels(values: np.ndarray, least_days: int = LEAST_DAYS) -> list[tuple[int, int, float]]:
    """(first day, last day, mean) of each level of the cheapest cutting."""
    n = len(values)
    centred = values - values.mean()
    price = CUT_PRICE * math.log(n) * float(np.mean(centred**2))
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    # The least cost of the days before each day, and where the last level of that cutting begins.
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = -price
    for end in range(least_days, n + 1) if price > 0 and n >= 2 * least_days else ():
        first = np.arange(end - least_days + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + spread + price
        begin[end] = np.argmin(total)
        cost[end] = total[begin[end]]
    levels, end = [], n
    while end > 0:
        levels.append((int(begin[end]), end - 1, float(values[begin[end] : end].mean())))
        end = int(begin[end])
    return levels[::-1]


_LEVELS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("mean", T.DoubleType())]))


@F.pandas_udf(_LEVELS)
def _levels(days: pd.Series, totals: pd.Series, n_days: pd.Series) -> pd.Series:
    found = []
    for at, total, n in zip(days, totals, n_days):
        values = np.zeros(n)
        values[at] = total
        found.append([{"first": a, "last": b, "mean": m} for a, b, m in cut_levels(values)])
    return pd.Series(found)


def merchant_level_shifts(current: DataFrame, money_scale: int | None = None) -> DataFrame:
    """One row per merchant and level: its first and last day and its mean daily total.

    ``current`` holds one row per transaction; rows without an id, merchant or date
    take no part. Days without a row or an amount count as 0. A merchant's levels
    cover all days of the table.
    """
    rows = current.where("transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL")
    days = rows.groupBy("merchant_id", F.to_date("transaction_date").alias("day")).agg(F.coalesce(money_total(F.col("transaction_amount"), money_scale), F.lit(0.0)).alias("total"))
    days = session.stored(days, "merchant-days")
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    series = days.select("merchant_id", "total", F.datediff("day", first).alias("at")).groupBy("merchant_id").agg(F.collect_list(F.struct("at", "total")).alias("days"))
    # The series are small but take long to cut, so they are spread over all tasks whatever their size.
    tasks = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = series.repartition(tasks).select("merchant_id", F.explode(_levels("days.at", "days.total", F.datediff(last, first) + 1)).alias("level"))
    return levels.select(
        "merchant_id", F.date_add(first, F.col("level.first")).alias("starts_on"), F.date_add(first, F.col("level.last")).alias("ends_on"),
        F.col("level.mean").alias("mean_daily_total"),
    )
