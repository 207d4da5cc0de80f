"""Merchants where card data may have been stolen.

Stolen cards have often been used at the same place shortly before their first
fraud. A merchant visited by many cards in the thirty days before their fraud
proves nothing by itself if it is simply popular, so the thirty days before those
serve as control: a card that visited it in only one of the two periods did so in either with
equal chance. A sign test gives the probability of the counts, and it is
corrected for the number of merchants tested.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import session

PERIOD_DAYS = 30
LEVEL = 0.05


def at_least(heads: int, throws: int) -> float:
    """Probability of at least so many heads in throws of a fair coin."""
    if 2 * heads <= throws:
        # The larger part, by way of the smaller one; the coin is symmetric.
        return 1.0 - at_least(throws - heads + 1, throws) if heads > 0 else 1.0
    term = math.exp(math.lgamma(throws + 1) - math.lgamma(heads + 1) - math.lgamma(throws - heads + 1) - throws * math.log(2))
    total = 0.0
    while heads <= throws and term > 1e-18 * total:
        total += term
        term *= (throws - heads) / (heads + 1)
        heads += 1
    return total


@F.pandas_udf(T.DoubleType())
def _sign_test(heads: pd.Series, throws: pd.Series) -> pd.Series:
    return pd.Series([at_least(h, n) for h, n in zip(heads.tolist(), throws.tolist())], dtype="float64")


def common_fraud_merchants(current: DataFrame, period_days: int = PERIOD_DAYS, level: float = LEVEL) -> DataFrame:
    """One row per merchant with cards that visited it in one of the two periods only, and whether that is suspicious.

    ``current`` holds one row per transaction; rows without an id, card number,
    merchant or date take no part. Cards whose first fraud comes too early for two
    whole periods of data are left out.
    """
    rows = current.select("transaction_id", "card_number", "merchant_id", "transaction_date", "fraud_flag").dropna(
        subset=["transaction_id", "card_number", "merchant_id", "transaction_date"]
    )
    rows = session.stored(rows.drop("transaction_id"), "visits")
    period = F.make_dt_interval(F.lit(period_days))
    begin = rows.agg(F.min("transaction_date")).scalar()
    first = rows.where("fraud_flag").groupBy("card_number").agg(F.min("transaction_date").alias("fraud")).where(F.col("fraud") >= begin + period + period)
    # Stored, so that the rows of a card that holds many can be split.
    first = session.stored(first, "first-frauds")
    since = F.col("transaction_date") >= F.col("fraud") - period
    visits = rows.join(first, "card_number").where((F.col("transaction_date") < F.col("fraud")) & (F.col("transaction_date") >= F.col("fraud") - period - period))
    cards = visits.groupBy("merchant_id", "card_number").agg(F.max(since).alias("before"), F.max(~since).alias("control"))
    counts = cards.where("before <> control").groupBy("merchant_id").agg(
        F.count_if("before").alias("cards_before"), F.count_if("control").alias("cards_control")
    )
    counts = session.stored(counts, "fraud-merchants")
    tested = counts.agg(F.count(F.lit(1))).scalar()
    p_value = _sign_test(F.col("cards_before"), F.col("cards_before") + F.col("cards_control"))
    return counts.withColumn("p_value", p_value).withColumn("suspicious", F.col("p_value") * tested <= level)
