"""Per-card spending figures and their attachment to transaction rows.

``total_spent`` adds every non-NULL amount whatever the transaction type,
``transaction_count`` counts non-NULL ids and ``avg_transaction_amount`` is
the mean of non-NULL amounts. With ``money_scale`` set, amounts are summed as
decimals of that scale, so the total does not depend on the order Spark adds
partial sums in, and the average is that total over the number of amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger import session
from cardledger.functions.periods import month_label
from cardledger.operators.ordering import with_position

AMOUNT = "transaction_amount"
ID = "transaction_id"
# A group with more rows is spread over several tasks.
LARGE_GROUP = 200_000


def money_total(amount: Column, money_scale: int | None) -> Column:
    """Sum of non-NULL amounts (NULL if none)."""
    if money_scale is None:
        return F.sum(amount)
    return F.sum(amount.cast(f"decimal(18,{money_scale})")).cast("double")


def usage_measures(money_scale: int | None = None, count_name: str = "transaction_count") -> list[Column]:
    amount = F.col(AMOUNT)
    total = money_total(amount, money_scale)
    if money_scale is None:
        average = F.avg(amount)
    else:
        average = F.try_divide(total, F.count(amount))
    return [
        total.alias("total_spent"),
        F.count(F.col(ID)).alias(count_name),
        average.alias("avg_transaction_amount"),
    ]


def card_usage(df: DataFrame, key: str | list[str] = "card_number", money_scale: int | None = None) -> DataFrame:
    """One row per key: total_spent, transaction_count, avg_transaction_amount.

    A NULL key forms its own group. Spark aggregates partially before the
    shuffle, so a card holding a large share of rows costs one small partial
    row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*usage_measures(money_scale))


def attach_card_usage(
    df: DataFrame,
    key: str | list[str] = "card_number",
    money_scale: int | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Every row with its card's figures; the row count is unchanged.

    A left equi-join of the rows to their own aggregate. The key moves to the
    front and rows with a NULL key get NULL figures (NULL never joins).
    The figures are stored first: adaptive execution then broadcasts them when
    small, and otherwise splits the rows of a card that holds many of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    figures = usage if usage is not None else session.stored(card_usage(df, keys, money_scale), "card-usage")
    joined = df.join(figures, on=keys, how="left")
    rest = [c for c in df.columns if c not in keys]
    return joined.select(*keys, *rest, "total_spent", "transaction_count", "avg_transaction_amount")


def attach_usage_of_sets(
    df: DataFrame, keys: list[str], sets: dict[str, Column], money_scale: int | None = None, large_group: int = LARGE_GROUP
) -> DataFrame:
    """Every row with its group's figures over several sets of rows, arranged by ``keys``.

    ``sets`` names a column for each condition; the column is a struct of the figures over the
    group's rows that meet it, or NULL if the last key, the card, is. The rows move once for all sets,
    ordered by the keys, so a later write by the first keys needs no other shuffle. Groups of
    more than ``large_group`` rows are split over tasks; their figures are aggregated and
    broadcast, at most one for every ``large_group`` rows. ``df`` is read twice.
    """
    def figures(over=lambda c: c) -> list[Column]:
        found = []
        for name, held in sets.items():
            amount = F.when(held, F.col(AMOUNT))
            total = over(F.sum(amount if money_scale is None else amount.cast(f"decimal(18,{money_scale})"))).cast("double")
            mean = over(F.avg(amount)) if money_scale is None else F.try_divide(total, over(F.count(amount)))
            count = over(F.count(F.when(held, F.col(ID))))
            found.append(F.struct(total.alias("total_spent"), count.alias("transaction_count"), mean.alias("avg_transaction_amount")).alias(name))
        return found

    card = keys[-1]
    sizes = df.where(F.col(card).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *figures())
    large = sizes.where(F.col("_rows") > large_group).select(*keys, "_rows", F.struct(*sets).alias("_large"))
    # Rows without a card get no figures and are spread too.
    parts = F.when(F.col(card).isNull(), F.lit(1024)).otherwise(F.ceil(F.coalesce("_rows", F.lit(1)) / large_group))
    dealt = df.join(F.broadcast(large), keys, "left").withColumn("_part", F.pmod(F.xxhash64(ID), parts)).drop("_rows")
    group = Window.partitionBy(*keys, "_part")
    within = dealt.repartitionByRange(*keys, "_part").select("*", *figures(lambda c: c.over(group)))
    return within.select(*df.columns, *[F.when(F.col(card).isNotNull(), F.coalesce(f"_large.{s}", s)).alias(s) for s in sets])


def month_card_totals(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per 'yyyy-MM' month and card: total_transactions, total_spent, avg_transaction_amount.

    The month is grouped by expression, so a ``month`` partition column on the
    input is not confused with the label.
    """
    return df.groupBy(
        month_label(F.col("transaction_date")).alias("month"), F.col("card_number")
    ).agg(*usage_measures(money_scale, count_name="total_transactions")).select(
        "month", "card_number", "total_transactions", "total_spent", "avg_transaction_amount"
    )


def order_by_spend(totals: DataFrame, name: str = "position") -> DataFrame:
    """The totals in order of total_spent, highest first, with a position; no limit.

    NULL totals come last; ties go by month then card number, NULL first.
    """
    order = [
        F.col("total_spent").desc_nulls_last(),
        F.col("month").asc_nulls_first(),
        F.col("card_number").asc_nulls_first(),
    ]
    return with_position(totals, order, name)
