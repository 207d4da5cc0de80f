"""Monthly analytics over transactions and the warehouse table.

Every query is a grouped aggregation or a filter that Spark runs with
partial aggregation before the shuffle, so a hot card or merchant costs one
partial row per task rather than one task holding its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger import session
from cardledger.functions import categories
from cardledger.functions.periods import month_index, month_label, month_start, ntz
from cardledger.operators.changes import dedupe_transactions
from cardledger.operators.usage import money_total


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("transaction_date").isNotNull())


def _month(df: DataFrame) -> DataFrame:
    return _dated(df).withColumn("month", month_label(F.col("transaction_date")))


def late_rows_by_month(df: DataFrame) -> DataFrame:
    """Per transaction year and month: rows, and rows created at or after the next month's first instant."""
    next_month = F.add_months(month_start(F.col("transaction_date")).cast("date"), 1).cast("timestamp_ntz")
    return _dated(df).groupBy(F.year(F.col("transaction_date")).cast("int").alias("year"), F.month(F.col("transaction_date")).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("created_at") >= next_month, 1)).alias("late_rows"),
    )


def late_months(
    df: DataFrame, previous_run: dt.datetime, this_run: dt.datetime, before: dt.datetime | None = None
) -> DataFrame:
    """Months before ``before`` (default: ``previous_run``'s month) that received rows created between the two runs."""
    cutoff = before or dt.datetime(previous_run.year, previous_run.month, 1)
    new = df.where((F.col("created_at") >= ntz(previous_run)) & (F.col("created_at") < ntz(this_run)) & (F.col("transaction_date") < ntz(cutoff)))
    return new.groupBy(F.year(F.col("transaction_date")).cast("int").alias("year"), F.month(F.col("transaction_date")).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("new_rows")
    )


def reconcile(source: DataFrame, warehouse: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per (year, month): rows and amounts on each side and ids missing on either side.

    Source months come from the transaction date, warehouse months from the
    partition values; NULL months are skipped. The id comparison is an
    anti-join of distinct (month, id) keys in each direction.
    """
    src = source.where(F.col("transaction_date").isNotNull()).select(
        F.year(F.col("transaction_date")).cast("int").alias("year"), F.month(F.col("transaction_date")).cast("int").alias("month"), "transaction_id", "transaction_amount"
    )
    wh = warehouse.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", "transaction_id", "transaction_amount"
    )
    keys = ["year", "month"]

    def sums(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), money_total(F.col("transaction_amount"), money_scale).alias(f"{side}_amount")
        )

    def missing(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
        ids_a = a.where(F.col("transaction_id").isNotNull()).select(*keys, "transaction_id").distinct()
        ids_b = b.where(F.col("transaction_id").isNotNull()).select(*keys, "transaction_id").distinct()
        return ids_a.join(ids_b, [*keys, "transaction_id"], "left_anti").groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    out = (
        sums(src, "source")
        .join(sums(wh, "warehouse"), keys, "full_outer")
        .join(missing(src, wh, "missing_in_warehouse"), keys, "left")
        .join(missing(wh, src, "extra_in_warehouse"), keys, "left")
    )
    return out.select(
        *keys,
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"),
        "source_amount",
        "warehouse_amount",
        F.coalesce("missing_in_warehouse", F.lit(0)).alias("missing_in_warehouse"),
        F.coalesce("extra_in_warehouse", F.lit(0)).alias("extra_in_warehouse"),
    )


def misfiled_rows(warehouse: DataFrame) -> DataFrame:
    """Warehouse rows whose partition differs from their date's year and month (NULL on one side counts)."""
    ey, em = F.year(F.col("transaction_date")).cast("int"), F.month(F.col("transaction_date")).cast("int")
    same = F.col("year").eqNullSafe(ey) & F.col("month").eqNullSafe(em)
    return warehouse.where(~same).select(
        "transaction_id", "transaction_date", "year", "month", ey.alias("expected_year"), em.alias("expected_month")
    )


def partition_row_counts(warehouse: DataFrame) -> DataFrame:
    """Per (year, month) partition value: rows, distinct ids and the date range held."""
    return warehouse.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.min(F.col("transaction_date")).alias("min_date"),
        F.max(F.col("transaction_date")).alias("max_date"),
    )


def duplicate_rows(warehouse: DataFrame) -> DataFrame:
    """Per (year, month) partition value: rows, distinct rows and the surplus copies a retried append left."""
    copies = warehouse.groupBy(*warehouse.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("year", "month").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_copies"),
    ).where(F.col("duplicate_copies") > 0)


def card_identity_conflicts(df: DataFrame) -> DataFrame:
    """Card ids seen with two or more distinct card numbers, the numbers sorted in binary order.

    ``collect_set`` keeps distinct numbers only and merges partial sets, so
    a card id on many rows holds a handful of values, not its rows.
    """
    pairs = df.where(F.col("card_id").isNotNull() & F.col("card_number").isNotNull())
    return (
        pairs.groupBy("card_id")
        .agg(F.array_sort(F.collect_set("card_number")).alias("numbers"))
        .select("card_id", F.size("numbers").cast("bigint").alias("distinct_numbers"), "numbers")
        .where(F.col("distinct_numbers") > 1)
    )


CATEGORY_COLUMNS = ("transaction_status", "transaction_type", "payment_method", "card_country")


def canonical_category_values(df: DataFrame) -> DataFrame:
    """Each distinct raw value of the categorical columns with its canonical value and row count."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in CATEGORY_COLUMNS])
        ).alias("v")
    ).select("v.*")
    counted = stacked.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    mapped = F.lit(None).cast("string")
    for c in reversed(CATEGORY_COLUMNS):
        mapped = F.when(F.col("column_name") == c, categories.canonical(c, F.col("raw_value"))).otherwise(mapped)
    return counted.select("column_name", "raw_value", mapped.alias("canonical"), "rows")


def card_spend_trend(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per card and month: total spent, the previous calendar month's total and the change.

    Totals are aggregated first; the window then runs over one card's months,
    a few dozen rows however many transactions the card has.
    """
    totals = (
        _dated(df)
        .where(F.col("card_number").isNotNull())
        .groupBy("card_number", month_index(F.col("transaction_date")).alias("_idx"))
        .agg(money_total(F.col("transaction_amount"), money_scale).alias("total_spent"))
    )
    w = Window.partitionBy("card_number").orderBy("_idx")
    prev_idx, prev_total = F.lag("_idx").over(w), F.lag("total_spent").over(w)
    previous = F.when(prev_idx == F.col("_idx") - 1, prev_total)
    month = F.format_string("%04d-%02d", F.floor(F.col("_idx") / 12).cast("int"), (F.col("_idx") % 12 + 1).cast("int"))
    return totals.select(
        "card_number", month.alias("month"), "total_spent", previous.alias("previous_total")
    ).withColumn("change", F.col("total_spent") - F.col("previous_total"))


def top_cards_per_month(df: DataFrame, k: int = 10, money_scale: int | None = None) -> DataFrame:
    """For each month the ``k`` cards with the highest total spent, ties by card number.

    The rank filter lets Spark keep only the top rows of each month in every
    task before the shuffle (window group limit).
    """
    totals = (
        _month(df)
        .where(F.col("card_number").isNotNull())
        .groupBy("month", "card_number")
        .agg(money_total(F.col("transaction_amount"), money_scale).alias("total_spent"))
        .where(F.col("total_spent").isNotNull())
    )
    w = Window.partitionBy("month").orderBy(F.col("total_spent").desc(), F.col("card_number").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "card_number", "total_spent")
    )


def status_mix_by_month(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per month and trimmed upper-case status: rows and amount."""
    return _month(df).groupBy("month", F.upper(F.trim("transaction_status")).alias("status")).agg(
        F.count(F.lit(1)).alias("rows"), money_total(F.col("transaction_amount"), money_scale).alias("amount")
    )


def merchant_monthly_totals(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per month and merchant: rows, distinct cards and total amount."""
    return _month(df).groupBy("month", "merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("card_number").alias("cards"),
        money_total(F.col("transaction_amount"), money_scale).alias("total_spent"),
    )


def country_method_breakdown(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per month, card country and payment method as stored: rows and total amount."""
    return _month(df).groupBy("month", "card_country", "payment_method").agg(
        F.count(F.lit(1)).alias("rows"), money_total(F.col("transaction_amount"), money_scale).alias("total_spent")
    )


def fraud_rate_by_month(current: DataFrame) -> DataFrame:
    """Per month: rows, flagged rows, flagged rows with an alert, and the flagged share."""
    flagged = F.col("fraud_flag")
    return _month(current).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.count(F.when(flagged & F.col("fraud_alert_sent"), 1)).alias("alerted"),
        F.try_divide(F.count(F.when(flagged, 1)), F.count(flagged)).alias("fraud_rate"),
    )


def unsent_fraud_alerts(current: DataFrame) -> DataFrame:
    """Flagged transactions whose alert was not sent (false or NULL)."""
    unsent = F.col("fraud_flag") & ~F.coalesce(F.col("fraud_alert_sent"), F.lit(False))
    return current.where(F.col("transaction_id").isNotNull() & unsent).select(
        "transaction_id", "card_number", "transaction_date", "transaction_amount"
    )


def card_activity_span(df: DataFrame) -> DataFrame:
    """Per card: first and last transaction time, active calendar months and rows."""
    return df.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(
        F.min(F.col("transaction_date")).alias("first_seen"),
        F.max(F.col("transaction_date")).alias("last_seen"),
        F.count_distinct(month_index(F.col("transaction_date"))).alias("active_months"),
        F.count(F.lit(1)).alias("rows"),
    )


def pending_aging(current: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Transactions still pending more than ``days`` days before ``as_of``, with their age in whole days."""
    pending = F.lower(F.trim("transaction_status")) == "pending"
    old = F.col("transaction_date") < ntz(as_of - dt.timedelta(days=days))
    return current.where(F.col("transaction_id").isNotNull() & pending & old).select(
        "transaction_id",
        "card_number",
        "transaction_date",
        F.timestamp_diff("DAY", F.col("transaction_date"), ntz(as_of)).cast("int").alias("age_days"),
    )


def daily_transaction_totals(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per calendar day: rows, distinct cards and total amount."""
    return _dated(df).groupBy(F.to_date(F.col("transaction_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("card_number").alias("cards"),
        money_total(F.col("transaction_amount"), money_scale).alias("total_spent"),
    )


def month_card_type_rollup(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Totals per (month, card type), per month, and overall, with the level named."""
    rolled = _month(df).rollup("month", "card_type").agg(
        F.count(F.lit(1)).alias("rows"),
        money_total(F.col("transaction_amount"), money_scale).alias("total_spent"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "card_type", "rows", "total_spent")


def card_amount_outliers(current: DataFrame, min_amounts: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Transactions whose amount exceeds their card's mean by more than ``sigmas`` population deviations.

    Only cards with at least ``min_amounts`` amounts are judged. The per-card
    statistics are one row per card, joined back to the rows.
    """
    rows = current.where(F.col("transaction_id").isNotNull() & F.col("card_number").isNotNull())
    stats = (
        rows.groupBy("card_number")
        .agg(F.count(F.col("transaction_amount")).alias("_n"), F.avg(F.col("transaction_amount")).alias("card_mean"), F.stddev_pop(F.col("transaction_amount")).alias("card_stddev"))
        .where(F.col("_n") >= min_amounts)
    )
    stats = session.stored(stats, "card-amounts")
    return (
        rows.join(stats, "card_number")
        .where(F.col("transaction_amount") > F.col("card_mean") + F.lit(sigmas) * F.col("card_stddev"))
        .select("transaction_id", "card_number", "transaction_amount", "card_mean", "card_stddev")
    )


def expiry_date(expiry):
    """Last valid day of a card: 'yyyy-MM-dd' itself, or the end of the month of 'MM/yy' (year 2000+yy)."""
    text = F.trim(expiry)
    full = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    mm, yy = F.substring(text, 1, 2).cast("int"), F.substring(text, 4, 2).cast("int")
    short = F.when(
        text.rlike(r"^\d{2}/\d{2}$") & mm.between(1, 12), F.last_day(F.make_date(yy + 2000, mm, F.lit(1)))
    )
    return F.coalesce(full, short)


def expired_card_usage(df: DataFrame) -> DataFrame:
    """Transactions made after the end of their card's expiry day."""
    expires = expiry_date(F.col("card_expiry"))
    return (
        df.select("transaction_id", "card_number", "card_expiry", "transaction_date", expires.alias("expires_on"))
        .where(F.col("expires_on").isNotNull())
        .where(F.col("transaction_date") >= F.date_add("expires_on", 1).cast("timestamp_ntz"))
    )


def report_month_counts(df: DataFrame) -> DataFrame:
    """Per transaction year and month: all rows and rows whose status is exactly 'Completed'."""
    return _dated(df).groupBy(F.year(F.col("transaction_date")).cast("int").alias("year"), F.month(F.col("transaction_date")).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(F.when(F.col("transaction_status") == "Completed", 1)).alias("completed_rows"),
    )


def card_velocity(df: DataFrame, money_scale: int = 2) -> DataFrame:
    """Each current transaction with its card's number and amount of transactions in the 24 hours before it.

    Earlier rows have the same card number and a time from 24 hours before up to,
    not including, the row's own. Rows without id, card number or time are left out.

    A card with a large part of all rows would fill one task of a window over
    cards. Here a window covers one hour of one card. It holds the hour's rows and those of
    the same hour a day earlier: the sums of the 24 whole hours before are joined
    in, rows of this hour are added to them as they come, and rows of
    the day before are taken off as they become older than 24 hours.
    """
    date = F.col("transaction_date")
    current = dedupe_transactions(df).where(
        F.col("transaction_id").isNotNull() & F.col("card_number").isNotNull() & date.isNotNull()
    )
    second = F.extract(F.lit("SECOND"), date)
    rows = session.stored(
        current.select(
            "transaction_id", "card_number", "transaction_date", "fraud_flag",
            (F.datediff(date, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(date)).alias("hour"),
            ((F.minute(date) * 60 + second) * 1_000_000).cast("long").alias("at"),
            F.lit(1).alias("n"),
            F.coalesce(F.col("transaction_amount").cast(f"decimal(18,{money_scale})"), F.lit(0)).cast(f"decimal(18,{money_scale})").alias("amount"),
        ),
        "velocity-rows",
    )
    day_before = Window.partitionBy("card_number").orderBy("hour").rangeBetween(-24, -1)
    hours = rows.groupBy("card_number", "hour").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        "card_number", "hour", F.sum("n").over(day_before).alias("day_n"), F.sum("amount").over(day_before).alias("day_amount")
    )
    leaving = rows.select("card_number", (F.col("hour") + 24).alias("hour"), "at", (-F.col("n")).alias("n"), (-F.col("amount")).alias("amount"))
    earlier = Window.partitionBy("card_number", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    moving = rows.unionByName(leaving, allowMissingColumns=True).withColumns(
        {"moved_n": F.sum("n").over(earlier), "moved_amount": F.sum("amount").over(earlier)}
    )
    return moving.where(F.col("transaction_id").isNotNull()).join(hours, ["card_number", "hour"]).select(
        "transaction_id",
        "card_number",
        "transaction_date",
        (F.coalesce("day_n", F.lit(0)) + F.coalesce("moved_n", F.lit(0))).cast("long").alias("transactions_before"),
        (F.coalesce("day_amount", F.lit(0)) + F.coalesce("moved_amount", F.lit(0))).cast("double").alias("amount_before"),
        "fraud_flag",
    )
