"""The source table's constraints, as data-quality queries.

The source enforces NOT NULL, text widths, a card-number length of 16 bytes
and a unique key row by row. Parquet tables enforce none of them, so each
rule is a query that returns its violations as
``(transaction_id, rule, column_name)``; all rules are checked in one scan.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.operators.ordering import with_position

VIOLATION_COLUMNS = ("transaction_id", "rule", "column_name")


def _violation_tags(df: DataFrame, tags: list[Column]) -> DataFrame:
    """One row per non-NULL tag of each input row: ``transaction_id``, then the tag."""
    return df.select(
        "transaction_id", F.explode(F.array_compact(F.array(*tags))).alias("_tag")
    )


def _not_null_tags() -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(c)) for c in schema.NOT_NULL_COLUMNS]


def _width_tags() -> list[Column]:
    return [F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in schema.WIDTHS.items()]


def _card_length_bad() -> Column:
    return F.octet_length(F.col("card_number")) != schema.CARD_NUMBER_LENGTH


def check_not_null(df: DataFrame) -> DataFrame:
    """One row per row and NOT NULL column holding NULL; empty strings pass."""
    return _violation_tags(df, _not_null_tags()).select(
        "transaction_id", F.lit("not_null").alias("rule"), F.col("_tag").alias("column_name")
    )


def check_card_length(df: DataFrame) -> DataFrame:
    """Rows whose card number is not 16 bytes long (UTF-8). Digits are not checked; NULL is left to NOT NULL."""
    return df.where(_card_length_bad()).select(
        "transaction_id", F.lit("card_length").alias("rule"), F.lit("card_number").alias("column_name")
    )


def check_widths(df: DataFrame) -> DataFrame:
    """One row per row and text column longer than its declared width in characters."""
    return _violation_tags(df, _width_tags()).select(
        "transaction_id", F.lit("width").alias("rule"), F.col("_tag").alias("column_name")
    )


def check_primary_key(df: DataFrame) -> DataFrame:
    """Each non-NULL transaction id found on two or more rows, with its number of rows."""
    return (
        df.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            "transaction_id",
            F.lit("primary_key").alias("rule"),
            F.lit("transaction_id").alias("column_name"),
            "occurrences",
        )
    )


def row_violations(df: DataFrame) -> DataFrame:
    """The row-level rules (NOT NULL, card length, widths) together, in one pass over the rows."""
    tags = (
        [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schema.NOT_NULL_COLUMNS]
        + [F.when(_card_length_bad(), F.lit("card_length:card_number"))]
        + [F.when(F.char_length(F.col(c)) > n, F.lit(f"width:{c}")) for c, n in schema.WIDTHS.items()]
    )
    parts = F.split(F.col("_tag"), ":")
    return _violation_tags(df, tags).select(
        "transaction_id", parts[0].alias("rule"), parts[1].alias("column_name")
    )


def validation_summary(df: DataFrame) -> DataFrame:
    """Violations per (rule, column_name) and the number of rows checked.

    A repeated id counts once. The row count is a scalar subquery, so no
    row is joined to the whole table.
    """
    per_rule = row_violations(df).groupBy("rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))
    keys = check_primary_key(df).groupBy("rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))
    rows_checked = df.select(F.count(F.lit(1))).scalar()
    return per_rule.unionByName(keys).select("rule", "column_name", "violations", rows_checked.alias("rows_checked"))


class ValidationFailed(RuntimeError):
    pass


def enforce(summary: DataFrame, fail_rules: tuple[str, ...] = ("not_null", "primary_key")) -> list[tuple]:
    """Raise when a rule in ``fail_rules`` has violations; warn about and return the other findings.

    The summary has one row per (rule, column), a size bounded by the schema.
    """
    findings = [tuple(r) for r in summary.collect()]
    failing = [f for f in findings if f[0] in fail_rules]
    if failing:
        raise ValidationFailed(f"load rejected: {failing}")
    for rule, column, violations, rows in findings:
        warnings.warn(f"{violations} of {rows} rows break {rule} on {column}", stacklevel=2)
    return findings


def quarantine(df: DataFrame) -> DataFrame:
    """Every row with ``reasons`` (sorted distinct 'rule:column' it breaks) and ``quarantined``.

    Repeated ids do not quarantine a row; that rule is a table-level check.
    """
    tags = (
        [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schema.NOT_NULL_COLUMNS]
        + [F.when(_card_length_bad(), F.lit("card_length:card_number"))]
        + [F.when(F.char_length(F.col(c)) > n, F.lit(f"width:{c}")) for c, n in schema.WIDTHS.items()]
    )
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*tags))))
    return df.select(*schema.SOURCE_COLUMNS, reasons.alias("reasons")).select(
        *schema.SOURCE_COLUMNS, (F.size("reasons") > 0).alias("quarantined"), "reasons"
    )


DEFAULTED = {
    "fraud_flag": lambda now: F.lit(False),
    "fraud_alert_sent": lambda now: F.lit(False),
    "created_at": lambda now: F.lit(now).cast("timestamp_ntz"),
    "updated_at": lambda now: F.lit(now).cast("timestamp_ntz"),
}


def apply_defaults(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill omitted columns with the source defaults: false for both flags, ``now`` for both times.

    Only columns missing from the frame are filled; an explicit NULL stays.
    The result has the 22 source columns in source order.
    """
    missing = [c for c in schema.SOURCE_COLUMNS if c not in df.columns]
    unknown = [c for c in missing if c not in DEFAULTED]
    if unknown:
        raise ValueError(f"columns without a default are missing: {unknown}")
    filled = df.withColumns({c: DEFAULTED[c](now).cast(schema.TYPES[c]) for c in missing})
    return filled.select(*schema.SOURCE_COLUMNS)


def assign_ids(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Give rows without a transaction id new ids M+1..M+k above the largest id M.

    Rows are numbered by ``order`` (by default created_at ascending with NULL
    last, then transaction_date, then card_number) with a distributed
    position, so no single task sees all of them. A hash of the whole row
    breaks the remaining ties, so many rows with equal keys still spread over
    range partitions. Rows with ids keep them.
    """
    order = order or [
        F.col("created_at").asc_nulls_last(),
        F.col("transaction_date").asc_nulls_first(),
        F.col("card_number").asc_nulls_first(),
    ]
    order = [*order, F.xxhash64(*schema.SOURCE_COLUMNS).asc()]
    top = df.select(F.coalesce(F.max("transaction_id"), F.lit(0)).alias("m")).first()["m"]
    missing = df.where(F.col("transaction_id").isNull())
    numbered = with_position(missing, order, "_pos").withColumn(
        "transaction_id", (F.lit(top) + F.col("_pos")).cast("bigint")
    )
    return df.where(F.col("transaction_id").isNotNull()).unionByName(numbered.drop("_pos")).select(*schema.SOURCE_COLUMNS)
