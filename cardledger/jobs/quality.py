"""Data-quality jobs over the extracted source rows (``card_txn``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger import schema, session
from cardledger.jobs import read_table
from cardledger.operators import quality
from cardledger.operators.filters import derive_year_month
from cardledger.sources.files import read_partitioned, write_partitioned


def _tag_union(rule: str, tags: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT transaction_id, '{rule}' AS rule, '{name}' AS column_name FROM card_txn WHERE {cond}"
        for name, cond in tags
    ]
    return " UNION ALL ".join(parts)


# Reference SQL: NULLs in the sixteen NOT NULL columns.
CHECK_NOT_NULL_SQL = _tag_union("not_null", [(c, f"{c} IS NULL") for c in schema.NOT_NULL_COLUMNS])

# Reference SQL: card numbers whose UTF-8 length is not 16 bytes.
CHECK_CARD_LENGTH_SQL = (
    "SELECT transaction_id, 'card_length' AS rule, 'card_number' AS column_name FROM card_txn "
    "WHERE octet_length(encode(card_number)) <> 16"
)

# Reference SQL: text longer than its declared width.
CHECK_COLUMN_WIDTHS_SQL = _tag_union("width", [(c, f"length({c}) > {n}") for c, n in schema.WIDTHS.items()])

# Reference SQL: ids found on more than one row.
CHECK_PRIMARY_KEY_SQL = (
    "SELECT transaction_id, 'primary_key' AS rule, 'transaction_id' AS column_name, COUNT(*) AS occurrences "
    "FROM card_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1"
)

# Reference SQL: the validation summary.
VALIDATE_TRANSACTIONS_SQL = (
    "WITH v AS (" + CHECK_NOT_NULL_SQL + " UNION ALL " + CHECK_CARD_LENGTH_SQL + " UNION ALL "
    + CHECK_COLUMN_WIDTHS_SQL + " UNION ALL SELECT transaction_id, rule, column_name FROM (" + CHECK_PRIMARY_KEY_SQL + ")) "
    "SELECT rule, column_name, COUNT(*) AS violations, (SELECT COUNT(*) FROM card_txn) AS rows_checked "
    "FROM v GROUP BY rule, column_name"
)

_REASONS = (
    [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in schema.NOT_NULL_COLUMNS]
    + ["CASE WHEN octet_length(encode(card_number)) <> 16 THEN 'card_length:card_number' END"]
    + [f"CASE WHEN length({c}) > {n} THEN 'width:{c}' END" for c, n in schema.WIDTHS.items()]
)

# Reference SQL: every row with the rules it breaks.
QUARANTINE_INVALID_ROWS_SQL = (
    "SELECT " + ", ".join(schema.SOURCE_COLUMNS) + ", len(reasons) > 0 AS quarantined, reasons FROM ("
    "SELECT *, list_sort(list_distinct(list_filter([" + ", ".join(_REASONS) + "], lambda x: x IS NOT NULL))) AS reasons "
    "FROM card_txn)"
)

# Reference SQL: rows without an id numbered above the largest id.
ASSIGN_MISSING_IDS_SQL = (
    "SELECT * FROM card_txn WHERE transaction_id IS NOT NULL UNION ALL "
    "SELECT * REPLACE ((SELECT max(transaction_id) FROM card_txn) + row_number() OVER "
    "(ORDER BY created_at ASC NULLS LAST, transaction_date ASC NULLS FIRST, card_number ASC NULLS FIRST) AS transaction_id) "
    "FROM card_txn WHERE transaction_id IS NULL"
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NULL in a NOT NULL source column, one row per row and column."""
    return quality.check_not_null(read_table(spark, data_dir, "card_txn"))


def check_card_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose card number is not 16 bytes."""
    return quality.check_card_length(read_table(spark, data_dir, "card_txn"))


def check_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared width."""
    return quality.check_widths(read_table(spark, data_dir, "card_txn"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids found on more than one row."""
    return quality.check_primary_key(read_table(spark, data_dir, "card_txn"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule and column over the whole extract, with the rows checked.

    Every finding is raised as a warning for the load; a load that must stop
    on some rules passes them to ``quality.enforce`` (or to the month-end run).
    """
    summary = quality.validation_summary(read_table(spark, data_dir, "card_txn"))
    # At most one row per rule and column: computed once, warned about, returned as collected.
    findings = quality.enforce(summary, fail_rules=())
    return spark.createDataFrame(findings, summary.schema)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into clean rows and a quarantine with reasons; both written, read back together.

    One write files the rows under ``quarantined=false`` or ``quarantined=true``, each
    partitioned by year and month.
    """
    marked = derive_year_month(quality.quarantine(read_table(spark, data_dir, "card_txn")))
    base = session.new_run_dir(spark, "quarantine")
    write_partitioned(marked, base, partition_by=("quarantined", *schema.PARTITION_COLUMNS), rebalance=True)
    return read_partitioned(spark, base, marked.schema).select(*schema.SOURCE_COLUMNS, "quarantined", "reasons")


def assign_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without an id get new increasing ids above the largest existing one."""
    return quality.assign_ids(read_table(spark, data_dir, "card_txn"))
