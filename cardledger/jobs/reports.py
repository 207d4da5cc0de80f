"""Monthly report jobs and the row-level steps they are made of.

``card_txn`` stands for the loaded warehouse table. The standard run is
as of 2025-01-15, so the period is December 2024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.functions import periods
from cardledger.functions.periods import Period
from cardledger.jobs import DEFAULT_AS_OF, MONEY_SCALE, read_table
from cardledger.jobs.sqltext import REPORT_REST, SOURCE_LIST, average, in_month, total
from cardledger.operators import filters, usage
from cardledger.plans import reports
from cardledger.sources import tables
from cardledger.sources.files import read_partitioned, write_if_rows, write_partitioned

PERIOD = Period.before(DEFAULT_AS_OF)
_IN_PERIOD = in_month("transaction_date", "2024-12-01 00:00:00", "2025-01-01 00:00:00")


def _usage_cte(rows: str, keys: str = "card_number") -> str:
    return (
        f"SELECT {keys}, {total()} AS total_spent, COUNT(transaction_id) AS transaction_count, "
        f"{average()} AS avg_transaction_amount FROM {rows} GROUP BY {keys}"
    )


def _report_select(rows: str, year: str, month: str, join_keys: str = "card_number") -> str:
    cond = " AND ".join(f"r.{k.strip()} = u.{k.strip()}" for k in join_keys.split(","))
    return (
        f"SELECT r.card_number, {', '.join('r.' + c for c in REPORT_REST.split(', '))}, "
        f"u.total_spent, u.transaction_count, u.avg_transaction_amount, "
        f"CAST({year} AS INTEGER) AS year, CAST({month} AS INTEGER) AS month "
        f"FROM {rows} r LEFT JOIN usage u ON {cond}"
    )


# Reference SQL: the completed report of December 2024.
REPORT_COMPLETED_MONTH_SQL = (
    f"WITH rows AS (SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM card_txn "
    f"WHERE {_IN_PERIOD} AND transaction_status = 'Completed'), "
    f"usage AS ({_usage_cte('rows')}) " + _report_select("rows", "2024", "12")
)

# Reference SQL: the all-transactions report of December 2024.
REPORT_ALL_MONTH_SQL = (
    f"WITH rows AS (SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM card_txn "
    f"WHERE {_IN_PERIOD}), "
    f"usage AS ({_usage_cte('rows')}) " + _report_select("rows", "2024", "12")
)

# Reference SQL: the all-transactions report of December 2024, masked.
MASKED_REPORT_ALL_MONTH_SQL = (
    "SELECT * REPLACE (CASE WHEN length(card_number) < 4 THEN card_number "
    "ELSE repeat('*', 12) || right(card_number, 4) END AS card_number, "
    "CAST(NULL AS VARCHAR) AS cvv_code) FROM (" + REPORT_ALL_MONTH_SQL + ")"
)

# Reference SQL: the all-transactions report of every month.
REPORT_ALL_EVERY_MONTH_SQL = (
    "WITH rows AS (SELECT * REPLACE (upper(transaction_status) AS transaction_status), "
    "CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month "
    "FROM card_txn WHERE transaction_date IS NOT NULL), "
    "usage AS (" + _usage_cte("rows", "year, month, card_number") + ") "
    "SELECT r.card_number, " + ", ".join("r." + c for c in REPORT_REST.split(", ")) + ", "
    "u.total_spent, u.transaction_count, u.avg_transaction_amount, r.year, r.month "
    "FROM rows r LEFT JOIN usage u ON r.year = u.year AND r.month = u.month AND r.card_number = u.card_number"
)

# Reference SQL: the completed report written twice.
REPORT_APPEND_WRITE_SQL = (
    f"SELECT * FROM ({REPORT_COMPLETED_MONTH_SQL}) UNION ALL SELECT * FROM ({REPORT_COMPLETED_MONTH_SQL})"
)

# Reference SQL: one row per card of December 2024 with its place by spend.
MONTHLY_CARD_SUMMARY_SQL = (
    "WITH t AS (SELECT '2024-12' AS month, card_number, COUNT(transaction_id) AS total_transactions, "
    f"{total()} AS total_spent, {average()} AS avg_transaction_amount FROM card_txn "
    f"WHERE {_IN_PERIOD} GROUP BY card_number) "
    "SELECT *, CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, card_number ASC NULLS FIRST) "
    "AS INTEGER) AS position FROM t"
)

# Reference SQL: the card_txn rows of December 2024.
FILTER_PERIOD_SQL = f"SELECT {SOURCE_LIST} FROM card_txn WHERE {_IN_PERIOD}"
FILTER_PREVIOUS_MONTH_SQL = FILTER_PERIOD_SQL

# Reference SQL: statuses upper-cased in place.
NORMALIZE_STATUS_SQL = "SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM card_txn"

# Reference SQL: exact 'Completed' rows, shown upper-cased.
FILTER_COMPLETED_SQL = (
    "SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM card_txn "
    "WHERE transaction_status = 'Completed'"
)

# Reference SQL: 'Completed' in any letter case, shown upper-cased.
FILTER_COMPLETED_IGNORE_CASE_SQL = (
    "SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM card_txn "
    "WHERE lower(transaction_status) = 'completed'"
)

# Reference SQL: every warehouse row stamped with year 2024, month 12.
STAMP_PERIOD_SQL = f"SELECT {SOURCE_LIST}, CAST(2024 AS INTEGER) AS year, CAST(12 AS INTEGER) AS month FROM txn_warehouse"

# Reference SQL: year and month derived from the transaction date.
DERIVE_YEAR_MONTH_SQL = (
    f"SELECT {SOURCE_LIST}, CAST(year(transaction_date) AS INTEGER) AS year, "
    "CAST(month(transaction_date) AS INTEGER) AS month FROM card_txn"
)

# Reference SQL: 'yyyy-MM' labels.
MONTH_LABEL_SQL = "SELECT transaction_id, transaction_date, strftime(transaction_date, '%Y-%m') AS month_label FROM card_txn"

# Reference SQL: bounds of the month before each as-of time.
PREVIOUS_MONTH_BOUNDS_SQL = (
    "SELECT run_id, CAST(year(date_trunc('month', as_of) - INTERVAL 1 MONTH) AS INTEGER) AS period_year, "
    "CAST(month(date_trunc('month', as_of) - INTERVAL 1 MONTH) AS INTEGER) AS period_month, "
    "CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS TIMESTAMP) AS period_start, "
    "CAST(date_trunc('month', as_of) AS TIMESTAMP) AS period_end FROM report_runs"
)

# Reference SQL: per-card figures over every row.
CARD_USAGE_SQL = _usage_cte("card_txn")

# Reference SQL: every row with its card's figures over every row.
ATTACH_CARD_USAGE_SQL = (
    f"WITH usage AS ({_usage_cte('card_txn')}) "
    "SELECT r.card_number, " + ", ".join("r." + c for c in REPORT_REST.split(", ")) + ", "
    "u.total_spent, u.transaction_count, u.avg_transaction_amount "
    "FROM card_txn r LEFT JOIN usage u ON r.card_number = u.card_number"
)

# Reference SQL: per month label and card.
MONTH_CARD_TOTALS_SQL = (
    "SELECT strftime(transaction_date, '%Y-%m') AS month, card_number, COUNT(transaction_id) AS total_transactions, "
    f"{total()} AS total_spent, {average()} AS avg_transaction_amount FROM card_txn "
    "GROUP BY strftime(transaction_date, '%Y-%m'), card_number"
)

# Reference SQL: month-and-card totals with their place by spend.
ORDER_BY_SPEND_SQL = (
    f"WITH t AS ({MONTH_CARD_TOTALS_SQL}) SELECT *, row_number() OVER (ORDER BY total_spent DESC NULLS LAST, "
    "month ASC NULLS FIRST, card_number ASC NULLS FIRST) AS position FROM t"
)


def report_completed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write December 2024's completed report to a fresh folder and read it back.

    Rows whose status is exactly 'Completed', status shown upper-cased, each
    with its card's figures over the completed rows. The write replaces only
    the period and is skipped when no row is kept.
    """
    report = reports.report_completed(read_table(spark, data_dir, "card_txn"), PERIOD, MONEY_SCALE)
    path = session.new_run_dir(spark, "completed_transactions")
    result = write_if_rows(report, path, "completed_report")
    if result.status == "skipped":
        return report
    return filters.filter_period(read_partitioned(spark, path), PERIOD).select(*schema.REPORT_COLUMNS)


def report_all_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write December 2024's all-transactions report to a fresh folder and read it back."""
    report = reports.report_all(read_table(spark, data_dir, "card_txn"), PERIOD, MONEY_SCALE)
    path = session.new_run_dir(spark, "all_transactions")
    result = write_if_rows(report, path, "all_report")
    if result.status == "skipped":
        return report
    return filters.filter_period(read_partitioned(spark, path), PERIOD).select(*schema.REPORT_COLUMNS)


def masked_report_all_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2024's all-transactions report with the card number masked and no CVV, as written."""
    report = reports.mask_report(reports.report_all(read_table(spark, data_dir, "card_txn"), PERIOD, MONEY_SCALE))
    path = session.new_run_dir(spark, "all_transactions_masked")
    result = write_if_rows(report, path, "all_report")
    if result.status == "skipped":
        return report
    return read_partitioned(spark, path).select(*schema.REPORT_COLUMNS)


def report_all_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the all-transactions report of every month in one job and read it back.

    Every period present is replaced; periods without rows are untouched.
    """
    report = reports.report_all_every_month(read_table(spark, data_dir, "card_txn"), MONEY_SCALE)
    path = session.new_run_dir(spark, "all_transactions_backfill")
    write_partitioned(report, path, "replace_period", rebalance=True)
    return read_partitioned(spark, path).select(*schema.REPORT_COLUMNS)


def report_append_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completed report appended twice to an empty folder, read back: every row twice."""
    report = reports.report_completed(read_table(spark, data_dir, "card_txn"), PERIOD, MONEY_SCALE)
    path = session.new_run_dir(spark, "completed_transactions_append")
    for _ in range(2):
        write_if_rows(report, path, "completed_report", mode="append")
    return read_partitioned(spark, path, report.schema).select(*schema.REPORT_COLUMNS)


def monthly_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card of December 2024, any status, with its place by spend."""
    return reports.monthly_card_summary(read_table(spark, data_dir, "card_txn"), PERIOD, MONEY_SCALE)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn rows dated in December 2024."""
    return filters.filter_period(read_table(spark, data_dir, "card_txn"), Period(2024, 12))


def filter_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn rows of the month before 2025-01-15."""
    return filters.filter_previous_month(read_table(spark, data_dir, "card_txn"), DEFAULT_AS_OF)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn with statuses upper-cased."""
    return filters.normalize_status(read_table(spark, data_dir, "card_txn"))


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn rows whose status is exactly 'Completed', upper-cased."""
    return filters.filter_completed(read_table(spark, data_dir, "card_txn"))


def filter_completed_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn rows whose status is 'Completed' in any letter case, upper-cased."""
    return filters.filter_completed(read_table(spark, data_dir, "card_txn"), ignore_case=True)


def stamp_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows restamped as year 2024, month 12."""
    df = read_table(spark, data_dir, "txn_warehouse").select(*schema.SOURCE_COLUMNS, "year", "month")
    return filters.stamp_period(df, Period(2024, 12))


def derive_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn with year and month of each transaction date."""
    return filters.derive_year_month(read_table(spark, data_dir, "card_txn"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's month as 'yyyy-MM'."""
    df = read_table(spark, data_dir, "card_txn")
    return df.select("transaction_id", "transaction_date", periods.month_label(F.col("transaction_date")).alias("month_label"))


def previous_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested run, the bounds of the month before its as-of time."""
    runs = read_table(spark, data_dir, "report_runs")
    return runs.select("run_id", periods.previous_month_bounds(F.col("as_of")).alias("b")).select("run_id", "b.*")


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card figures over every card_txn row."""
    return usage.card_usage(read_table(spark, data_dir, "card_txn"), money_scale=MONEY_SCALE)


def attach_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card_txn row with its card's figures over every row."""
    return usage.attach_card_usage(read_table(spark, data_dir, "card_txn"), money_scale=MONEY_SCALE)


def month_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and card figures over every card_txn row."""
    return usage.month_card_totals(read_table(spark, data_dir, "card_txn"), MONEY_SCALE)


def order_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-and-card totals in order of spend with their position."""
    return usage.order_by_spend(usage.month_card_totals(read_table(spark, data_dir, "card_txn"), MONEY_SCALE))


# Reference SQL: the completed report of every month.
REPORT_COMPLETED_EVERY_MONTH_SQL = (
    "WITH rows AS (SELECT * REPLACE (upper(transaction_status) AS transaction_status), "
    "CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month "
    "FROM card_txn WHERE transaction_date IS NOT NULL AND transaction_status = 'Completed'), "
    "usage AS (" + _usage_cte("rows", "year, month, card_number") + ") "
    "SELECT r.card_number, " + ", ".join("r." + c for c in REPORT_REST.split(", ")) + ", "
    "u.total_spent, u.transaction_count, u.avg_transaction_amount, r.year, r.month "
    "FROM rows r LEFT JOIN usage u ON r.year = u.year AND r.month = u.month AND r.card_number = u.card_number"
)

_WAREHOUSE_JAN = (
    "(SELECT * EXCLUDE (year, month) FROM txn_warehouse WHERE year = 2024 AND month = 1 AND "
    + in_month("transaction_date", "2024-01-01 00:00:00", "2024-02-01 00:00:00") + ")"
)

# Reference SQL: January 2024's all-transactions report from the warehouse table.
WAREHOUSE_MONTH_REPORT_SQL = (
    f"WITH rows AS (SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM {_WAREHOUSE_JAN}), "
    f"usage AS ({_usage_cte('rows')}) " + _report_select("rows", "2024", "1")
)


def report_completed_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the completed report of every month in one job and read it back."""
    df = read_table(spark, data_dir, "card_txn")
    periods = tables.partition_values(filters.derive_year_month(df.select("transaction_date").where(F.col("transaction_date").isNotNull())))
    report = reports.reports_for_periods(df, periods, completed=True, money_scale=MONEY_SCALE)
    path = session.new_run_dir(spark, "completed_transactions_backfill")
    write_partitioned(report, path, "replace_period", rebalance=True)
    return read_partitioned(spark, path).select(*schema.REPORT_COLUMNS)


def warehouse_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024's all-transactions report read from the partitioned warehouse table.

    The warehouse snapshot is filed as a catalog table; the report scans only
    the period's partition, then drops rows whose date lies outside it.
    """
    base = session.new_run_dir(spark, "warehouse_report")
    name = tables.import_snapshot(
        spark, read_table(spark, data_dir, "txn_warehouse"), session.unique_name("warehouse"), "transactions", base
    )
    period = Period(2024, 1)
    return reports.report_all(tables.scan_period(spark, name, period), period, MONEY_SCALE)
