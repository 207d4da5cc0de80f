"""Load, table and month-end jobs.

``card_txn`` stands for the source database table, ``txn_warehouse`` for
the warehouse table as earlier loads left it, ``card_txn_csv`` for the
legacy system's CSV export (already split into text fields) and
``report_runs`` for the requested month-end runs. Every job that writes
uses its own fresh table and folders under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.functions.periods import Period
from cardledger.jobs import DEFAULT_AS_OF, MONEY_SCALE, read_table
from cardledger.jobs.sqltext import SOURCE_LIST, TABLE_LIST, in_month
from cardledger.operators.filters import derive_year_month
from cardledger.plans import month_end
from cardledger.plans.ingest import ingest_month
from cardledger.sources import tables, text_records
from cardledger.sources.files import read_csv, read_partitioned, write_csv, write_partitioned

SCAN_AS_OF = dt.datetime(2024, 2, 10)
REPLACE_AS_OF = dt.datetime(2024, 3, 15)

_IN_DEC = in_month("transaction_date", "2024-12-01 00:00:00", "2025-01-01 00:00:00")


def _sql_field(name: str) -> str:
    t = f"nullif(trim({name}), '')"
    dtype = schema.TYPES[name].simpleString()
    if dtype == "bigint":
        return f"CASE WHEN regexp_full_match({t}, '\\d+') THEN TRY_CAST({t} AS BIGINT) END"
    if dtype == "int":
        return f"CASE WHEN regexp_full_match({t}, '-?\\d+') THEN TRY_CAST({t} AS INTEGER) END"
    if dtype == "double":
        return f"CASE WHEN regexp_full_match({t}, '-?\\d+(\\.\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END"
    if dtype == "timestamp_ntz":
        return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")
    if dtype == "boolean":
        return f"CASE lower({t}) WHEN 'true' THEN true WHEN '1' THEN true WHEN 'false' THEN false WHEN '0' THEN false END"
    return t


_TYPED_BODY = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{_sql_field(c)} AS {c}" for c in schema.SOURCE_COLUMNS)
    + ", list_filter(["
    + ", ".join(
        f"CASE WHEN nullif(trim({c}), '') IS NOT NULL AND ({_sql_field(c)}) IS NULL THEN '{c}' END"
        for c in schema.SOURCE_COLUMNS
    )
    + "], lambda x: x IS NOT NULL) AS bad_fields FROM card_txn_csv"
)

# Reference SQL: the export's fields typed, with the names of fields that do not parse.
TYPED_INGEST_SQL = _TYPED_BODY

# Reference SQL: failing fields per file and column.
CSV_BAD_FIELD_COUNTS_SQL = (
    f"WITH t AS ({_TYPED_BODY}), f AS (SELECT source_file, COUNT(*) AS file_rows FROM t GROUP BY 1) "
    "SELECT source_file, column_name, COUNT(*) AS bad_fields, any_value(file_rows) AS file_rows "
    "FROM (SELECT source_file, unnest(bad_fields) AS column_name FROM t) JOIN f USING (source_file) GROUP BY 1, 2"
)

# Reference SQL: good export rows, first line per id, with their partition.
INGEST_CSV_EXPORT_SQL = (
    f"WITH t AS ({_TYPED_BODY}), g AS (SELECT * FROM t WHERE len(bad_fields) = 0 AND transaction_id IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_no) AS rn FROM g) "
    f"SELECT {SOURCE_LIST}, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month "
    "FROM r WHERE rn = 1"
)

# Reference SQL: the rows survive the CSV round trip unchanged.
EXPORT_TRANSACTIONS_CSV_SQL = f"SELECT {SOURCE_LIST} FROM card_txn"

# Reference SQL: January 2024 from its own partition.
TABLE_SCAN_PERIOD_SQL = (
    f"SELECT {TABLE_LIST} FROM txn_warehouse WHERE year = 2024 AND month = 1 AND "
    + in_month("transaction_date", "2024-01-01 00:00:00", "2024-02-01 00:00:00")
)

# Reference SQL: February 2024 replaced from the source, all else kept.
REPLACE_PERIOD_WRITE_SQL = (
    f"SELECT {TABLE_LIST} FROM txn_warehouse WHERE year IS DISTINCT FROM 2024 OR month IS DISTINCT FROM 2 "
    f"UNION ALL SELECT {SOURCE_LIST}, CAST(2024 AS INTEGER), CAST(2 AS INTEGER) FROM card_txn WHERE "
    + in_month("transaction_date", "2024-02-01 00:00:00", "2024-03-01 00:00:00")
)

# Reference SQL: December 2024's source rows filed under their period.
INGEST_MONTH_FROM_SOURCE_SQL = (
    f"SELECT {SOURCE_LIST}, CAST(2024 AS INTEGER) AS year, CAST(12 AS INTEGER) AS month FROM card_txn WHERE {_IN_DEC}"
)
INGEST_MONTH_REPLACE_TABLE_SQL = INGEST_MONTH_FROM_SOURCE_SQL

# Reference SQL: the recreated table's columns.
RECREATE_WAREHOUSE_TABLE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{f.name}', '{f.dataType.simpleString()}', {'true' if f.name in schema.PARTITION_COLUMNS else 'false'}, {i + 1}, 0)"
    for i, f in enumerate(schema.table_schema().fields)
) + ") AS t(column_name, data_type, is_partition, ordinal, row_count)"

_COUNTS = (
    f"SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE transaction_status = 'Completed') AS c FROM card_txn WHERE {_IN_DEC}"
)

# Reference SQL: rows written per output by December 2024's run.
MONTH_END_RUN_SQL = (
    f"WITH k AS ({_COUNTS}) SELECT o AS output, v AS rows_written, CASE WHEN v > 0 THEN 'written' ELSE 'skipped' END AS status "
    "FROM (SELECT 'table' AS o, n AS v FROM k UNION ALL SELECT 'completed_report', c FROM k "
    "UNION ALL SELECT 'all_report', n FROM k)"
)

# Reference SQL: rows each output holds after a restarted run.
MONTH_END_RERUN_AFTER_STOP_SQL = (
    f"WITH k AS ({_COUNTS}) SELECT 'table' AS output, n AS rows_present FROM k "
    "UNION ALL SELECT 'completed_report', c FROM k UNION ALL SELECT 'all_report', n FROM k"
)

_RUN_PERIODS = (
    "SELECT run_id, CAST(year(date_trunc('month', as_of) - INTERVAL 1 MONTH) AS INTEGER) AS period_year, "
    "CAST(month(date_trunc('month', as_of) - INTERVAL 1 MONTH) AS INTEGER) AS period_month FROM report_runs"
)
_MONTH_COUNTS = (
    "SELECT CAST(year(transaction_date) AS INTEGER) AS period_year, CAST(month(transaction_date) AS INTEGER) AS period_month, "
    "COUNT(*) AS a, COUNT(*) FILTER (WHERE transaction_status = 'Completed') AS c FROM card_txn "
    "WHERE transaction_date IS NOT NULL GROUP BY 1, 2"
)

# Reference SQL: rows per requested run.
BACKFILL_REPORT_RUNS_SQL = (
    f"SELECT r.run_id, r.period_year, r.period_month, coalesce(m.a, 0) AS all_rows, coalesce(m.c, 0) AS completed_rows, "
    "CASE WHEN coalesce(m.a, 0) > 0 THEN 'written' ELSE 'skipped' END AS status "
    f"FROM ({_RUN_PERIODS}) r LEFT JOIN ({_MONTH_COUNTS}) m USING (period_year, period_month)"
)

# Reference SQL: which outputs each requested run writes.
SKIP_EMPTY_WRITES_SQL = (
    "SELECT r.run_id, r.period_year, r.period_month, coalesce(m.a, 0) > 0 AS all_written, "
    f"coalesce(m.c, 0) > 0 AS completed_written FROM ({_RUN_PERIODS}) r LEFT JOIN ({_MONTH_COUNTS}) m "
    "USING (period_year, period_month)"
)


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV export's text fields bound to the 22-column schema, failing fields named."""
    return text_records.typed_ingest(read_table(spark, data_dir, "card_txn_csv"))


def csv_bad_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and column, fields that fail to parse."""
    return text_records.bad_field_counts(typed_ingest(spark, data_dir))


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export: quarantine bad rows, keep the first line per id, write by year and month.

    Quarantined rows are written with file, line and reasons to their own
    folder; good rows replace the periods they fall in, so a rerun replaces
    the same periods. Returns the written rows read back.
    """
    typed = text_records.typed_ingest(read_table(spark, data_dir, "card_txn_csv"))
    base = session.new_run_dir(spark, "csv_ingest")
    good, bad = text_records.split_records(typed)
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    rows = derive_year_month(text_records.first_per_id(good))
    write_partitioned(rows, f"{base}/transactions", "replace_period", rebalance=True)
    return read_partitioned(spark, f"{base}/transactions", schema.table_schema()).select(*schema.TABLE_COLUMNS)


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write card_txn as CSV with a header and read the files back with the fixed schema."""
    path = session.new_run_dir(spark, "csv_export")
    write_csv(read_table(spark, data_dir, "card_txn"), path)
    return read_csv(spark, path)


def _warehouse_copy(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = session.new_run_dir(spark, name)
    db = session.unique_name("warehouse")
    table = tables.import_snapshot(spark, read_table(spark, data_dir, "txn_warehouse"), db, "transactions", base)
    return table, base


def table_scan_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 from the partitioned warehouse table, reading only its partition."""
    table, _ = _warehouse_copy(spark, data_dir, "scan")
    return tables.scan_period(spark, table, Period.before(SCAN_AS_OF)).select(*schema.TABLE_COLUMNS)


def replace_period_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace February 2024 of a warehouse copy with the source rows; the whole table afterwards."""
    table, _ = _warehouse_copy(spark, data_dir, "replace_period")
    ingest_month(read_table(spark, data_dir, "card_txn"), table, REPLACE_AS_OF, "replace_period")
    return spark.table(table).select(*schema.TABLE_COLUMNS)


def recreate_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a filled warehouse table and create it again empty; its columns and row count."""
    table, base = _warehouse_copy(spark, data_dir, "recreate")
    db, name = table.split(".")
    tables.recreate_table(spark, db, name, base)
    count = spark.table(table).count()
    return tables.describe_table(spark, table).withColumn("row_count", F.lit(count).cast("bigint"))


def ingest_month_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load December 2024 from the source into a fresh table, replacing only that month; read it back."""
    base = session.new_run_dir(spark, "ingest")
    table = tables.provision_table(spark, session.unique_name("warehouse"), "transactions", base)
    ingest_month(read_table(spark, data_dir, "card_txn"), table, DEFAULT_AS_OF, "replace_period")
    return tables.scan_period(spark, table, Period.before(DEFAULT_AS_OF)).select(*schema.TABLE_COLUMNS)


def ingest_month_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole-table load: December 2024 replaces the whole warehouse copy; the table afterwards."""
    table, _ = _warehouse_copy(spark, data_dir, "replace_table")
    ingest_month(read_table(spark, data_dir, "card_txn"), table, DEFAULT_AS_OF, "replace_table")
    return spark.table(table).select(*schema.TABLE_COLUMNS)


def _layout(spark: SparkSession, name: str) -> month_end.Layout:
    return month_end.Layout(session.unique_name("cards"), "transactions", session.new_run_dir(spark, name))


def month_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-end run as of 2025-01-15: rows written per output, or skipped."""
    layout = _layout(spark, "month_end")
    results = month_end.month_end_run(spark, read_table(spark, data_dir, "card_txn"), layout, DEFAULT_AS_OF,
                                      money_scale=MONEY_SCALE)
    return spark.createDataFrame([(r.output, r.rows_written, r.status) for r in results],
                                 "output string, rows_written bigint, status string")


def month_end_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after the load, run again, then repeated once finished: rows present per output."""
    layout = _layout(spark, "month_end_rerun")
    source = read_table(spark, data_dir, "card_txn")
    month_end.month_end_run(spark, source, layout, DEFAULT_AS_OF, steps=("provision", "load"), money_scale=MONEY_SCALE)
    for _ in range(2):
        month_end.month_end_run(spark, source, layout, DEFAULT_AS_OF, money_scale=MONEY_SCALE)
    present = month_end.rows_present(spark, layout, Period.before(DEFAULT_AS_OF))
    return spark.createDataFrame(present, "output string, rows_present bigint")


def backfill_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports for every requested run in its mode; rows and status per run."""
    runs = read_table(spark, data_dir, "report_runs")
    source = read_table(spark, data_dir, "card_txn")
    return month_end.backfill_reports(spark, runs, source, _layout(spark, "backfill"), MONEY_SCALE)


def skip_empty_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested run, whether each report would be written or skipped as empty."""
    counts = month_end.run_counts(read_table(spark, data_dir, "report_runs"), read_table(spark, data_dir, "card_txn"))
    return counts.select(
        "run_id", "period_year", "period_month",
        (F.col("all_rows") > 0).alias("all_written"), (F.col("completed_rows") > 0).alias("completed_written"),
    )
