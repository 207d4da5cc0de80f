"""Jobs on the whole warehouse table: late months, repair, rebuild, publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.jobs import MONEY_SCALE, read_table
from cardledger.jobs.changes import FOLD_SQL, UPSERT_EXTRACT_INTO_WAREHOUSE_SQL
from cardledger.jobs.loads import INGEST_CSV_EXPORT_SQL
from cardledger.jobs.sqltext import SOURCE_LIST, TABLE_LIST
from cardledger.operators import changes, tokens
from cardledger.operators.filters import derive_year_month
from cardledger.plans import maintenance, month_end
from cardledger.sources import tables, text_records

PREVIOUS_RUN = dt.datetime(2024, 4, 1)
THIS_RUN = dt.datetime(2024, 5, 1)

_MONTH_OF_DATE = "CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month"

# Reference SQL: April 2024 and earlier months with rows created in April replaced from the source.
INGEST_MONTH_WITH_LATE_ROWS_SQL = (
    f"WITH s AS (SELECT {SOURCE_LIST}, {_MONTH_OF_DATE} FROM card_txn WHERE transaction_date < TIMESTAMP '2024-05-01'), "
    "m AS (SELECT DISTINCT year, month FROM s WHERE transaction_date >= TIMESTAMP '2024-04-01' "
    "OR (created_at >= TIMESTAMP '2024-04-01' AND created_at < TIMESTAMP '2024-05-01')) "
    f"SELECT {TABLE_LIST} FROM txn_warehouse w WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.year = w.year AND m.month = w.month) "
    f"UNION ALL SELECT {TABLE_LIST} FROM s SEMI JOIN m USING (year, month)"
)

# Reference SQL: every warehouse row once, filed under the month of its date.
REPAIR_WAREHOUSE_TABLE_SQL = f"SELECT *, {_MONTH_OF_DATE} FROM (SELECT DISTINCT {SOURCE_LIST} FROM txn_warehouse)"

# Reference SQL: merged warehouse and extract, then the export's new ids, then the change feed.
REBUILD_WAREHOUSE_FROM_ALL_SOURCES_SQL = (
    f"WITH u AS (SELECT {SOURCE_LIST} FROM ({UPSERT_EXTRACT_INTO_WAREHOUSE_SQL})), "
    f"x AS (SELECT {SOURCE_LIST} FROM ({INGEST_CSV_EXPORT_SQL})), "
    "s AS (SELECT * FROM u WHERE transaction_id IS NOT NULL UNION ALL SELECT x.* FROM x ANTI JOIN u USING (transaction_id)), "
    + FOLD_SQL
    + f"SELECT *, {_MONTH_OF_DATE} FROM (SELECT {SOURCE_LIST} FROM n WHERE NOT removed "
    "UNION ALL SELECT * FROM u WHERE transaction_id IS NULL)"
)


def _live_table(spark: SparkSession, data_dir: str, job: str) -> month_end.Layout:
    """A table that holds the stored warehouse rows as earlier loads left them."""
    layout = month_end.Layout(session.unique_name("warehouse"), "transactions", session.new_run_dir(spark, job))
    tables.import_snapshot(spark, read_table(spark, data_dir, "txn_warehouse"), layout.db, layout.table, layout.root)
    return layout


def ingest_month_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load April 2024 and the earlier months that received rows since the last run; the whole table afterwards.

    Both reports of the loaded months are written as well.
    """
    layout = _live_table(spark, data_dir, "late_months")
    month_end.run_with_late_months(spark, read_table(spark, data_dir, "card_txn"), layout, PREVIOUS_RUN, THIS_RUN, MONEY_SCALE)
    return spark.table(layout.name).select(*schema.TABLE_COLUMNS)


def repair_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove copies from the warehouse table, move misfiled rows to their month, merge small files; the table afterwards."""
    layout = _live_table(spark, data_dir, "repair")
    maintenance.repair_table(spark, layout.name)
    return spark.table(layout.name).select(*schema.TABLE_COLUMNS)


def rebuild_warehouse_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction table from earlier loads, the extract, the CSV export and the change feed.

    Rows of the export that do not parse and changes for unknown transactions
    are written beside the table for the teams that own them.
    """
    root = session.new_run_dir(spark, "rebuild")
    extract, feed = (read_table(spark, data_dir, name) for name in ("card_txn", "card_txn_changes"))
    # Filed by date first, copies in different partitions are equal and the merge keeps one.
    loaded = derive_year_month(read_table(spark, data_dir, "txn_warehouse"))
    merged, without_id = (part.select(*schema.SOURCE_COLUMNS) for part in changes.upsert_parts(extract, loaded))
    good, bad = text_records.split_records(text_records.typed_ingest(read_table(spark, data_dir, "card_txn_csv")))
    bad.write.parquet(f"{root}/quarantine")
    ids = extract.select("transaction_id").unionByName(loaded.select("transaction_id"))
    exported = text_records.first_per_id(good).join(ids, "transaction_id", "left_anti")
    changes.unknown_changes(ids.unionByName(good.select("transaction_id")), feed).write.parquet(f"{root}/unknown_changes")
    # Both parts lie by id and take their changes there, so the rows move again only to be filed by month.
    current = changes.apply_change_feed(merged, feed).unionByName(changes.apply_change_feed(exported, feed))
    rows = current.unionByName(without_id)
    name = tables.import_snapshot(spark, derive_year_month(rows), session.unique_name("warehouse"), "transactions", root)
    return spark.table(name).select(*schema.TABLE_COLUMNS)


def tokenize_card_numbers(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Publish the transactions with card numbers replaced by tokens of the secret key; the published table."""
    return session.stored(tokens.tokenize_card_numbers(read_table(spark, data_dir, "card_txn"), key), "published")
