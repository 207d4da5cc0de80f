"""Current-version jobs: de-duplication, merge into the warehouse, the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.jobs import MONEY_SCALE, read_table
from cardledger.jobs.sqltext import REPORT_REST, SOURCE_LIST, TABLE_LIST, average, qualified_list, total
from cardledger.operators import changes
from cardledger.operators.analytics import report_month_counts
from cardledger.plans import audit, month_end, reports
from cardledger.sources import tables
from cardledger.sources.files import read_partitioned

_TIE_ORDER = ", ".join(
    ["updated_at DESC NULLS LAST", "transaction_status DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in schema.SOURCE_COLUMNS if c not in ("transaction_id", "updated_at", "transaction_status")]
)

# Reference SQL: one current row per id; id-less rows once each.
DEDUPE_TRANSACTIONS_SQL = (
    f"SELECT {SOURCE_LIST} FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_TIE_ORDER}) AS rn "
    f"FROM card_txn WHERE transaction_id IS NOT NULL) WHERE rn = 1 "
    f"UNION ALL SELECT DISTINCT {SOURCE_LIST} FROM card_txn WHERE transaction_id IS NULL"
)

_START = f"(SELECT * FROM ({DEDUPE_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL)"

# Follows a common table expression s, the rows that the changes apply to; n holds them afterwards.
FOLD_SQL = (
    "c AS (SELECT DISTINCT ON (change_seq) * FROM card_txn_changes), "
    "a AS (SELECT c.* FROM c JOIN s ON c.transaction_id = s.transaction_id "
    "WHERE s.updated_at IS NULL OR c.updated_at > s.updated_at), "
    "g AS (SELECT transaction_id, bool_or(upper(trim(op)) = 'D') AS removed, max(updated_at) AS upd, "
    "last(transaction_status ORDER BY updated_at, change_seq) FILTER (WHERE transaction_status IS NOT NULL) AS st, "
    "last(fraud_flag ORDER BY updated_at, change_seq) FILTER (WHERE fraud_flag IS NOT NULL) AS ff, "
    "last(fraud_alert_sent ORDER BY updated_at, change_seq) FILTER (WHERE fraud_alert_sent IS NOT NULL) AS fa "
    "FROM a GROUP BY transaction_id), "
    "n AS (SELECT s.* REPLACE (coalesce(g.st, s.transaction_status) AS transaction_status, "
    "coalesce(g.ff, s.fraud_flag) AS fraud_flag, coalesce(g.fa, s.fraud_alert_sent) AS fraud_alert_sent, "
    "coalesce(g.upd, s.updated_at) AS updated_at), coalesce(g.removed, false) AS removed "
    "FROM s LEFT JOIN g ON s.transaction_id = g.transaction_id) "
)
_FOLD = "WITH s AS " + _START + ", " + FOLD_SQL

# Reference SQL: the current rows after the change feed.
APPLY_CHANGE_FEED_SQL = _FOLD + f"SELECT {SOURCE_LIST} FROM n WHERE NOT removed"

# Reference SQL: months whose contents the change feed alters.
RESTATE_MONTHS_AFTER_CHANGES_SQL = (
    _FOLD + "SELECT CAST(year(n.transaction_date) AS INTEGER) AS year, CAST(month(n.transaction_date) AS INTEGER) AS month, "
    "COUNT(*) AS changed_transactions, COUNT(*) FILTER (WHERE n.removed) AS removed_transactions "
    "FROM n JOIN s ON n.transaction_id = s.transaction_id "
    "WHERE n.removed OR n.transaction_status IS DISTINCT FROM s.transaction_status "
    "OR n.fraud_flag IS DISTINCT FROM s.fraud_flag OR n.fraud_alert_sent IS DISTINCT FROM s.fraud_alert_sent "
    "GROUP BY 1, 2"
)

_REPORTED = (
    f"SELECT {SOURCE_LIST}, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month "
    f"FROM ({APPLY_CHANGE_FEED_SQL})"
)

# Reference SQL: both reports of the months that the change feed alters.
RESTATE_REPORTS_WRITTEN_SQL = (
    f"WITH p AS ({RESTATE_MONTHS_AFTER_CHANGES_SQL}), t AS (SELECT q.* FROM ({_REPORTED}) q JOIN p ON q.year = p.year AND q.month = p.month), "
    "r AS (SELECT 'all_report' AS report, * FROM t UNION ALL "
    "SELECT 'completed_report' AS report, * FROM t WHERE transaction_status = 'Completed'), "
    f"u AS (SELECT report, year, month, card_number, {total()} AS total_spent, COUNT(*) AS transaction_count, "
    f"{average()} AS avg_transaction_amount FROM r GROUP BY ALL) "
    f"SELECT r.report, r.card_number, {qualified_list('r', REPORT_REST.split(', '))}, u.total_spent, u.transaction_count, "
    "u.avg_transaction_amount, r.year, r.month FROM (SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM r) r "
    "LEFT JOIN u ON r.report = u.report AND r.year = u.year AND r.month = u.month AND r.card_number = u.card_number"
)

# Reference SQL: both reports of each requested run, from the rows and changes known when it was requested.
REPORT_AS_KNOWN_ON_SQL = (
    "WITH q AS (SELECT run_id, requested_at AS t, date_trunc('month', as_of) - INTERVAL 1 MONTH AS m FROM report_runs), "
    "v AS (SELECT * FROM q JOIN card_txn c ON c.transaction_id IS NOT NULL AND (c.created_at IS NULL OR c.created_at <= q.t)), "
    "s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, transaction_id ORDER BY coalesce(updated_at > t, false), "
    f"CASE WHEN updated_at > t THEN updated_at END, {_TIE_ORDER}) AS k FROM v) WHERE k = 1), "
    "a AS (SELECT DISTINCT ON (s.run_id, c.change_seq) s.run_id, c.* FROM card_txn_changes c JOIN s ON c.transaction_id = s.transaction_id "
    "WHERE c.received_at <= s.t AND (s.updated_at IS NULL OR c.updated_at > s.updated_at)), "
    "g AS (SELECT run_id, transaction_id, bool_or(op = 'D') AS removed, max(updated_at) AS upd, "
    + ", ".join(
        f"last({c} ORDER BY updated_at, change_seq) FILTER (WHERE {c} IS NOT NULL) AS new_{c}"
        for c in ("transaction_status", "fraud_flag", "fraud_alert_sent")
    )
    + " FROM a GROUP BY ALL), "
    "n AS (SELECT s.* REPLACE (coalesce(new_transaction_status, transaction_status) AS transaction_status, "
    "coalesce(new_fraud_flag, fraud_flag) AS fraud_flag, coalesce(new_fraud_alert_sent, fraud_alert_sent) AS fraud_alert_sent, "
    "coalesce(upd, updated_at) AS updated_at) FROM s LEFT JOIN g USING (run_id, transaction_id) "
    "WHERE NOT coalesce(removed, false) AND date_trunc('month', transaction_date) = m), "
    "r AS (SELECT 'all_report' AS report, * FROM n UNION ALL SELECT 'completed_report' AS report, * FROM n WHERE transaction_status = 'Completed'), "
    f"u AS (SELECT run_id, report, card_number, {total()} AS total_spent, COUNT(*) AS transaction_count, "
    f"{average()} AS avg_transaction_amount FROM r GROUP BY ALL) "
    f"SELECT r.run_id, r.report, r.card_number, {qualified_list('r', REPORT_REST.split(', '))}, u.total_spent, u.transaction_count, "
    "u.avg_transaction_amount, CAST(year(r.m) AS INTEGER) AS year, CAST(month(r.m) AS INTEGER) AS month "
    "FROM (SELECT * REPLACE (upper(transaction_status) AS transaction_status) FROM r) r "
    "LEFT JOIN u ON r.run_id = u.run_id AND r.report = u.report AND r.card_number = u.card_number"
)

# Reference SQL: the warehouse after merging the extract.
UPSERT_EXTRACT_INTO_WAREHOUSE_SQL = (
    f"WITH e AS ({DEDUPE_TRANSACTIONS_SQL}), w AS (SELECT DISTINCT {TABLE_LIST} FROM txn_warehouse), "
    "j AS (SELECT e.transaction_id AS eid, w.transaction_id AS wid, e, w, "
    "(e.transaction_id IS NOT NULL AND (w.transaction_id IS NULL OR NOT coalesce(w.updated_at > e.updated_at, "
    "w.updated_at IS NOT NULL AND e.updated_at IS NULL))) AS ew "
    "FROM (SELECT * FROM e WHERE transaction_id IS NOT NULL) e FULL OUTER JOIN w ON e.transaction_id = w.transaction_id) "
    "SELECT " + ", ".join(f"CASE WHEN ew THEN e.{c} ELSE w.{c} END AS {c}" for c in schema.SOURCE_COLUMNS) + ", "
    "CAST(CASE WHEN ew THEN year(e.transaction_date) ELSE w.year END AS INTEGER) AS year, "
    "CAST(CASE WHEN ew THEN month(e.transaction_date) ELSE w.month END AS INTEGER) AS month FROM j "
    f"UNION ALL SELECT {SOURCE_LIST}, CAST(year(transaction_date) AS INTEGER), CAST(month(transaction_date) AS INTEGER) "
    "FROM e WHERE transaction_id IS NULL"
)


def _start(spark: SparkSession, data_dir: str) -> DataFrame:
    current = changes.dedupe_transactions(read_table(spark, data_dir, "card_txn"))
    return current.where(F.col("transaction_id").isNotNull())


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract reduced to one current row per transaction."""
    return changes.dedupe_transactions(read_table(spark, data_dir, "card_txn"))


def merge_into_table(spark: SparkSession, name: str, extract: DataFrame) -> int:
    """Merge an extract into a catalog table, reading and rewriting only the partitions it touches.

    A column-pruned scan of (id, year, month) over the whole table finds the
    partitions that hold an extract id or a repeated id (a retried append's
    copies); with the partitions the extract rows land in, these are the
    only ones whose full rows are read, merged and rewritten.
    """
    table = tables.current_rows(spark, name)
    keys = table.select("transaction_id", "year", "month")
    # Raw extract rows give a superset of the partitions its current versions touch.
    ids = extract.select("transaction_id", "transaction_date")
    holding = keys.join(ids.select("transaction_id").where(F.col("transaction_id").isNotNull()), "transaction_id", "left_semi")
    repeated = keys.groupBy("transaction_id", "year", "month").count().where(F.col("count") > 1)
    landing = ids.select(F.year("transaction_date").cast("int").alias("year"), F.month("transaction_date").cast("int").alias("month"))
    candidates = holding.select("year", "month").unionByName(repeated.select("year", "month")).unionByName(landing).distinct()
    candidates = candidates.persist()
    try:
        in_scope = tables.rows_in_partitions(table, candidates)
        return tables.rewrite_partitions(spark, name, changes.upsert(extract, in_scope), changes.affected_partitions)
    finally:
        candidates.unpersist()


def upsert_extract_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the de-duplicated extract into a copy of the warehouse table; the table afterwards.

    Newer versions replace older ones, new ids are inserted, and only the
    partitions that gain, lose or change rows are rewritten, so a rerun
    changes nothing.
    """
    base = session.new_run_dir(spark, "upsert")
    db = session.unique_name("warehouse")
    name = tables.import_snapshot(spark, read_table(spark, data_dir, "txn_warehouse"), db, "transactions", base)
    merge_into_table(spark, name, read_table(spark, data_dir, "card_txn"))
    return spark.table(name).select(*schema.TABLE_COLUMNS)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions after applying the source's change feed.

    Changes for unknown transactions are written to a findings folder for
    the source team.
    """
    source = read_table(spark, data_dir, "card_txn")
    feed = read_table(spark, data_dir, "card_txn_changes")
    # The current rows hold exactly the source's non-NULL ids, so the id column alone finds unknown changes.
    known = source.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    changes.unknown_changes(known, feed).write.mode("overwrite").parquet(session.new_run_dir(spark, "unknown_changes"))
    return changes.apply_change_feed(_start(spark, data_dir), feed)


def _changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows with the change feed applied and their values before it, stored: rows move by id once for all later steps."""
    feed = read_table(spark, data_dir, "card_txn_changes")
    return session.stored(changes.fold_changes(_start(spark, data_dir), feed), "changed-rows")


def restate_months_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose report contents change once the change feed is applied; their reports are rewritten.

    Both reports of every listed month are written again from the current
    rows, replacing only those months.
    """
    folded = _changed_rows(spark, data_dir)
    # One row per month.
    months = session.stored(changes.months_of_changed(folded), "changed-months")
    listed = [m for m in tables.partition_values(months) if None not in m]
    layout = month_end.Layout("", "", session.new_run_dir(spark, "restated_reports"))
    month_end.rewrite_reports(folded.where("NOT _removed").select(*schema.SOURCE_COLUMNS), layout, listed, MONEY_SCALE)
    return months


def restate_reports_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every month, apply the change feed, restate the months it alters in place; their rows afterwards.

    ``report`` names the report that a row belongs to.
    """
    layout = month_end.Layout("", "", session.new_run_dir(spark, "restated_reports"))
    folded = _changed_rows(spark, data_dir)
    # The feed changes no dates and no amounts, so the rows are brought to their cards and months once for both states.
    left = ~F.col("_removed")
    sets = {
        "every_before": F.lit(True), "completed_before": F.col("_old_transaction_status") == "Completed",
        "every": left, "completed": left & (F.col("transaction_status") == "Completed"),
    }
    rows = reports.with_figures(folded, sets, MONEY_SCALE)
    old = {c: F.col(f"_old_{c}") for c in (*changes.CHANGED_FIELDS, "updated_at")}
    before = rows.withColumns({**old, "every": F.col("every_before"), "completed": F.col("completed_before")})
    month_end.write_reports(before, layout, tables.partition_values(report_month_counts(before)))
    listed = [m for m in tables.partition_values(changes.months_of_changed(folded)) if None not in m]
    month_end.write_reports(rows.where(left), layout, listed)
    months = tables.partition_filter(listed)
    held = [
        read_partitioned(spark, path, schema.report_schema()).where(months).select(F.lit(report).alias("report"), *schema.REPORT_COLUMNS)
        for report, path in (("all_report", layout.all_path), ("completed_report", layout.completed_path))
    ]
    return held[0].unionByName(held[1])


def report_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports of every requested run as they stood when it was requested, whatever was restated since."""
    tables_read = (read_table(spark, data_dir, name) for name in ("card_txn", "card_txn_changes", "report_runs"))
    return audit.reports_as_known(*tables_read, money_scale=MONEY_SCALE)
