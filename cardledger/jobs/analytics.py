"""Monthly analytics jobs over the source extract and the warehouse snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardledger import session
from cardledger.functions import categories
from cardledger.jobs import DEFAULT_AS_OF, MONEY_SCALE, read_table
from cardledger.jobs.changes import DEDUPE_TRANSACTIONS_SQL
from cardledger.jobs.sqltext import TABLE_LIST, total
from cardledger.operators import analytics, sketches
from cardledger.operators.changes import dedupe_transactions
from cardledger.plans.ingest import reload_months

PREVIOUS_RUN = dt.datetime(2025, 1, 1)
THIS_RUN = dt.datetime(2025, 2, 1)

_M = "strftime(transaction_date, '%Y-%m')"
_Y = "CAST(year(transaction_date) AS INTEGER)"
_MO = "CAST(month(transaction_date) AS INTEGER)"
_CURRENT = f"({DEDUPE_TRANSACTIONS_SQL})"

# Reference SQL: rows created after their month had closed.
LATE_ROWS_BY_MONTH_SQL = (
    f"SELECT {_Y} AS year, {_MO} AS month, COUNT(*) AS total_rows, "
    "COUNT(*) FILTER (WHERE created_at >= date_trunc('month', transaction_date) + INTERVAL 1 MONTH) AS late_rows "
    "FROM card_txn WHERE transaction_date IS NOT NULL GROUP BY 1, 2"
)

# Reference SQL: earlier months that received rows between the runs.
RELOAD_LATE_MONTHS_SQL = (
    f"SELECT {_Y} AS year, {_MO} AS month, COUNT(*) AS new_rows FROM card_txn "
    "WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-02-01' "
    "AND transaction_date < TIMESTAMP '2025-01-01' GROUP BY 1, 2"
)

# Reference SQL: source against warehouse per month.
RECONCILE_SOURCE_TO_WAREHOUSE_SQL = (
    f"WITH s AS (SELECT {_Y} AS year, {_MO} AS month, transaction_id, transaction_amount FROM card_txn "
    "WHERE transaction_date IS NOT NULL), "
    "w AS (SELECT year, month, transaction_id, transaction_amount FROM txn_warehouse WHERE year IS NOT NULL AND month IS NOT NULL), "
    f"sa AS (SELECT year, month, COUNT(*) AS n, {total()} AS amt FROM s GROUP BY 1, 2), "
    f"wa AS (SELECT year, month, COUNT(*) AS n, {total()} AS amt FROM w GROUP BY 1, 2), "
    "si AS (SELECT DISTINCT year, month, transaction_id FROM s WHERE transaction_id IS NOT NULL), "
    "wi AS (SELECT DISTINCT year, month, transaction_id FROM w WHERE transaction_id IS NOT NULL), "
    "mi AS (SELECT year, month, COUNT(*) AS n FROM (SELECT * FROM si EXCEPT SELECT * FROM wi) GROUP BY 1, 2), "
    "ex AS (SELECT year, month, COUNT(*) AS n FROM (SELECT * FROM wi EXCEPT SELECT * FROM si) GROUP BY 1, 2), "
    "k AS (SELECT year, month FROM sa UNION SELECT year, month FROM wa) "
    "SELECT k.year, k.month, coalesce(sa.n, 0) AS source_rows, coalesce(wa.n, 0) AS warehouse_rows, "
    "sa.amt AS source_amount, wa.amt AS warehouse_amount, coalesce(mi.n, 0) AS missing_in_warehouse, "
    "coalesce(ex.n, 0) AS extra_in_warehouse FROM k "
    "LEFT JOIN sa USING (year, month) LEFT JOIN wa USING (year, month) "
    "LEFT JOIN mi USING (year, month) LEFT JOIN ex USING (year, month)"
)

# Reference SQL: warehouse rows filed under another partition.
MISFILED_PARTITION_ROWS_SQL = (
    f"SELECT transaction_id, transaction_date, year, month, {_Y} AS expected_year, {_MO} AS expected_month "
    f"FROM txn_warehouse WHERE NOT (year IS NOT DISTINCT FROM {_Y} AND month IS NOT DISTINCT FROM {_MO})"
)

# Reference SQL: contents of each warehouse partition.
PARTITION_ROW_COUNTS_SQL = (
    "SELECT year, month, COUNT(*) AS rows, COUNT(DISTINCT transaction_id) AS distinct_ids, "
    "min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM txn_warehouse GROUP BY 1, 2"
)

# Reference SQL: partitions holding repeated copies of rows.
WAREHOUSE_DUPLICATE_ROWS_SQL = (
    "SELECT year, month, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS duplicate_copies "
    f"FROM (SELECT year, month, COUNT(*) AS n FROM txn_warehouse GROUP BY {TABLE_LIST}) "
    "GROUP BY year, month HAVING SUM(n) > COUNT(*)"
)

# Reference SQL: card ids with several card numbers.
CARD_IDENTITY_CONFLICTS_SQL = (
    "SELECT card_id, COUNT(DISTINCT card_number) AS distinct_numbers, list_sort(list(DISTINCT card_number)) AS numbers "
    "FROM card_txn WHERE card_id IS NOT NULL AND card_number IS NOT NULL GROUP BY card_id "
    "HAVING COUNT(DISTINCT card_number) > 1"
)

# Reference SQL: raw spellings and their canonical values.
CANONICAL_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {categories.canonical_sql(c, c)} AS canonical, COUNT(*) AS rows "
    f"FROM card_txn WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in analytics.CATEGORY_COLUMNS
)

# Reference SQL: each card's monthly total next to the previous month's.
CARD_SPEND_TREND_SQL = (
    f"WITH t AS (SELECT card_number, year(transaction_date) * 12 + month(transaction_date) - 1 AS idx, "
    f"{total()} AS total_spent FROM card_txn WHERE transaction_date IS NOT NULL AND card_number IS NOT NULL GROUP BY 1, 2) "
    "SELECT t.card_number, printf('%04d-%02d', t.idx // 12, t.idx % 12 + 1) AS month, t.total_spent, "
    "p.total_spent AS previous_total, t.total_spent - p.total_spent AS change "
    "FROM t LEFT JOIN t p ON p.card_number = t.card_number AND p.idx = t.idx - 1"
)

# Reference SQL: the ten biggest cards of each month.
TOP_CARDS_PER_MONTH_SQL = (
    f"WITH t AS (SELECT {_M} AS month, card_number, {total()} AS total_spent FROM card_txn "
    "WHERE transaction_date IS NOT NULL AND card_number IS NOT NULL GROUP BY 1, 2 HAVING total_spent IS NOT NULL), "
    "r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total_spent DESC, card_number) AS INTEGER) AS rank, "
    "card_number, total_spent FROM t) SELECT * FROM r WHERE rank <= 10"
)

# Reference SQL: rows and money per month and status.
STATUS_MIX_BY_MONTH_SQL = (
    f"SELECT {_M} AS month, upper(trim(transaction_status)) AS status, COUNT(*) AS rows, {total()} AS amount "
    "FROM card_txn WHERE transaction_date IS NOT NULL GROUP BY 1, 2"
)

# Reference SQL: per month and merchant.
MERCHANT_MONTHLY_TOTALS_SQL = (
    f"SELECT {_M} AS month, merchant_id, COUNT(*) AS rows, COUNT(DISTINCT card_number) AS cards, {total()} AS total_spent "
    "FROM card_txn WHERE transaction_date IS NOT NULL GROUP BY 1, 2"
)

# Reference SQL: per month, country and payment method.
COUNTRY_METHOD_BREAKDOWN_SQL = (
    f"SELECT {_M} AS month, card_country, payment_method, COUNT(*) AS rows, {total()} AS total_spent "
    "FROM card_txn WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3"
)

# Reference SQL: fraud share per month over current rows.
FRAUD_RATE_BY_MONTH_SQL = (
    f"SELECT {_M} AS month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE fraud_flag) AS flagged, "
    "COUNT(*) FILTER (WHERE fraud_flag AND fraud_alert_sent) AS alerted, "
    "COUNT(*) FILTER (WHERE fraud_flag) / NULLIF(COUNT(fraud_flag), 0) AS fraud_rate "
    f"FROM {_CURRENT} WHERE transaction_date IS NOT NULL GROUP BY 1"
)

# Reference SQL: flagged transactions without a sent alert.
UNSENT_FRAUD_ALERTS_SQL = (
    f"SELECT transaction_id, card_number, transaction_date, transaction_amount FROM {_CURRENT} "
    "WHERE transaction_id IS NOT NULL AND fraud_flag AND NOT coalesce(fraud_alert_sent, false)"
)

# Reference SQL: first and last use of each card.
CARD_ACTIVITY_SPAN_SQL = (
    "SELECT card_number, min(transaction_date) AS first_seen, max(transaction_date) AS last_seen, "
    f"COUNT(DISTINCT {_M}) AS active_months, COUNT(*) AS rows FROM card_txn WHERE card_number IS NOT NULL GROUP BY 1"
)

# Reference SQL: pending transactions older than a week on 2025-01-15.
PENDING_AGING_SQL = (
    "SELECT transaction_id, card_number, transaction_date, "
    "CAST(floor(epoch(TIMESTAMP '2025-01-15' - transaction_date) / 86400) AS INTEGER) AS age_days "
    f"FROM {_CURRENT} WHERE transaction_id IS NOT NULL AND lower(trim(transaction_status)) = 'pending' "
    "AND transaction_date < TIMESTAMP '2025-01-08'"
)

# Reference SQL: per calendar day.
DAILY_TRANSACTION_TOTALS_SQL = (
    "SELECT CAST(transaction_date AS DATE) AS day, COUNT(*) AS rows, COUNT(DISTINCT card_number) AS cards, "
    f"{total()} AS total_spent FROM card_txn WHERE transaction_date IS NOT NULL GROUP BY 1"
)

# Reference SQL: month and card type totals with subtotals.
MONTH_CARD_TYPE_ROLLUP_SQL = (
    "SELECT CASE grouping(month, card_type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'all' END AS level, "
    f"month, card_type, COUNT(*) AS rows, {total()} AS total_spent "
    f"FROM (SELECT {_M} AS month, card_type, transaction_amount FROM card_txn WHERE transaction_date IS NOT NULL) "
    "GROUP BY ROLLUP (month, card_type)"
)

# Reference SQL: amounts far above their card's usual amount.
CARD_AMOUNT_OUTLIERS_SQL = (
    f"WITH c AS (SELECT * FROM {_CURRENT} WHERE transaction_id IS NOT NULL AND card_number IS NOT NULL), "
    "s AS (SELECT card_number, avg(transaction_amount) AS card_mean, stddev_pop(transaction_amount) AS card_stddev "
    "FROM c GROUP BY 1 HAVING COUNT(transaction_amount) >= 10) "
    "SELECT c.transaction_id, c.card_number, c.transaction_amount, s.card_mean, s.card_stddev FROM c JOIN s USING (card_number) "
    "WHERE c.transaction_amount > s.card_mean + 3 * s.card_stddev"
)

_EXPIRES = (
    "CASE WHEN regexp_full_match(trim(card_expiry), '\\d{4}-\\d{2}-\\d{2}') "
    "THEN CAST(try_strptime(trim(card_expiry), '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(trim(card_expiry), '\\d{2}/\\d{2}') AND CAST(substr(trim(card_expiry), 1, 2) AS INTEGER) BETWEEN 1 AND 12 "
    "THEN last_day(make_date(2000 + CAST(substr(trim(card_expiry), 4, 2) AS INTEGER), CAST(substr(trim(card_expiry), 1, 2) AS INTEGER), 1)) END"
)

# Reference SQL: transactions after their card's expiry.
EXPIRED_CARD_USAGE_SQL = (
    f"SELECT * FROM (SELECT transaction_id, card_number, card_expiry, transaction_date, {_EXPIRES} AS expires_on FROM card_txn) "
    "WHERE expires_on IS NOT NULL AND transaction_date >= expires_on + INTERVAL 1 DAY"
)


# Reference SQL: merchants with at least two percent of a month's rows (exact counts).
HEAVY_MERCHANTS_BY_MONTH_SQL = (
    f"WITH r AS (SELECT {_M} AS month, merchant_id FROM card_txn WHERE transaction_date IS NOT NULL AND merchant_id IS NOT NULL), "
    "n AS (SELECT month, COUNT(*) AS n FROM r GROUP BY 1), c AS (SELECT month, merchant_id, COUNT(*) AS rows_estimate FROM r GROUP BY 1, 2) "
    "SELECT c.month, c.merchant_id, c.rows_estimate FROM c JOIN n USING (month) WHERE c.rows_estimate >= 0.02 * n.n"
)

# Reference SQL: each card's transactions and spending in the 24 hours before each transaction.
CARD_VELOCITY_SQL = (
    f"WITH c AS (SELECT * FROM {_CURRENT} WHERE transaction_id IS NOT NULL AND card_number IS NOT NULL AND transaction_date IS NOT NULL), "
    f"b AS (SELECT c.transaction_id, COUNT(*) AS n, {total('e.transaction_amount')} AS amount FROM c JOIN c e "
    "ON c.card_number = e.card_number AND e.transaction_date >= c.transaction_date - INTERVAL 24 HOUR "
    "AND e.transaction_date < c.transaction_date GROUP BY 1) "
    "SELECT c.transaction_id, c.card_number, c.transaction_date, coalesce(b.n, 0) AS transactions_before, "
    "coalesce(b.amount, 0) AS amount_before, c.fraud_flag FROM c LEFT JOIN b USING (transaction_id)"
)


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txn")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_transactions(_txn(spark, data_dir))


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction month, rows that reached the source after the month closed."""
    return analytics.late_rows_by_month(_txn(spark, data_dir))


def reload_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months before January 2025 that received rows during January 2025; each is reloaded.

    The listed months' partitions are rewritten from the source in one write
    into a fresh table folder.
    """
    source = _txn(spark, data_dir)
    months = analytics.late_months(source, PREVIOUS_RUN, THIS_RUN).persist()
    reload_months(source, months, session.new_run_dir(spark, "reloaded_months"))
    return months


def reconcile_source_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, source against warehouse: rows, amounts and ids missing on either side."""
    return analytics.reconcile(_txn(spark, data_dir), read_table(spark, data_dir, "txn_warehouse"), MONEY_SCALE)


def misfiled_partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows stored under a partition that does not match their date."""
    return analytics.misfiled_rows(read_table(spark, data_dir, "txn_warehouse"))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse partition: rows, distinct ids and the date range."""
    return analytics.partition_row_counts(read_table(spark, data_dir, "txn_warehouse"))


def warehouse_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse partitions holding rows written more than once, with the surplus copies."""
    return analytics.duplicate_rows(read_table(spark, data_dir, "txn_warehouse"))


def card_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card ids carrying more than one card number."""
    return analytics.card_identity_conflicts(_txn(spark, data_dir))


def canonical_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of status, type, method and country with its canonical value."""
    return analytics.canonical_category_values(_txn(spark, data_dir))


def card_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month, total spent against the previous calendar month."""
    return analytics.card_spend_trend(_txn(spark, data_dir), MONEY_SCALE)


def top_cards_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cards with the highest total spent in each month."""
    return analytics.top_cards_per_month(_txn(spark, data_dir), 10, MONEY_SCALE)


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money per month and normalised status."""
    return analytics.status_mix_by_month(_txn(spark, data_dir), MONEY_SCALE)


def merchant_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct cards and money per month and merchant."""
    return analytics.merchant_monthly_totals(_txn(spark, data_dir), MONEY_SCALE)


def country_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money per month, card country and payment method."""
    return analytics.country_method_breakdown(_txn(spark, data_dir), MONEY_SCALE)


def fraud_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share and alerts per month over current transaction versions."""
    return analytics.fraud_rate_by_month(_current(spark, data_dir))


def unsent_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flagged transactions whose alert was never sent."""
    return analytics.unsent_fraud_alerts(_current(spark, data_dir))


def card_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: first and last use, active months and rows."""
    return analytics.card_activity_span(_txn(spark, data_dir))


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions still pending a week before 2025-01-15, with their age in days."""
    return analytics.pending_aging(_current(spark, data_dir), DEFAULT_AS_OF)


def daily_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct cards and money per calendar day."""
    return analytics.daily_transaction_totals(_txn(spark, data_dir), MONEY_SCALE)


def month_card_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per month and card type, per month and overall."""
    return analytics.month_card_type_rollup(_txn(spark, data_dir), MONEY_SCALE)


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions far above their card's usual amount."""
    return analytics.card_amount_outliers(_current(spark, data_dir))


def expired_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions made after their card's expiry date."""
    return analytics.expired_card_usage(_txn(spark, data_dir))


def approx_distinct_cards_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards active in each month."""
    return sketches.approx_distinct_cards(_txn(spark, data_dir))


def approx_amount_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per month."""
    return sketches.approx_amount_quantiles(_txn(spark, data_dir))


def heavy_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants taking at least two percent of a month's transactions."""
    return sketches.heavy_merchants(_txn(spark, data_dir), 0.02)


def sample_transactions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of dated transactions."""
    return sketches.sample_by_month(_txn(spark, data_dir), 0.01, seed=42)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its card's activity in the 24 hours before it, as a fraud signal."""
    return analytics.card_velocity(_txn(spark, data_dir), MONEY_SCALE)
