"""Monthly analytics jobs against the reference SQL."""

import pytest

from cardledger.jobs import analytics as jobs
from tests.compare import assert_matches_sql

CASES = [
    (jobs.late_rows_by_month, jobs.LATE_ROWS_BY_MONTH_SQL),
    (jobs.reload_late_months, jobs.RELOAD_LATE_MONTHS_SQL),
    (jobs.reconcile_source_to_warehouse, jobs.RECONCILE_SOURCE_TO_WAREHOUSE_SQL),
    (jobs.misfiled_partition_rows, jobs.MISFILED_PARTITION_ROWS_SQL),
    (jobs.partition_row_counts, jobs.PARTITION_ROW_COUNTS_SQL),
    (jobs.card_identity_conflicts, jobs.CARD_IDENTITY_CONFLICTS_SQL),
    (jobs.canonical_category_values, jobs.CANONICAL_CATEGORY_VALUES_SQL),
    (jobs.card_spend_trend, jobs.CARD_SPEND_TREND_SQL),
    (jobs.top_cards_per_month, jobs.TOP_CARDS_PER_MONTH_SQL),
    (jobs.status_mix_by_month, jobs.STATUS_MIX_BY_MONTH_SQL),
    (jobs.merchant_monthly_totals, jobs.MERCHANT_MONTHLY_TOTALS_SQL),
    (jobs.country_method_breakdown, jobs.COUNTRY_METHOD_BREAKDOWN_SQL),
    (jobs.fraud_rate_by_month, jobs.FRAUD_RATE_BY_MONTH_SQL),
    (jobs.unsent_fraud_alerts, jobs.UNSENT_FRAUD_ALERTS_SQL),
    (jobs.card_activity_span, jobs.CARD_ACTIVITY_SPAN_SQL),
    (jobs.pending_aging, jobs.PENDING_AGING_SQL),
    (jobs.daily_transaction_totals, jobs.DAILY_TRANSACTION_TOTALS_SQL),
    (jobs.month_card_type_rollup, jobs.MONTH_CARD_TYPE_ROLLUP_SQL),
    (jobs.card_amount_outliers, jobs.CARD_AMOUNT_OUTLIERS_SQL),
    (jobs.expired_card_usage, jobs.EXPIRED_CARD_USAGE_SQL),
    (jobs.heavy_merchants_by_month, jobs.HEAVY_MERCHANTS_BY_MONTH_SQL),
    (jobs.warehouse_duplicate_rows, jobs.WAREHOUSE_DUPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)
