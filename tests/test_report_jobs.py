"""Report jobs and their row-level steps against the reference SQL."""

import pytest

from cardledger.jobs import reports as jobs
from tests.compare import assert_matches_sql

CASES = [
    (jobs.report_completed_month, jobs.REPORT_COMPLETED_MONTH_SQL),
    (jobs.report_all_month, jobs.REPORT_ALL_MONTH_SQL),
    (jobs.masked_report_all_month, jobs.MASKED_REPORT_ALL_MONTH_SQL),
    (jobs.report_all_every_month, jobs.REPORT_ALL_EVERY_MONTH_SQL),
    (jobs.monthly_card_summary, jobs.MONTHLY_CARD_SUMMARY_SQL),
    (jobs.filter_period, jobs.FILTER_PERIOD_SQL),
    (jobs.filter_previous_month, jobs.FILTER_PREVIOUS_MONTH_SQL),
    (jobs.normalize_status, jobs.NORMALIZE_STATUS_SQL),
    (jobs.filter_completed, jobs.FILTER_COMPLETED_SQL),
    (jobs.filter_completed_ignore_case, jobs.FILTER_COMPLETED_IGNORE_CASE_SQL),
    (jobs.stamp_period, jobs.STAMP_PERIOD_SQL),
    (jobs.derive_year_month, jobs.DERIVE_YEAR_MONTH_SQL),
    (jobs.month_label, jobs.MONTH_LABEL_SQL),
    (jobs.previous_month_bounds, jobs.PREVIOUS_MONTH_BOUNDS_SQL),
    (jobs.card_usage, jobs.CARD_USAGE_SQL),
    (jobs.attach_card_usage, jobs.ATTACH_CARD_USAGE_SQL),
    (jobs.month_card_totals, jobs.MONTH_CARD_TOTALS_SQL),
    (jobs.order_by_spend, jobs.ORDER_BY_SPEND_SQL),
    (jobs.report_append_write, jobs.REPORT_APPEND_WRITE_SQL),
    (jobs.report_completed_every_month, jobs.REPORT_COMPLETED_EVERY_MONTH_SQL),
    (jobs.warehouse_month_report, jobs.WAREHOUSE_MONTH_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


def test_report_append_doubles_rows(spark, sf01):
    once = jobs.report_completed_month(spark, sf01)
    twice = jobs.report_append_write(spark, sf01)
    assert twice.count() == 2 * once.count()
    assert twice.distinct().count() == once.distinct().count()
