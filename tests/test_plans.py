"""Plans: partition pruning, pushed filters and no Python evaluation."""

from cardledger import session
from cardledger.functions.periods import Period
from cardledger.jobs import analytics, reports
from cardledger.operators.filters import filter_months
from cardledger.plans.reports import report_all
from cardledger.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_scan_prunes_partitions(spark, sf001):
    base = session.new_run_dir(spark, "plan")
    name = tables.import_snapshot(spark, spark.read.parquet(f"{sf001}/txn_warehouse.parquet"), session.unique_name("w"),
                                  "transactions", base)
    plan = _plan(tables.scan_period(spark, name, Period(2024, 1)))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2024)" in plan
    assert "GreaterThanOrEqual(transaction_date" in plan


def test_report_range_is_pushed_to_parquet(spark, sf001):
    src = spark.read.parquet(f"{sf001}/card_txn.parquet")
    scan = _plan(report_all(src, Period(2024, 12)))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in scan


def test_no_python_evaluation_in_batch_jobs(spark, sf001):
    for job in (reports.report_all_month, reports.monthly_card_summary, analytics.card_spend_trend,
                analytics.top_cards_per_month, analytics.expired_card_usage, analytics.canonical_category_values):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_cards_limits_before_shuffle(spark, sf001):
    plan = _plan(analytics.top_cards_per_month(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_requested_months_are_pushed_as_ranges(spark, sf001):
    src = spark.read.parquet(f"{sf001}/card_txn.parquet")
    shown = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(shown)
    spark.conf.set(shown, 1000)  # by default a plan shows only the start of its filters
    try:
        plan = _plan(filter_months(src, [(2024, 12), (2025, 1), (2024, 3), (None, None)]))
    finally:
        spark.conf.set(shown, before)
    pushed = plan[plan.index("PushedFilters"):]
    assert "2024-03-01" in pushed and "2024-12-01" in pushed and "2025-02-01" in pushed
    assert "2025-01-01" not in pushed  # December and January are one range
