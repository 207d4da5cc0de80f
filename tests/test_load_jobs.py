"""Load, table and month-end jobs against the reference SQL."""

import pytest

from cardledger.jobs import loads as jobs
from tests.compare import assert_matches_sql

CASES = [
    (jobs.typed_ingest, jobs.TYPED_INGEST_SQL),
    (jobs.csv_bad_field_counts, jobs.CSV_BAD_FIELD_COUNTS_SQL),
    (jobs.ingest_csv_export, jobs.INGEST_CSV_EXPORT_SQL),
    (jobs.export_transactions_csv, jobs.EXPORT_TRANSACTIONS_CSV_SQL),
    (jobs.table_scan_period, jobs.TABLE_SCAN_PERIOD_SQL),
    (jobs.replace_period_write, jobs.REPLACE_PERIOD_WRITE_SQL),
    (jobs.recreate_warehouse_table, jobs.RECREATE_WAREHOUSE_TABLE_SQL),
    (jobs.ingest_month_from_source, jobs.INGEST_MONTH_FROM_SOURCE_SQL),
    (jobs.ingest_month_replace_table, jobs.INGEST_MONTH_REPLACE_TABLE_SQL),
    (jobs.month_end_run, jobs.MONTH_END_RUN_SQL),
    (jobs.month_end_rerun_after_stop, jobs.MONTH_END_RERUN_AFTER_STOP_SQL),
    (jobs.backfill_report_runs, jobs.BACKFILL_REPORT_RUNS_SQL),
    (jobs.skip_empty_writes, jobs.SKIP_EMPTY_WRITES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)
