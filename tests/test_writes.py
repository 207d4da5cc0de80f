"""Write modes, skipped writes and reruns, on generated transactions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.functions.periods import Period
from cardledger.jobs.changes import merge_into_table
from cardledger.plans import month_end, reports
from cardledger.plans.ingest import ingest_month
from cardledger.sources import tables
from cardledger.sources.files import read_partitioned, write_if_rows
from tests import synth

DEC = dt.datetime(2025, 1, 15)
NOV = dt.datetime(2024, 12, 15)


@pytest.fixture(scope="module")
def source(spark):
    return synth.synth_transactions(spark, 2024, (10, 11, 12), 300, seed=5, n_cards=30).persist()


def _layout(spark):
    return month_end.Layout(session.unique_name("cards"), "transactions", session.new_run_dir(spark, "writes"))


def _months(spark, path):
    return sorted((r.year, r.month, r["count"]) for r in read_partitioned(spark, path).groupBy("year", "month").count().collect())


def test_month_end_run_and_rerun_after_each_step(spark, source):
    clean = _layout(spark)
    expected = {r.output: r.rows_written for r in month_end.month_end_run(spark, source, clean, DEC, money_scale=2)}
    assert expected["table"] == 300 and expected["all_report"] == 300
    for k in range(1, len(month_end.STEPS) + 1):
        layout = _layout(spark)
        month_end.month_end_run(spark, source, layout, DEC, steps=month_end.STEPS[:k], money_scale=2)
        month_end.month_end_run(spark, source, layout, DEC, money_scale=2)
        present = dict(month_end.rows_present(spark, layout, Period(2024, 12)))
        assert present == expected, k


def test_empty_period_writes_nothing(spark, source):
    layout = _layout(spark)
    results = month_end.month_end_run(spark, source, layout, dt.datetime(2023, 6, 1), money_scale=2)
    assert [(r.output, r.status) for r in results] == [
        ("table", "skipped"), ("completed_report", "skipped"), ("all_report", "skipped")
    ]


def test_only_pending_and_failed_writes_only_all_report(spark, source):
    layout = _layout(spark)
    rows = source.where("transaction_status != 'Completed'")
    status = {r.output: r.status for r in month_end.month_end_run(spark, rows, layout, DEC, money_scale=2)}
    assert status == {"table": "written", "completed_report": "skipped", "all_report": "written"}


def test_append_doubles_and_replace_keeps_other_months(spark, source):
    base = session.new_run_dir(spark, "report_modes")
    nov = reports.report_all(source, Period(2024, 11), 2)
    dec = reports.report_all(source, Period(2024, 12), 2)
    write_if_rows(nov, f"{base}/append", "all_report", "append")
    write_if_rows(nov, f"{base}/append", "all_report", "append")
    assert _months(spark, f"{base}/append") == [(2024, 11, 600)]
    for _ in range(2):
        write_if_rows(nov, f"{base}/replace", "all_report", "replace_period")
        write_if_rows(dec, f"{base}/replace", "all_report", "replace_period")
    assert _months(spark, f"{base}/replace") == [(2024, 11, 300), (2024, 12, 300)]


def test_load_modes(spark, source):
    base = session.new_run_dir(spark, "load_modes")
    whole = tables.provision_table(spark, session.unique_name("w"), "t", base)
    ingest_month(source, whole, NOV, "replace_table")
    ingest_month(source, whole, DEC, "replace_table")
    assert sorted({(r.year, r.month) for r in spark.table(whole).collect()}) == [(2024, 12)]
    kept = tables.provision_table(spark, session.unique_name("w"), "t", base)
    ingest_month(source, kept, NOV, "replace_period")
    ingest_month(source, kept, DEC, "replace_period")
    ingest_month(source, kept, DEC, "replace_period")
    counts = sorted((r.year, r.month, r["count"]) for r in spark.table(kept).groupBy("year", "month").count().collect())
    assert counts == [(2024, 11, 300), (2024, 12, 300)]
    result = ingest_month(source.limit(0), kept, DEC, "replace_period")
    assert result.status == "skipped" and spark.table(kept).count() == 600


def test_merge_empties_partitions_it_moves_rows_out_of(spark, source):
    base = session.new_run_dir(spark, "merge_moves")
    name = tables.provision_table(spark, session.unique_name("w"), "t", base)
    first = source.agg(F.min("transaction_id")).first()[0]
    one = source.where(F.col("transaction_id") == first).select(*schema.SOURCE_COLUMNS)
    # The row is filed under a wrong partition with a NULL month and an older version.
    old = one.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 1 DAY"))
    tables.insert_rows(old.withColumns({"year": F.lit(2024), "month": F.lit(None).cast("int")}), name, "append")
    tables.insert_rows(old.withColumn("transaction_id", F.lit(2).cast("bigint")).withColumns(
        {"year": F.lit(2023), "month": F.lit(3)}), name, "append")
    merge_into_table(spark, name, one)
    merge_into_table(spark, name, one)
    rows = sorted((r.transaction_id, r.year, r.month) for r in spark.table(name).collect())
    assert rows == [(2, 2023, 3), (first, 2024, 10)]


def test_validation_gate_stops_the_load(spark, source):
    from cardledger.operators.quality import ValidationFailed

    layout = _layout(spark)
    broken = source.withColumn("merchant_id", F.when(F.col("transaction_id") % 7 == 0, None).otherwise(F.col("merchant_id")))
    with pytest.raises(ValidationFailed):
        month_end.month_end_run(spark, broken, layout, DEC, money_scale=2, fail_rules=("not_null",))
    with pytest.warns(UserWarning):
        results = month_end.month_end_run(spark, broken, layout, DEC, money_scale=2, fail_rules=("primary_key",))
    assert results[0].status == "written"


def test_backfill_in_stretches_equals_run_by_run(spark, sf001):
    from cardledger.functions.periods import Period as P

    runs = spark.read.parquet(f"{sf001}/report_runs.parquet")
    txn = spark.read.parquet(f"{sf001}/card_txn.parquet")
    batched = _layout(spark)
    month_end.backfill_reports(spark, runs, txn, batched, money_scale=2)
    one_by_one = _layout(spark)
    for r in runs.orderBy("requested_at", "run_id").collect():
        period = P.before(r.as_of)
        write_if_rows(reports.report_completed(txn, period, 2), one_by_one.completed_path, "c", r["mode"])
        write_if_rows(reports.report_all(txn, period, 2), one_by_one.all_path, "a", r["mode"])
    for a, b in ((batched.completed_path, one_by_one.completed_path), (batched.all_path, one_by_one.all_path)):
        x = read_partitioned(spark, a).select(*schema.REPORT_COLUMNS)
        y = read_partitioned(spark, b).select(*schema.REPORT_COLUMNS)
        assert x.count() == y.count() and x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def test_recreated_table_does_not_show_old_rows(spark, source):
    base = session.new_run_dir(spark, "recreate")
    db = session.unique_name("w")
    name = tables.provision_table(spark, db, "t", base)
    ingest_month(source, name, DEC, "replace_period")
    tables.recreate_table(spark, db, "t", base)
    assert spark.table(name).count() == 0
    ingest_month(source, name, NOV, "append")
    assert sorted({(r.year, r.month) for r in spark.table(name).collect()}) == [(2024, 11)]
    ingest_month(source, name, DEC, "append")
    assert spark.table(name).count() == 600


def test_reload_writes_exactly_the_listed_months(spark, source):
    from cardledger.plans.ingest import reload_months

    path = session.new_run_dir(spark, "reload")
    months = spark.createDataFrame([(2024, 10), (2024, 12)], "year int, month int")
    reload_months(source, months, path)
    reload_months(source, months, path)
    assert _months(spark, path) == [(2024, 10, 300), (2024, 12, 300)]


def test_run_without_source_rows_leaves_reports_of_an_older_load(spark, source):
    layout = _layout(spark)
    month_end.month_end_run(spark, source, layout, DEC, money_scale=2)
    before = month_end.rows_present(spark, layout, Period(2024, 12))
    results = month_end.month_end_run(spark, source.limit(0), layout, DEC, money_scale=2)
    assert {r.status for r in results} == {"skipped"} and len(results) == 3
    assert month_end.rows_present(spark, layout, Period(2024, 12)) == before


def test_load_from_many_splits_writes_few_files(spark, source):
    layout = _layout(spark)
    tables.provision_table(spark, layout.db, layout.table, layout.root)
    result = ingest_month(source.repartition(50), layout.name, DEC)
    assert result.rows_written == 300
    assert len(spark.table(layout.name).inputFiles()) <= 2


def test_folder_never_written_reads_as_no_rows(spark):
    path = session.new_run_dir(spark, "nothing")
    assert read_partitioned(spark, path, schema.table_schema()).isEmpty()
