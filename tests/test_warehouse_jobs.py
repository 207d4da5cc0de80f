"""Late months, repair, rebuild, restated reports, card activity and tokens."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.functions.periods import Period
from cardledger.jobs import analytics, changes, warehouse
from cardledger.operators import changes as change_operators
from cardledger.operators import tokens, usage
from cardledger.plans import maintenance, month_end, reports
from cardledger.sources import tables
from tests import synth
from tests.compare import assert_matches_sql

CASES = [
    (warehouse.ingest_month_with_late_rows, warehouse.INGEST_MONTH_WITH_LATE_ROWS_SQL),
    (warehouse.repair_warehouse_table, warehouse.REPAIR_WAREHOUSE_TABLE_SQL),
    (warehouse.rebuild_warehouse_from_all_sources, warehouse.REBUILD_WAREHOUSE_FROM_ALL_SOURCES_SQL),
    (changes.restate_reports_written, changes.RESTATE_REPORTS_WRITTEN_SQL),
    (analytics.card_velocity, analytics.CARD_VELOCITY_SQL),
]
# Made up for these tests.
KEY = b"a key made up for this test"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.fixture(scope="module")
def rows(spark):
    made = synth.synth_transactions(spark, 2024, (10, 11, 12), 40, seed=3, n_cards=5)
    return made.select(*schema.SOURCE_COLUMNS).withColumns(
        {"year": F.year("transaction_date").cast("int"), "month": F.month("transaction_date").cast("int")}
    ).persist()


def _table(spark, rows):
    return tables.import_snapshot(spark, rows, session.unique_name("w"), "t", session.new_run_dir(spark, "tables"))


def _ids(df):
    return sorted((r.transaction_id, r.year, r.month) for r in df.collect())


def _stop_at(monkeypatch, text):
    """Make the first statement that holds ``text`` fail once two of its kind have run."""
    from pyspark.sql import SparkSession

    run, seen = SparkSession.sql, []

    def sql(self, query, *args, **kwargs):
        if text in query:
            seen.append(query)
            if len(seen) == 2:
                raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "sql", sql)


@pytest.mark.parametrize("step", ["TBLPROPERTIES", "SET LOCATION"])
def test_repair_stopped_midway_loses_no_row(spark, rows, monkeypatch, step):
    expected = _ids(rows)
    # November's rows lie under October and December's without a month.
    filed = rows.withColumn("month", F.when(F.col("month") < 12, 10))
    name = _table(spark, filed.unionByName(filed.where("month = 10")))
    with monkeypatch.context() as patch:
        _stop_at(patch, step)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.repair_table(spark, name)
    maintenance.repair_table(spark, name)
    assert _ids(spark.table(name)) == expected
    assert maintenance.repair_table(spark, name) == 0
    assert maintenance.partitions_to_repair(spark.table(name)) == []


def test_repair_merges_small_files_and_leaves_good_partitions(spark, rows):
    name = _table(spark, rows.where("month = 10"))
    tables.insert_rows(rows.where("month = 11").repartition(6), name, "append")
    october = spark.table(name).where("month = 10").inputFiles()
    assert len(spark.table(name).where("month = 11").inputFiles()) > 1
    assert maintenance.repair_table(spark, name) == 40
    assert len(spark.table(name).where("month = 11").inputFiles()) == 1
    assert spark.table(name).where("month = 10").inputFiles() == october


def test_append_after_an_emptied_partition_shows_only_new_rows(spark, rows):
    undated = rows.withColumns({"year": F.lit(None).cast("int"), "month": F.lit(None).cast("int")})
    name = _table(spark, undated)
    tables.rewrite_partitions(spark, name, rows.limit(0), [(None, None)])
    assert spark.table(name).count() == 0
    tables.insert_rows(undated.where("transaction_id % 2 = 0"), name, "append")
    assert spark.table(name).count() == rows.where("transaction_id % 2 = 0").count()


def test_month_without_rows_loses_its_reports(spark, rows):
    layout = month_end.Layout("", "", session.new_run_dir(spark, "emptied"))
    month_end.rewrite_reports(rows, layout, [(2024, 10), (2024, 11)], 2)
    left = rows.where("month = 11").withColumn("transaction_status", F.lit("Pending"))
    for _ in range(2):
        month_end.rewrite_reports(left, layout, [(2024, 10), (2024, 11)], 2)
        held = {
            (path, r.year, r.month)
            for path in (layout.completed_path, layout.all_path)
            for r in spark.read.schema(schema.report_schema()).parquet(path).collect()
        }
        assert held == {(layout.all_path, 2024, 11)}


def test_late_months_can_be_loaded_again(spark, rows):
    layout = month_end.Layout(session.unique_name("w"), "t", session.new_run_dir(spark, "late"))
    tables.import_snapshot(spark, rows.where("month = 10").limit(5), layout.db, layout.table, layout.root)
    source = rows.drop("year", "month").withColumn("created_at", F.lit(dt.datetime(2024, 12, 5)).cast("timestamp_ntz"))
    for _ in range(2):
        months = month_end.run_with_late_months(
            spark, source, layout, dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1), 2
        )
        assert months == [(2024, 10), (2024, 11), (2024, 12)]
        assert _ids(spark.table(layout.name)) == _ids(rows)
        assert dict(month_end.rows_present(spark, layout, Period(2024, 10)))["all_report"] == 40


def test_tokens_keep_card_figures_and_hide_numbers(spark, sf01):
    df = spark.read.parquet(f"{sf01}/card_txn.parquet")
    published = warehouse.tokenize_card_numbers(spark, sf01, KEY)
    assert published.columns[0] == "card_token" and not {"card_number", "cvv_code"} & set(published.columns)
    figures = ["total_spent", "transaction_count", "avg_transaction_amount"]
    by_number = {r[0]: tuple(r[c] for c in figures) for r in usage.card_usage(df, money_scale=2).collect()}
    by_token = {r[0]: tuple(r[c] for c in figures) for r in usage.card_usage(published, "card_token", 2).collect()}
    expected = {n and hmac.new(KEY, n.encode(), hashlib.sha256).hexdigest(): f for n, f in by_number.items()}
    assert by_token == expected
    with pytest.raises(ValueError):
        tokens.tokenize_card_numbers(df, b"short")


def test_both_reports_are_written_from_rows_shuffled_once(spark, rows):
    sets = {"every": F.lit(True), "completed": F.col("transaction_status") == "Completed"}
    stored = reports.with_figures(rows, sets, 2)
    for completed in (True, False):
        report = reports.report_from_figures(stored, [(2024, 10), (2024, 11)], completed)
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
        expected = reports.reports_for_periods(rows, [(2024, 10), (2024, 11)], completed, 2)
        assert sorted(map(repr, report.collect())) == sorted(map(repr, expected.collect()))


def test_figures_of_large_groups_spread_over_tasks(spark):
    card = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 50) END AS card_number"
    df = spark.range(3000).selectExpr("id % 2 AS month", card, "id AS transaction_id", "id / 4D AS transaction_amount")
    odd = F.col("transaction_id") % 7 == 1
    got = usage.attach_usage_of_sets(df, ["month", "card_number"], {"every": F.lit(True), "odd": odd}, 2, large_group=100)
    for name, part in (("every", df), ("odd", df.where(odd))):
        expected = usage.card_usage(part.where("card_number IS NOT NULL"), ["month", "card_number"], 2)
        found = got.where("card_number IS NOT NULL").select("month", "card_number", f"{name}.total_spent", f"{name}.transaction_count", f"{name}.avg_transaction_amount")
        assert set(expected.collect()) <= set(found.collect())
    assert got.count() == 3000 and got.where("card_number IS NULL AND (every IS NOT NULL OR odd IS NOT NULL)").isEmpty()
    # So small partitions would be joined again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert got.where("card_number = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_changes_are_folded_once_for_months_and_reports(spark, sf001, monkeypatch):
    folds = []
    fold = change_operators.fold_changes
    monkeypatch.setattr(change_operators, "fold_changes", lambda *args: folds.append(1) or fold(*args))
    assert changes.restate_months_after_changes(spark, sf001).count() > 0
    assert len(folds) == 1


def test_merged_rows_take_changes_where_they_lie(spark, sf001):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in names}
    extract, held, feed = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("card_txn", "txn_warehouse", "card_txn_changes"))
    try:
        for k in names:
            spark.conf.set(k, "-1")
        merged, _ = change_operators.upsert_parts(extract, held)
        plan = change_operators.apply_change_feed(merged, feed)._jdf.queryExecution().executedPlan().toString()
        # The extract, the held rows, the ids and the changes each move once; the merged rows don't.
        assert plan.count("Exchange hashpartitioning(transaction_id") == 4
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
