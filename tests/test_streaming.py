"""Streaming jobs on small arrival files written by the test.

All rows are generated for the test; each appended file is one arrival
batch, written one after another so that file times follow arrival order.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardledger import schema, session
from tests import synth
from cardledger.operators.changes import apply_change_feed
from cardledger.operators.usage import month_card_totals
from cardledger.streaming import alerts, ingest, lag, totals


@pytest.fixture(scope="module")
def rows(spark):
    return synth.synth_transactions(spark, 2024, (11, 12), 60, seed=9, n_cards=6).persist()


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_lands_each_row_once_across_restarts_and_replays(spark, rows):
    base = session.new_run_dir(spark, "t_ingest")
    folder, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    nov, dec = rows.where(F.month("transaction_date") == 11), rows.where(F.month("transaction_date") == 12)
    _arrive(nov, folder)
    ingest.ingest_available(spark, folder, table, ckpt)
    ingest.AppendNewRows(table)(nov, 0)  # a replay of the first batch adds nothing
    newer = dec.limit(5).withColumn("transaction_status", F.lit("Reversed"))
    _arrive(dec.unionByName(dec.limit(3)), folder)  # a batch with re-deliveries
    _arrive(newer, folder)  # new versions of five ids are kept
    ingest.ingest_available(spark, folder, table, ckpt)
    got = ingest.read_table_rows(spark, table)
    assert got.count() == rows.count() + 5
    assert got.select(*schema.SOURCE_COLUMNS).exceptAll(rows.unionByName(newer)).isEmpty()


def test_row_hashes_tell_null_positions_apart(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    hashed = df.select(*ingest.row_hashes(("a", "b"))).distinct()
    assert hashed.count() == 2


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_running_totals_take_late_rows(spark, rows, files_per_batch):
    base = session.new_run_dir(spark, "t_totals")
    folder = f"{base}/in"
    dec = rows.where(F.month("transaction_date") == 12)
    nov = rows.where(F.month("transaction_date") == 11)
    _arrive(dec, folder)
    _arrive(nov.limit(20), folder)
    totals.totals_available(spark, folder, f"{base}/out", f"{base}/ckpt", files_per_batch)
    _arrive(nov.subtract(nov.limit(20)), folder)  # late November rows after December
    totals.totals_available(spark, folder, f"{base}/out", f"{base}/ckpt", files_per_batch)
    want = month_card_totals(rows, money_scale=2)
    got = totals.read_totals(spark, f"{base}/out")
    assert _bag(got) == _bag(want)


def test_alert_queue_emits_each_id_once(spark, rows):
    base = session.new_run_dir(spark, "t_alerts")
    folder = f"{base}/in"
    flagged = rows.limit(10).withColumns({"fraud_flag": F.lit(True), "fraud_alert_sent": F.lit(None).cast("boolean")})
    later = flagged.withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "transaction_amount", F.lit(1.0)
    )
    _arrive(flagged, folder)
    alerts.alerts_available(spark, folder, f"{base}/q", f"{base}/ckpt")
    _arrive(later, folder)
    alerts.alerts_available(spark, folder, f"{base}/q", f"{base}/ckpt")
    queue = alerts.read_queue(spark, f"{base}/q")
    assert queue.count() == 10 == queue.select("transaction_id").distinct().count()
    assert queue.where(F.col("transaction_amount") == 1.0).isEmpty()
