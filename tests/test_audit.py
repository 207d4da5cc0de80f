"""Reports as they stood at an earlier time, against the reference SQL and against replaying every moment."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cardledger import schema
from cardledger.jobs import changes as jobs
from cardledger.plans import audit
from tests.compare import assert_matches_sql


def test_job_matches_sql(spark, sf01):
    assert_matches_sql(jobs.report_as_known_on(spark, sf01), sf01, jobs.REPORT_AS_KNOWN_ON_SQL)


def test_one_version_holds_at_any_time(spark):
    rng = random.Random(5)
    days = [dt.datetime(2025, 1, d) for d in range(1, 9)]
    rows = [(rng.randrange(30), rng.choice([None, *days]), rng.choice([None, *days]), rng.choice(["Failed", "Pending", None])) for _ in range(120)]
    rows += rows[:10] + [(None, days[0], days[0], "Failed")]
    columns = ("transaction_id", "created_at", "updated_at", "transaction_status")
    table = [tuple(dict(zip(columns, r)).get(c) for c in schema.SOURCE_COLUMNS) for r in rows]
    found = audit.version_intervals(spark.createDataFrame(table, schema.source_schema())).select(*columns, "valid_from", "valid_to").collect()
    early = dt.datetime.min
    for now in [d + dt.timedelta(hours=h) for d in days for h in (-1, 0)]:
        expected = {}
        for key in {r[0] for r in rows} - {None}:
            known = [r for r in rows if r[0] == key and (r[1] or early) <= now]
            if due := [r for r in known if (r[2] or early) <= now]:
                expected[key] = max(due, key=lambda r: (r[2] or early, r[3] or "", r[1] or early))
            elif known:
                first = min(r[2] for r in known)
                expected[key] = max((r for r in known if r[2] == first), key=lambda r: (r[3] or "", r[1] or early))
        held = [tuple(r)[:4] for r in found if r.valid_from <= now < r.valid_to]
        assert sorted(map(str, held)) == sorted(map(str, expected.values())), now


def test_later_changes_alter_nothing(spark, sf001):
    source, feed, runs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("card_txn", "card_txn_changes", "report_runs"))
    run = runs.orderBy("requested_at").offset(10).limit(1)
    until = run.first().requested_at
    later = feed.where(F.col("received_at") > F.lit(until).cast("timestamp_ntz"))
    assert not later.isEmpty()
    with_all, without = audit.rows_as_known(source, feed, run), audit.rows_as_known(source, feed.subtract(later), run)
    assert with_all.exceptAll(without).isEmpty() and without.exceptAll(with_all).isEmpty() and not without.isEmpty()


def test_changes_come_to_the_rows(spark, sf001):
    source, feed, runs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("card_txn", "card_txn_changes", "report_runs"))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in names}
    try:
        for k in names:
            spark.conf.set(k, "-1")
        plan = audit.rows_as_known(source, feed, runs)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(transaction_id" in plan and "hashpartitioning(run_id" not in plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
