"""Hot cards are split, samples don't depend on file splits, and merges leave one version of an id."""

import datetime as dt

from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.jobs import analytics, changes
from cardledger.operators import usage
from cardledger.sources import tables


def test_rows_of_a_hot_card_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        number = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        rows = spark.range(0, 40_000, 1, 16).select(number.alias("card_number"), F.col("id").alias("transaction_id"), F.lit(1.0).alias("transaction_amount"))
        joined = usage.attach_card_usage(rows)
        hot = [r for r in joined.collect() if r.card_number == "hot"]
        assert len(hot) == 20_000 and {r.transaction_count for r in hot} == {20_000}
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_sample_is_equal_under_other_split_sizes(spark, sf01):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        found = []
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(map(repr, analytics.sample_transactions_by_month(spark, sf01).collect())))
        assert found[0] and found[0] == found[1]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_merge_replaces_all_versions_of_an_id(spark):
    # Transactions made up for this test: two stored versions of id 1, one of them in another month.
    def row(id_, updated, month):
        return {"transaction_id": id_, "updated_at": dt.datetime(2024, 5, updated), "transaction_date": dt.datetime(2024, month, 3), "transaction_amount": float(updated)}

    def frame(rows):
        kind = schema.source_schema()
        return spark.createDataFrame([tuple(r.get(f.name) for f in kind) for r in rows], kind)

    held = frame([row(1, 1, 3), row(1, 2, 4), row(2, 1, 3), row(2, 2, 3)])
    held = held.withColumn("year", F.year("transaction_date").cast("int")).withColumn("month", F.month("transaction_date").cast("int"))
    name = tables.import_snapshot(spark, held, session.unique_name("versions"), "transactions", session.new_run_dir(spark, "versions"))
    for _ in range(2):
        changes.merge_into_table(spark, name, frame([row(1, 9, 4)]))
        stored = sorted((r.transaction_id, r.updated_at.day, r.month) for r in spark.table(name).collect())
        assert stored == [(1, 9, 4), (2, 1, 3), (2, 2, 3)]


def test_rewrite_finds_its_partitions_in_the_written_rows(spark):
    months = spark.range(6).select((F.col("id") % 3 + 1).cast("int").alias("month"), F.col("id").alias("transaction_id"))
    rows = months.select(*[
        F.col(c) if c in months.columns else F.lit(2024 if c == "year" else None).cast(schema.table_schema()[c].dataType).alias(c)
        for c in schema.TABLE_COLUMNS
    ])
    name = tables.import_snapshot(spark, rows, session.unique_name("found"), "transactions", session.new_run_dir(spark, "found"))
    changed = rows.withColumn("card_id", F.lit("new")).withColumn("_moved", F.col("month") == 2)
    assert tables.rewrite_partitions(spark, name, changed, lambda written: written.where("_moved")) == 2
    found = spark.table(name)
    assert found.columns == list(schema.TABLE_COLUMNS) and found.count() == 6
    assert {r.month for r in found.where("card_id = 'new'").collect()} == {2}
    assert tables.rewrite_partitions(spark, name, changed, lambda written: written.where("month = 9")) == 0
