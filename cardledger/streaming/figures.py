"""Stored monthly card figures kept current from the change feed.

The figures of both reports are stored once, with a narrow index of the transactions
behind them: id, month, card, amount and status. A batch of changes looks up only
its own transactions there and adds signed corrections, which take back what a
transaction counted for before and add what it counts for now. The months themselves
are not read again.

What is known of a changed transaction is a maximum over its changes, so late and
repeated changes give the same figures in any order and any batches. A batch writes
folders of its own and looks only at those of earlier batches, so running it again
replaces its corrections instead of adding them twice. Index and changes are filed by
ranges of ids; as ids are given in sequence, a batch reads the few ranges that still change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.periods import month_label
from cardledger.operators.changes import ID, distinct_changes
from cardledger.sources.paths import path_exists
from cardledger.streaming.changes import CHANGE_SCHEMA
from cardledger.streaming.common import FILES_PER_BATCH, arrivals, file_batch, filed_before, id_range, run_until_caught_up

KEYS = ["report", "month", "card_number"]
REPORTS = ("all_report", "completed_report")

_INDEX = "transaction_id long, month string, card_number string, amount decimal(18,2), status string, started timestamp_ntz, id_range long"
_KNOWN = "transaction_id long, last struct<updated_at:timestamp_ntz,change_seq:long,status:string>, removed boolean"
_SUMS = "report string, month string, card_number string, rows long, amounts long, total decimal(38,2)"


def _counted(report: str, removed: Column, status: Column) -> Column:
    """1 if a transaction in this state is a row of the report, else 0."""
    held = ~removed if report == "all_report" else ~removed & (status == "Completed")
    return F.coalesce(held, F.lit(False)).cast("long")


def _sums(rows: DataFrame) -> DataFrame:
    """Figures from rows that count ``times`` (also negative) times."""
    return rows.groupBy(*KEYS).agg(
        F.sum("times").alias("rows"), F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("times"))), F.lit(0)).alias("amounts"),
        F.coalesce(F.sum(F.col("amount") * F.col("times").cast("decimal(4,0)")), F.lit(0)).cast("decimal(38,2)").alias("total"),
    )


def store_figures(start: DataFrame, path: str) -> None:
    """Store the figures of the current rows (one per transaction id) and the index that corrections need."""
    index = start.select(
        ID, month_label(F.col("transaction_date")).alias("month"), "card_number", F.col("transaction_amount").cast("decimal(18,2)").alias("amount"),
        F.col("transaction_status").alias("status"), F.col("updated_at").alias("started"), id_range(F.col(ID)).alias("id_range"),
    )
    index.repartition("id_range", F.pmod(F.xxhash64(ID), F.lit(8))).write.partitionBy("id_range").parquet(f"{path}/index")
    stored = start.sparkSession.read.schema(_INDEX).parquet(f"{path}/index")
    counts = F.explode(F.array(*(F.struct(F.lit(r).alias("report"), _counted(r, F.lit(False), F.col("status")).alias("times")) for r in REPORTS)))
    _sums(stored.select("month", "card_number", "amount", counts.alias("c")).select("*", "c.*").where("times > 0")).write.parquet(f"{path}/figures")


class CorrectFigures:
    """``foreachBatch`` writer: corrections for the transactions that a batch of changes touches."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = distinct_changes(batch).withColumn("id_range", id_range(F.col(ID))).persist()
        try:
            # One value for each range of ids.
            ranges = [r.id_range for r in changes.select("id_range").distinct().collect()]
            if not ranges:
                return
            index = spark.read.schema(_INDEX).parquet(f"{self.path}/index").where(F.col("id_range").isin(ranges))
            told = F.when(F.col("transaction_status").isNotNull(), F.struct("updated_at", "change_seq", F.col("transaction_status").alias("status")))
            news = (
                changes.join(index, [ID, "id_range"]).where("started IS NULL OR updated_at > started")
                .groupBy(ID, "id_range", "month", "card_number", "amount", F.col("status").alias("first_status"))
                .agg(F.max(told).alias("last"), F.max(F.upper(F.trim("op")) == "D").alias("removed"))
            )
            known = filed_before(spark, f"{self.path}/known", _KNOWN, ranges, batch_id)
            before = known.groupBy(ID).agg(F.max("last").alias("old_last"), F.max("removed").alias("old_removed"))
            both = news.join(before, ID, "left").withColumns({
                "last": F.greatest("last", "old_last"), "old_removed": F.coalesce("old_removed", F.lit(False)),
            }).withColumn("removed", F.col("removed") | F.col("old_removed")).persist()
            file_batch(both.select(ID, "last", "removed", "id_range"), f"{self.path}/known", batch_id)
            changed = [
                F.struct(
                    F.lit(r).alias("report"),
                    (_counted(r, F.col("removed"), F.coalesce("last.status", "first_status"))
                     - _counted(r, F.col("old_removed"), F.coalesce("old_last.status", "first_status"))).alias("times"),
                )
                for r in REPORTS
            ]
            corrections = both.select("month", "card_number", "amount", F.explode(F.array(*changed)).alias("c")).select("*", "c.*").where("times <> 0")
            _sums(corrections).write.mode("overwrite").parquet(f"{self.path}/corrections/batch={batch_id}")
            both.unpersist()
        finally:
            changes.unpersist()


def start_corrections(
    spark: SparkSession, source_folder: str, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    return (
        arrivals(spark, source_folder, CHANGE_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(CorrectFigures(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def correct_available(
    spark: SparkSession, source_folder: str, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    run_until_caught_up(start_corrections(spark, source_folder, path, checkpoint, files_per_batch=files_per_batch))


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    """The current figures: per report, month and card its total, number of rows and average."""
    sums = spark.read.schema(_SUMS).parquet(f"{path}/figures")
    if path_exists(spark, f"{path}/corrections"):
        sums = sums.unionByName(spark.read.schema(_SUMS).parquet(f"{path}/corrections").drop("batch"))
    summed = sums.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in ("rows", "amounts", "total"))).where("rows > 0")
    total = F.when(F.col("amounts") > 0, F.col("total").cast("double"))
    return summed.select(
        *KEYS, total.alias("total_spent"), F.col("rows").alias("transaction_count"), F.try_divide(total, F.col("amounts")).alias("avg_transaction_amount")
    )
