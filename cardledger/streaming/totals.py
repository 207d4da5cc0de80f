"""Running per-card monthly totals kept up to date as transactions arrive.

A streaming aggregation keeps one state row per (month, card) with no
watermark, so a row arriving months late still updates its month. Each
micro-batch appends its updated groups with the batch's number, and readers
take the latest figures of each group. Nothing written is ever replaced, so a
crash loses no figures, and a batch that runs twice only repeats its rows. The
folder holds at most one narrow row per transaction read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger import schema
from cardledger.functions.periods import month_label
from cardledger.operators.usage import money_total
from cardledger.streaming.common import FILES_PER_BATCH, arrivals, run_until_caught_up

KEYS = ["month", "card_number"]


def running_totals(stream: DataFrame, money_scale: int | None = 2) -> DataFrame:
    """The streaming aggregate: total_transactions, total_spent, avg_transaction_amount per month and card."""
    amount = F.col("transaction_amount")
    agg = stream.groupBy(month_label(F.col("transaction_date")).alias("month"), "card_number").agg(
        F.count("transaction_id").alias("total_transactions"),
        money_total(amount, money_scale).alias("total_spent"),
        F.count(amount).alias("_amounts"),
    )
    return agg.select(
        *KEYS,
        "total_transactions",
        "total_spent",
        F.try_divide(F.col("total_spent"), F.col("_amounts")).alias("avg_transaction_amount"),
    )


class AppendTotals:
    """``foreachBatch`` writer adding a batch's updated groups under its number."""

    def __init__(self, result_path: str):
        self.result_path = result_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.result_path)


def start_totals(
    spark: SparkSession, source_folder: str, result_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    stream = arrivals(spark, source_folder, schema.source_schema(), files_per_batch)
    return (
        running_totals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(AppendTotals(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def totals_available(
    spark: SparkSession, source_folder: str, result_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    run_until_caught_up(start_totals(spark, source_folder, result_path, checkpoint, files_per_batch=files_per_batch))


def read_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest figures of every month and card."""
    figures = ["total_transactions", "total_spent", "avg_transaction_amount"]
    latest = spark.read.parquet(result_path).groupBy(*KEYS).agg(F.max_by(F.struct(*figures), "batch").alias("_latest"))
    return latest.select(*KEYS, "_latest.*")
