"""Arrival-lag monitor for the change feed.

Per arrival day: distinct changes and those that arrived more than an hour
after they were made. The stream only logs when each change arrived, through
Spark's file sink, which writes every batch exactly once. Readers take the
first arrival of each change from the log, so a re-delivery counts once
however late it comes, and no change is too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.streaming.changes import CHANGE_SCHEMA
from cardledger.streaming.common import FILES_PER_BATCH, arrivals, run_until_caught_up

LOG_COLUMNS = ["change_seq", "received_at", "updated_at"]


def daily_lag(arrived: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Distinct changes and late changes per day of first arrival."""
    first = arrived.groupBy("change_seq").agg(
        F.min("received_at").alias("received_at"), F.min_by("updated_at", "received_at").alias("updated_at")
    )
    late = F.col("received_at") > F.col("updated_at") + F.expr(f"INTERVAL {late_after}")
    return first.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("change_seq").alias("changes"), F.count(F.when(late, F.col("change_seq"))).alias("late_changes")
    )


def start_lag_monitor(
    spark: SparkSession, source_folder: str, log_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    stream = arrivals(spark, source_folder, CHANGE_SCHEMA, files_per_batch)
    return (
        stream.select(*LOG_COLUMNS)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def lag_available(
    spark: SparkSession, source_folder: str, log_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    run_until_caught_up(start_lag_monitor(spark, source_folder, log_path, checkpoint, files_per_batch))


def read_lag(spark: SparkSession, log_path: str) -> DataFrame:
    return daily_lag(spark.read.parquet(log_path))
