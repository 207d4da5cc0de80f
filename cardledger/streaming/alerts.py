"""The fraud alert queue: each flagged transaction without a sent alert, emitted once.

Each micro-batch keeps its flagged, unsent rows, reduces them to the
earliest-created row per id (NULL creation times first) with a grouped
aggregate, which Spark pre-aggregates in every task, and appends the ids not
already in the queue. A batch replayed after a failure therefore adds
nothing twice, and each id is emitted once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardledger import schema
from cardledger.sources.paths import path_exists
from cardledger.streaming.common import FILES_PER_BATCH, arrivals, run_until_caught_up

QUEUE_COLUMNS = ["transaction_id", "card_number", "transaction_date", "transaction_amount"]


def needs_alert(df: DataFrame) -> DataFrame:
    unsent = F.col("fraud_flag") & ~F.coalesce(F.col("fraud_alert_sent"), F.lit(False))
    return df.where(F.col("transaction_id").isNotNull() & unsent)


def earliest_per_id(df: DataFrame) -> DataFrame:
    """The earliest-created row of each id; NULL creation times come first."""
    arrival = F.struct(F.col("created_at").isNotNull().alias("_known"), F.col("created_at").alias("_at"))
    row = F.struct(*[F.col(c) for c in QUEUE_COLUMNS[1:]])
    return df.groupBy("transaction_id").agg(F.min_by(row, arrival).alias("_r")).select("transaction_id", "_r.*")


class QueueNewAlerts:
    """``foreachBatch`` writer appending ids not yet queued."""

    def __init__(self, queue_path: str):
        self.queue_path = queue_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = earliest_per_id(needs_alert(batch))
        if path_exists(spark, self.queue_path):
            queued = spark.read.parquet(self.queue_path).select("transaction_id")
            candidates = candidates.join(queued, "transaction_id", "left_anti")
        staged = candidates.select(*QUEUE_COLUMNS).persist()
        if staged.count():
            staged.write.mode("append").parquet(self.queue_path)
        staged.unpersist()


def start_alert_queue(
    spark: SparkSession, source_folder: str, queue_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    stream = arrivals(spark, source_folder, schema.source_schema(), files_per_batch)
    return (
        stream.writeStream.foreachBatch(QueueNewAlerts(queue_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def alerts_available(
    spark: SparkSession, source_folder: str, queue_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    run_until_caught_up(start_alert_queue(spark, source_folder, queue_path, checkpoint, files_per_batch=files_per_batch))


def read_queue(spark: SparkSession, queue_path: str) -> DataFrame:
    """The queued transactions; none when no alert was ever due."""
    columns = T.StructType([schema.source_schema()[c] for c in QUEUE_COLUMNS])
    if not path_exists(spark, queue_path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(queue_path)
