"""Report each transaction once, as soon as it is still pending seven days after it happened.

Transactions and changes are read as one stream in order of arrival. The latest
arrival is the clock. A batch works on two kinds of transactions only: those it
brings news of, whose state is followed from moment to moment, and those on the
watch list, which are pending but not yet due. As overdue transactions leave the list,
it holds about a week's pending ones. Everything a batch stores bears its number,
and it reads only what earlier batches stored, so a batch that runs again after a
crash reports nothing twice.

The rows of both folders must arrive in order, batch by batch: news from before the
clock still counts, but withdraws no report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.operators.changes import ID
from cardledger.streaming.changes import CHANGE_SCHEMA
from cardledger.streaming.common import FILES_PER_BATCH, arrivals, file_batch, filed_before, id_range, run_until_caught_up

DAYS = 7
TRANSACTION_COLUMNS = (
    "transaction_id long, card_number string, transaction_date timestamp_ntz, transaction_status string, updated_at timestamp_ntz, created_at timestamp_ntz"
)
_FIRST = "TIMESTAMP_NTZ'0001-01-01'"
_TRANSACTION = "transaction_id long, card_number string, transaction_date timestamp_ntz, status string, updated_at timestamp_ntz, arrival timestamp_ntz"
_CHANGE = "transaction_id long, change_seq long, removes boolean, status string, updated_at timestamp_ntz, arrival timestamp_ntz"
_WATCHED = "transaction_id long, card_number string, transaction_date timestamp_ntz, due timestamp_ntz"
_REPORTED = "transaction_id long, card_number string, transaction_date timestamp_ntz, reported_at timestamp_ntz"


def as_arrivals(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Both tables as one: ``change_seq`` is NULL for transactions, which arrive at ``created_at`` (NULL: before all others)."""
    first = transactions.where(f"{ID} IS NOT NULL AND transaction_date IS NOT NULL").selectExpr(
        ID, "card_number", "transaction_date", "CAST(NULL AS long) AS change_seq", "CAST(NULL AS boolean) AS removes",
        "transaction_status AS status", "updated_at", f"coalesce(created_at, {_FIRST}) AS arrival",
    )
    later = changes.selectExpr(
        ID, "CAST(NULL AS string) AS card_number", "CAST(NULL AS timestamp_ntz) AS transaction_date", "change_seq",
        "upper(trim(op)) = 'D' AS removes", "transaction_status AS status", "updated_at", "received_at AS arrival",
    )
    return first.unionByName(later)


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _pending(status: Column) -> Column:
    return F.coalesce(F.lower(F.trim(status)) == "pending", F.lit(False))


def _moments(transactions: DataFrame, changes: DataFrame, clock: Column) -> DataFrame:
    """The transactions at every moment from when they are due (or now, if that is still to come), with whether they are pending."""
    due = F.greatest(F.col("transaction_date") + F.make_dt_interval(F.lit(DAYS)), F.col("arrival"))
    known = transactions.select(ID, "card_number", "transaction_date", due.alias("due"), F.col("status").alias("first_status"), F.col("updated_at").alias("started"))
    begin = known.select(
        "*", F.least("due", clock).alias("moment"), F.lit(None).cast("struct<updated_at:timestamp_ntz,change_seq:long,status:string>").alias("told"), F.lit(False).alias("removes")
    )
    told = F.when(F.col("status").isNotNull(), F.struct("updated_at", "change_seq", "status"))
    later = known.join(changes, ID).where("started IS NULL OR updated_at > started").select(*known.columns, F.col("arrival").alias("moment"), told.alias("told"), "removes")
    # Everything that arrived up to a moment counts, in order of change, not of arrival.
    so_far = Window.partitionBy(ID).orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.coalesce(F.max("told").over(so_far)["status"], F.col("first_status"))
    followed = begin.unionByName(later).withColumn("pending", _pending(state) & ~F.max("removes").over(so_far))
    return followed.where(F.col("moment") >= F.least("due", clock))


class ReportOverdue:
    """``foreachBatch`` writer: report what has become overdue by the latest arrival of the batch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        news = batch.withColumn("id_range", id_range(F.col(ID))).persist()
        try:
            before = f"{self.path}/watched/batch={batch_id - 1}"
            watched = spark.read.schema(f"{_WATCHED}, clock timestamp_ntz").parquet(before) if batch_id else spark.createDataFrame([], f"{_WATCHED}, clock timestamp_ntz")
            now = news.agg(F.max("arrival").alias("clock")).unionByName(watched.agg(F.max("clock").alias("clock"))).agg(F.max("clock")).first()[0]
            clock = F.lit(now).cast("timestamp_ntz")
            # One value for each range of ids.
            ranges = [r.id_range for r in news.select("id_range").distinct().collect()]
            parts = {}
            for name, columns, rows in (
                ("transactions", _TRANSACTION, news.where("change_seq IS NULL")), ("changes", _CHANGE, news.where("change_seq IS NOT NULL").dropDuplicates(["change_seq"])),
            ):
                file_batch(rows.select(*_names(columns), "id_range"), f"{self.path}/{name}", batch_id)
                earlier = filed_before(spark, f"{self.path}/{name}", columns, ranges, batch_id)
                parts[name] = earlier.unionByName(rows.select(*_names(columns))).join(news.select(ID).distinct(), ID, "left_semi")
            moments = _moments(parts["transactions"], parts["changes"], clock).where("pending").persist()
            followed = moments.where(F.col("moment") >= F.col("due")).groupBy(ID, "card_number", "transaction_date").agg(F.min("moment").alias("reported_at"))
            unchanged = watched.where(f"{ID} IS NOT NULL").join(news.select(ID).distinct(), ID, "left_anti")
            waited = unchanged.where(F.col("due") <= clock).withColumnRenamed("due", "reported_at")
            overdue = followed.unionByName(waited.select(*followed.columns)).withColumn("id_range", id_range(F.col(ID)))
            told = filed_before(spark, f"{self.path}/reported", _REPORTED, ranges, batch_id)
            file_batch(overdue.join(told, ID, "left_anti"), f"{self.path}/reported", batch_id)
            # Still pending by the last news and not yet due. The row without an id keeps the clock.
            latest = moments.where(F.col("due") > clock).select(*_names(_WATCHED)).distinct()
            waiting = unchanged.where(F.col("due") > clock).select(*_names(_WATCHED)).unionByName(latest)
            waiting = waiting.unionByName(spark.createDataFrame([(None,) * 4], _WATCHED)).withColumn("clock", clock)
            waiting.write.mode("overwrite").parquet(f"{self.path}/watched/batch={batch_id}")
            moments.unpersist()
        finally:
            news.unpersist()


def start_reports(
    spark: SparkSession, transaction_folder: str, change_folder: str, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    transactions = arrivals(spark, transaction_folder, spark.createDataFrame([], TRANSACTION_COLUMNS).schema, files_per_batch)
    changes = arrivals(spark, change_folder, CHANGE_SCHEMA, files_per_batch)
    return (
        as_arrivals(transactions, changes)
        .writeStream.foreachBatch(ReportOverdue(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reports_available(
    spark: SparkSession, transaction_folder: str, change_folder: str, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    run_until_caught_up(start_reports(spark, transaction_folder, change_folder, path, checkpoint, files_per_batch))


def read_overdue(spark: SparkSession, path: str) -> DataFrame:
    """All reports so far: the transaction and when it was first seen to be overdue."""
    return spark.read.schema(_REPORTED).parquet(f"{path}/reported").select(*_names(_REPORTED))
