"""Continuous load of arriving transactions into the year/month-partitioned table.

Each micro-batch is typed, given year and month of its transaction date and
compared with the rows already stored in the months it touches; only rows
not already there are appended. Re-deliveries therefore land once, new
versions of an id (which differ in some column) are kept, and a batch that
is replayed after a failure appends only what is missing.

The comparison reads two 64-bit hashes of each stored row, kept as extra
columns in the table files (the table's 24 columns are read by name and do
not include them), instead of every column of every stored row. The hashes
cover all 22 columns and the positions of their NULLs; two different rows
share both only with probability about 2^-128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger import schema
from cardledger.operators.filters import derive_year_month
from cardledger.plans.ingest import typed_rows
from cardledger.sources import tables
from cardledger.sources.files import write_partitioned
from cardledger.sources.paths import path_exists
from cardledger.streaming.common import FILES_PER_BATCH, arrivals, run_until_caught_up

HASH_COLUMNS = ("_row_h1", "_row_h2")


def row_hashes(cols: tuple[str, ...] = schema.SOURCE_COLUMNS) -> list[Column]:
    """Two independent hashes of a row, NULL positions included."""
    mask = sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)), F.lit(0))
    mask = mask.cast("bigint")
    return [
        F.xxhash64(mask, *[F.col(c) for c in cols]).alias(HASH_COLUMNS[0]),
        F.xxhash64(*[F.col(c) for c in reversed(cols)], mask).alias(HASH_COLUMNS[1]),
    ]


class AppendNewRows:
    """``foreachBatch`` writer that appends rows not yet present in the table folder."""

    def __init__(self, table_path: str):
        self.table_path = table_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (
            derive_year_month(typed_rows(batch))
            .select(*schema.TABLE_COLUMNS)
            .distinct()
            .select(*schema.TABLE_COLUMNS, *row_hashes())
        )
        if path_exists(spark, self.table_path):
            stored = spark.read.schema(
                "year int, month int, " + ", ".join(f"{h} bigint" for h in HASH_COLUMNS)
            ).parquet(self.table_path)
            stored = tables.rows_in_partitions(stored, rows.select("year", "month"))
            keys = ["year", "month", *HASH_COLUMNS]
            cond = None
            for k in keys:
                part = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
                cond = part if cond is None else cond & part
            rows = rows.join(stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]), cond, "left_anti")
        staged = rows.persist()
        if staged.count():
            write_partitioned(staged, self.table_path, "append")
        staged.unpersist()


def read_table_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's 24 columns (the row hashes stay in the files)."""
    return spark.read.schema(schema.table_schema()).parquet(table_path)


def start_ingest(
    spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the load of files arriving in ``source_folder`` into ``table_path``."""
    stream = arrivals(spark, source_folder, schema.source_schema(), files_per_batch)
    writer = stream.writeStream.foreachBatch(AppendNewRows(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(
    spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Load every file that has arrived so far, then stop; the checkpoint remembers where."""
    run_until_caught_up(start_ingest(spark, source_folder, table_path, checkpoint, files_per_batch=files_per_batch))
