"""Upkeep of the live warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.operators.filters import derive_year_month
from cardledger.sources import tables

# Partitions whose files are smaller than this on average are merged.
SMALL_FILE_BYTES = 32 << 20


def partitions_to_repair(table: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES) -> list[tuple[int | None, int | None]]:
    """Partitions with misfiled rows, those they belong to, and partitions with copies or many small files.

    Copies have equal id and change time. Looking at these alone keeps the scan narrow and may
    list a partition too many, never one too few.
    """
    keys = ["year", "month"]
    filed = table.select("transaction_id", "updated_at", "transaction_date", F.struct(*keys).alias("held"))
    belongs = derive_year_month(filed).withColumn("due", F.struct(*keys))
    misfiled = belongs.where(~F.col("held").eqNullSafe(F.col("due"))).select(F.explode(F.array("held", "due")).alias("p"))
    copies = filed.groupBy("transaction_id", "updated_at", "held").count().where(F.col("count") > 1).select(F.col("held").alias("p"))
    files = table.select(*keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    scattered = files.groupBy(*keys).agg(F.count("file").alias("files"), F.avg("size").alias("size")).where(
        (F.col("files") > 1) & (F.col("size") < small_file_bytes)
    ).select(F.struct(*keys).alias("p"))
    return tables.partition_values(misfiled.unionByName(copies).unionByName(scattered).select("p.*"))


def repair_table(spark: SparkSession, name: str) -> int:
    """Remove copies, move misfiled rows to their month and merge small files; returns the rows rewritten.

    Only partitions that need it are read in full and written again. Copies filed under
    different months are found too: all but one month's are misfiled.
    """
    table = tables.current_rows(spark, name)
    affected = partitions_to_repair(table)
    rows = tables.rows_in_partitions(table, affected).select(*schema.SOURCE_COLUMNS).distinct()
    return tables.rewrite_partitions(spark, name, derive_year_month(rows), affected)
