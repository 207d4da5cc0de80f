"""Positions in a total order without moving all rows to one task.

``row_number()`` over an unpartitioned window sends every row to a single
task. Here the rows are range-partitioned and sorted by Spark, each row gets
its index within its sorted partition, and a per-partition offset (one small
row per partition, a bound that does not grow with the data) turns the
local index into a global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which should be a total order."""
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    # The ids depend on how rows fall into partitions; pin them before using them twice.
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_rid", "_pid", "_offset")
    )
