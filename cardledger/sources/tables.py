"""The year/month-partitioned warehouse table in the session catalog.

Tables are Parquet data-source tables at an explicit location, so they live
in the cluster's shared storage and survive the session. Writes bind columns
by name: rows are selected in table order before ``insertInto``, which binds
by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.functions.periods import Period
from cardledger.operators.filters import filter_period
from cardledger.sources.files import WriteResult, counting, resolve_mode, write_partitioned

# Table property naming the folder of a rewrite whose partitions are being switched.
UNFINISHED = "cardledger.unfinished_rewrite"
# What Spark calls the folder of a NULL partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Catalog statements in flight while partitions are switched.
STATEMENTS_AT_ONCE = 8


def qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


def provision_table(
    spark: SparkSession, db: str, table: str, location: str | None = None, table_folder: str | None = None
) -> str:
    """Create the database and the empty partitioned table if they do not exist. Safe to repeat."""
    known = {d.name for d in spark.catalog.listDatabases()}
    if db not in known:
        loc = f" LOCATION '{location}/{db}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")
    loc = f" LOCATION '{location}/{db}.db/{table_folder or table}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(db, table)} ({schema.table_ddl()}) "
        f"USING parquet OPTIONS (compression 'snappy') PARTITIONED BY (year, month){loc}"
    )
    return f"{db}.{table}"


def recreate_table(spark: SparkSession, db: str, table: str, location: str | None = None) -> str:
    """Drop the table if present and create it again, empty, with the same schema and partitioning.

    The table is created in a new folder: dropping a table at an explicit
    location keeps its files, and a partition written later under the old
    folder would show them again.
    """
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, table)}")
    return provision_table(spark, db, table, location, table_folder=f"{table}-{uuid.uuid4().hex[:8]}")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column name, simple type name, partition flag and 1-based ordinal of each table column."""
    types = {f.name: f.dataType.simpleString() for f in spark.table(name).schema.fields}
    rows = [(c.name, types[c.name], bool(c.isPartition), i + 1) for i, c in enumerate(spark.catalog.listColumns(name))]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean, ordinal int")


def scan_period(spark: SparkSession, name: str, period: Period) -> DataFrame:
    """The table's rows of one period, reading only that period's partition.

    The partition predicates prune folders; the date range drops rows filed
    under the period whose date lies elsewhere.
    """
    return filter_period(spark.table(name), period)


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def insert_rows(df: DataFrame, name: str, mode: str | None = None) -> None:
    """Write rows carrying the 24 table columns into the table.

    ``replace_period`` replaces only the partitions that receive rows (the
    session's dynamic overwrite setting, the one ``insertInto`` honours);
    ``replace_table`` replaces the whole table; ``append`` adds.
    """
    mode = resolve_mode(mode)
    spark = df.sparkSession
    finish_rewrite(spark, name)
    rows = df.select(*schema.TABLE_COLUMNS)
    if mode == "append":
        rows.write.insertInto(name, overwrite=False)
        return
    with _overwrite_mode(spark, "dynamic" if mode == "replace_period" else "static"):
        rows.write.insertInto(name, overwrite=True)


def load_rows(df: DataFrame, name: str, mode: str | None, output: str = "table") -> WriteResult:
    """Write rows unless there are none; an empty load leaves the table untouched.

    The rows are gathered by month in few tasks first (large months in several),
    so that a load from many input files does not write as many small ones.
    """
    if df.isEmpty():
        return WriteResult(output, 0, "skipped")
    counted, written = counting(df)
    insert_rows(counted.hint("rebalance", "year", "month"), name, mode)
    return WriteResult(output, written.get["rows"], "written")


def import_snapshot(spark: SparkSession, snapshot: DataFrame, db: str, table: str, location: str) -> str:
    """Provision the table and fill it with an existing warehouse snapshot, partitions as filed."""
    name = provision_table(spark, db, table, location)
    insert_rows(snapshot.hint("rebalance", "year", "month"), name, "replace_table")
    return name


def partition_values(partitions: DataFrame) -> list[tuple[int | None, int | None]]:
    """The distinct (year, month) pairs of a frame, collected: one row per month."""
    return [(r["year"], r["month"]) for r in partitions.select("year", "month").distinct().collect()]


def partition_filter(partitions: DataFrame | list[tuple[int | None, int | None]]):
    """A predicate on year and month naming the given partitions (NULL keys included).

    The list has one row per month, so it is collected and written into the
    predicate as literals, which lets the scan skip every other partition's
    files before reading them.
    """
    values = partitions if isinstance(partitions, list) else partition_values(partitions)
    cond = F.lit(False)
    for year, month in values:
        cond = cond | (F.col("year").eqNullSafe(F.lit(year).cast("int")) & F.col("month").eqNullSafe(F.lit(month).cast("int")))
    return cond


def rows_in_partitions(table: DataFrame, partitions: DataFrame | list[tuple[int | None, int | None]]) -> DataFrame:
    """The table's rows in the given (year, month) partitions, reading only those partitions."""
    return table.where(partition_filter(partitions))


def rewrite_partitions(
    spark: SparkSession, name: str, rows: DataFrame,
    affected: DataFrame | list[tuple[int | None, int | None]] | Callable[[DataFrame], DataFrame],
) -> int:
    """Replace exactly the ``affected`` (year, month) partitions of the table with ``rows``; returns their number.

    ``rows`` may be computed from :func:`current_rows` of the same table: they are
    written to a new folder inside the table's own, and the partitions are
    pointed to it only when all of it is complete. A stop before that leaves the table as
    it was. The switch itself is noted in the table's properties, and whoever
    works on the table next completes it, so a stop midway loses no row. An affected
    partition without rows points to a folder without files.

    ``affected`` may also be a function that finds the partitions in the written rows. All rows
    are written then, with any further columns it needs, which readers of the table don't see.

    Replaced files stay in place, since readers may still use them; removing them is
    left to the deployment's clean-up. Read such a table through the catalog only.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{location}/_rewrites/{uuid.uuid4().hex}"
    if callable(affected):
        write_partitioned(rows, f"{folder}/rows", "append", rebalance=True)
        written_rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
        listed = sorted(set(partition_values(affected(written_rows))), key=repr)
        count = rows_in_partitions(written_rows, listed).count()
    else:
        listed = sorted(set(affected if isinstance(affected, list) else partition_values(affected)), key=repr)
        if listed:
            counted, written = counting(rows_in_partitions(rows.select(*schema.TABLE_COLUMNS), listed))
            write_partitioned(counted, f"{folder}/rows", "append", rebalance=True)
            count = written.get.get("rows", 0)
    if not listed:
        return 0
    spark.createDataFrame(listed, "year int, month int").coalesce(1).write.parquet(f"{folder}/partitions")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{UNFINISHED}' = '{folder}')")
    finish_rewrite(spark, name)
    return count


def finish_rewrite(spark: SparkSession, name: str) -> None:
    """Point the partitions of a completely written rewrite to their new files, if one was left unfinished."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    folder = properties.get(UNFINISHED)
    if folder is None:
        return
    held = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    added, moved = [], []
    for year, month in partition_values(spark.read.parquet(f"{folder}/partitions")):
        keys = {"year": year, "month": month}
        spec = ", ".join(f"{k}={'NULL' if v is None else v}" for k, v in keys.items())
        path = "/".join(f"{k}={NULL_FOLDER if v is None else v}" for k, v in keys.items())
        place = f"LOCATION '{folder}/rows/{path}'"
        if path in held:
            moved.append(f"ALTER TABLE {name} PARTITION ({spec}) SET {place}")
        else:
            added.append(f"PARTITION ({spec}) {place}")
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
    # Each statement waits for the catalog, so several are sent at a time.
    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        list(pool.map(spark.sql, moved))
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{UNFINISHED}')")


def current_rows(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows, after completing a rewrite that was stopped midway."""
    finish_rewrite(spark, name)
    return spark.table(name)
