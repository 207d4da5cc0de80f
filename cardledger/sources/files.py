"""Partitioned Parquet folders and CSV files.

Report folders are laid out ``path/year=Y/month=M/``. Three write modes:

* ``append``: add the rows; a rerun doubles the period's rows.
* ``replace_period``: replace only the partitions the rows fall in (dynamic
  partition overwrite); other periods stay as they are. The default.
* ``replace_table``: replace the whole folder with the rows.

A write whose input has no rows is skipped and reported as such, leaving
older data in place, so that an empty rerun never erases a good period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.sources.paths import path_exists

MODES = ("append", "replace_period", "replace_table")
DEFAULT_MODE = "replace_period"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class WriteResult:
    output: str
    rows_written: int
    status: str  # 'written' or 'skipped'


def resolve_mode(mode: str | None) -> str:
    """NULL or missing means the default mode."""
    mode = DEFAULT_MODE if mode is None else mode
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")
    return mode


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str | None = DEFAULT_MODE,
    partition_by: tuple[str, ...] = schema.PARTITION_COLUMNS,
    rebalance: bool = False,
) -> None:
    """Write Snappy Parquet under ``path`` partitioned by ``partition_by`` in ``mode``.

    ``rebalance`` spreads a write that spans many partitions over tasks by the
    partition columns, with skewed ones split by adaptive execution, so each
    task writes few files.
    """
    mode = resolve_mode(mode)
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format("parquet").option("compression", "snappy").partitionBy(*partition_by)
    if mode == "append":
        writer.mode("append").save(path)
    elif mode == "replace_period":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)


def clear_periods(spark: SparkSession, path: str, periods: list[tuple[int, int]]) -> None:
    """Leave the given (year, month) folders under ``path`` without rows; others are not touched."""
    for year, month in periods:
        folder = f"{path}/year={year}/month={month}"
        if path_exists(spark, folder):
            held = spark.read.parquet(folder).schema
            spark.createDataFrame([], held).write.mode("overwrite").parquet(folder)


def write_if_rows(
    df: DataFrame,
    path: str,
    output: str,
    mode: str | None = DEFAULT_MODE,
    rebalance: bool = False,
    made_from: DataFrame | None = None,
) -> WriteResult:
    """Write unless ``df`` is empty; report the rows written or 'skipped'.

    Rows are counted while they are written. ``made_from`` names rows that are
    empty exactly when ``df`` is, such as those a report adds figures to, and
    spares computing the report only to learn that it is empty.
    """
    if (df if made_from is None else made_from).isEmpty():
        return WriteResult(output, 0, "skipped")
    counted, written = counting(df)
    write_partitioned(counted, path, mode, rebalance=rebalance)
    return WriteResult(output, written.get["rows"], "written")


def counting(df: DataFrame) -> tuple[DataFrame, Observation]:
    """The frame and an observation whose ``rows`` is their number once they have been written."""
    written = Observation()
    return df.observe(written, F.count(F.lit(1)).alias("rows")), written


def read_partitioned(spark: SparkSession, path: str, table_schema=None) -> DataFrame:
    """Read a year/month-partitioned Parquet folder; partition columns come last.

    With ``table_schema``, a folder that nothing was written to has no rows.
    """
    if table_schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], table_schema)
    reader = spark.read.format("parquet")
    if table_schema is not None:
        reader = reader.schema(table_schema)
    return reader.load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header row, timestamps to the second, NULL as an empty field.

    Fields holding the delimiter, quotes or line breaks are quoted, and blanks
    at either end of a value are kept. An empty string is written as a quoted
    empty field; :func:`read_csv` reads it as NULL.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, csv_schema=None) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with the fixed schema (no inference)."""
    return (
        spark.read.schema(csv_schema or schema.source_schema())
        .option("header", True)
        .option("multiLine", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
