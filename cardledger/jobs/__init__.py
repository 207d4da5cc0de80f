"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs (``<data_dir>/<name>.parquet``), runs one
operator or plan with its standard parameters and returns a DataFrame. Jobs
that write put their tables and folders under a fresh run folder inside the
session's shared checkpoint folder and return what they wrote, read back.
Reference SQL for DuckDB (views named after the input tables) sits beside
the job it describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardledger import session

# Standard as-of time of a month-end run: the period is 2024-12.
DEFAULT_AS_OF = dt.datetime(2025, 1, 15)
# Money is stored with two decimals; sums are exact at that scale.
MONEY_SCALE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; the session gets the recommended settings first."""
    session.configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
