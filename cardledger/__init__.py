"""Monthly card-transaction reporting on Spark.

The package loads card transactions from a relational source or from files,
checks them against the source schema's rules, keeps them in a Parquet table
partitioned by year and month, and produces per-card monthly reports and
summaries. Every operator takes and returns DataFrames; only the readers,
writers and the month-end plans run Spark actions.
"""

__all__ = ["schema"]
