"""Monthly reports as they stood at an earlier time.

A report is restated when late rows and changes arrive. To audit what was known
when it was requested, every stored version of a transaction gets the stretches of
time in which it was the current one: a version counts from when it was written at
the source, and a newer one replaces it from when that is both written and due. A
request then joins the one version that holds at its time, and the changes received
by then are applied to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger import schema, session
from cardledger.functions.periods import previous_month_bounds
from cardledger.operators.changes import ID, fold_changes
from cardledger.operators.filters import derive_year_month, normalize_status
from cardledger.operators.usage import attach_usage_of_sets

_ALWAYS = "TIMESTAMP_NTZ'0001-01-01'"
_NEVER = "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'"


def version_intervals(source: DataFrame) -> DataFrame:
    """Every version of a transaction with ``valid_from`` and ``valid_to``, between which it is the current one.

    At a time T, versions written after T are unknown. Of the others the latest
    ``updated_at`` not after T holds or, if all are later, the earliest. A NULL time lies before
    all others; equal times go by status, then by the other columns. A version that holds
    twice has two rows, one that never holds has none. Rows without an id are left out.
    """
    ties = [F.col(c).desc_nulls_last() for c in ("transaction_status", *schema.SOURCE_COLUMNS) if c not in (ID, "updated_at")]
    of_id = Window.partitionBy(ID)
    newest = of_id.orderBy(F.col("updated_at").desc_nulls_last(), *ties).rowsBetween(Window.unboundedPreceding, -1)
    oldest = of_id.orderBy(F.col("updated_at").asc_nulls_first(), *ties).rowsBetween(Window.unboundedPreceding, -1)
    timed = source.where(F.col(ID).isNotNull()).select(
        *schema.SOURCE_COLUMNS, F.expr(f"coalesce(created_at, {_ALWAYS})").alias("_written"),
        F.expr(f"coalesce(greatest(created_at, updated_at), {_ALWAYS})").alias("_due"),
    )
    bounded = timed.select(
        "*", F.min("_due").over(newest).alias("_newer_due"),
        F.least(F.min("_due").over(of_id), F.min("_written").over(oldest)).alias("_replaced"),
    )
    due = F.struct(F.col("_due").alias("valid_from"), F.coalesce("_newer_due", F.expr(_NEVER)).alias("valid_to"))
    early = F.struct(F.col("_written").alias("valid_from"), F.col("_replaced").alias("valid_to"))
    held = bounded.select(*schema.SOURCE_COLUMNS, F.explode(F.array(due, early)).alias("_held"))
    return held.select(*schema.SOURCE_COLUMNS, "_held.*").where("valid_from < valid_to")


def rows_as_known(source: DataFrame, changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per requested run (``run_id``, ``as_of``, ``requested_at``) the rows of its month as they stood when it was requested."""
    asked = runs.select("run_id", "requested_at", previous_month_bounds(F.col("as_of")).alias("b")).select("run_id", "requested_at", "b.*")
    versions = version_intervals(source)
    date, held = versions["transaction_date"], (F.col("valid_from") <= F.col("requested_at")) & (F.col("requested_at") < F.col("valid_to"))
    same_month = (F.year(date) == F.col("period_year")) & (F.month(date) == F.col("period_month"))
    start = versions.join(asked, same_month & held).select("run_id", "requested_at", *schema.SOURCE_COLUMNS)
    # The versions lie by id, so the changes come to them and no row moves again.
    return fold_changes(start, changes, "requested_at").where("NOT _removed").select("run_id", *schema.SOURCE_COLUMNS)


def reports_as_known(source: DataFrame, changes: DataFrame, runs: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Both reports of every requested run as they stood at its request; ``report`` names the report."""
    rows = session.stored(rows_as_known(source, changes, runs), "known-rows")
    completed = F.col("transaction_status") == "Completed"
    # The rows move to their cards once for both reports.
    figures = attach_usage_of_sets(rows, ["run_id", "card_number"], {"every": F.lit(True), "completed": completed}, money_scale)
    held = F.array(
        F.struct(F.lit("all_report").alias("report"), F.col("every").alias("figures")),
        F.when(completed, F.struct(F.lit("completed_report").alias("report"), F.col("completed").alias("figures"))),
    )
    reports = derive_year_month(normalize_status(figures.withColumn("_held", F.explode(F.array_compact(held)))))
    return reports.select("*", "_held.report", "_held.figures.*").select("run_id", "report", *schema.REPORT_COLUMNS)
