"""The month-end run: provision, load last month, write both reports.

Each step replaces only its period, so running the whole run again after a
stop at any step (or after it finished) leaves exactly what one clean run
writes. Steps run in order and the first failure stops the run. Empty
outputs are skipped and reported, never written.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.periods import Period, previous_month_bounds
from cardledger.operators.analytics import late_months, report_month_counts
from cardledger.operators.filters import filter_completed, filter_months, filter_period
from cardledger.operators.quality import enforce, validation_summary
from cardledger.plans import reports
from cardledger.plans.ingest import ingest_month, ingest_months
from cardledger.sources import tables
from cardledger.sources.files import (
    WriteResult,
    clear_periods,
    read_partitioned,
    resolve_mode,
    write_if_rows,
    write_partitioned,
)
from cardledger.sources.paths import path_exists

STEPS = ("provision", "load", "completed_report", "all_report")


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its table and report folders."""

    db: str
    table: str
    root: str

    @property
    def name(self) -> str:
        return f"{self.db}.{self.table}"

    @property
    def completed_path(self) -> str:
        return f"{self.root}/completed_transactions"

    @property
    def all_path(self) -> str:
        return f"{self.root}/all_transactions"


def month_end_run(
    spark: SparkSession,
    source: DataFrame,
    layout: Layout,
    as_of: dt.datetime,
    steps: tuple[str, ...] = STEPS,
    money_scale: int | None = None,
    fail_rules: tuple[str, ...] | None = None,
) -> list[WriteResult]:
    """Run the month-end steps for the month before ``as_of``; returns one result per written output.

    With ``fail_rules``, the period's source rows are validated before the
    load: violations of those rules stop the run, others are warnings. A run
    whose load finds no rows writes no reports either, even if an earlier load
    left rows of that month in the table.
    """
    period = Period.before(as_of)
    results: list[WriteResult] = []
    if "provision" in steps:
        tables.provision_table(spark, layout.db, layout.table, layout.root)
    if "load" in steps and fail_rules is not None:
        enforce(validation_summary(filter_period(source, period)), fail_rules)
    if "load" in steps:
        results.append(ingest_month(source, layout.name, as_of, "replace_period"))
        if results[-1].status == "skipped":
            return results + [WriteResult(step, 0, "skipped") for step in ("completed_report", "all_report") if step in steps]
    loaded = tables.scan_period(spark, layout.name, period) if ({"completed_report", "all_report"} & set(steps)) else None
    if "completed_report" in steps:
        report = reports.report_completed(loaded, period, money_scale)
        results.append(write_if_rows(report, layout.completed_path, "completed_report", made_from=filter_completed(loaded)))
    if "all_report" in steps:
        report = reports.report_all(loaded, period, money_scale)
        results.append(write_if_rows(report, layout.all_path, "all_report", made_from=loaded))
    return results


def rewrite_reports(rows: DataFrame, layout: Layout, months: list[tuple[int, int]], money_scale: int | None = None) -> None:
    """Replace both reports of the listed months in their folders; other months stay as they are.

    A month that has no rows left for a report loses the report's old rows. ``rows`` are read twice.
    """
    sets = {"every": F.lit(True), "completed": F.col("transaction_status") == "Completed"}
    write_reports(reports.with_figures(filter_months(rows, months), sets, money_scale), layout, months)


def write_reports(rows: DataFrame, layout: Layout, months: list[tuple[int, int]]) -> None:
    """:func:`rewrite_reports` from rows that :func:`reports.with_figures` stored, with the figures of both reports.

    Stored in the order of their months, they are written without another shuffle.
    """
    spark = rows.sparkSession
    counts = {(r["year"], r["month"]): r for r in report_month_counts(filter_months(rows, months)).collect()}
    for completed, path, held in ((True, layout.completed_path, "completed_rows"), (False, layout.all_path, "all_rows")):
        filled = [m for m in months if m in counts and counts[m][held] > 0]
        if filled:
            write_partitioned(reports.report_from_figures(rows, filled, completed), path)
        clear_periods(spark, path, [m for m in months if m not in filled])


def run_with_late_months(
    spark: SparkSession,
    source: DataFrame,
    layout: Layout,
    previous_run: dt.datetime,
    this_run: dt.datetime,
    money_scale: int | None = None,
) -> list[tuple[int, int]]:
    """The month-end run that also loads late rows; returns the (year, month) pairs loaded.

    The month before ``this_run`` and every earlier month with rows created
    since ``previous_run`` are loaded again into the live table from all their
    source rows, and both reports of these months are written again.
    """
    last = Period.before(this_run)
    tables.provision_table(spark, layout.db, layout.table, layout.root)
    listed = {(last.year, last.month), *tables.partition_values(late_months(source, previous_run, this_run, last.start))}
    held = report_month_counts(filter_months(source, sorted(listed)))
    months = sorted(tables.partition_values(held))
    if months:
        ingest_months(source, layout.name, months)
        loaded = tables.rows_in_partitions(spark.table(layout.name), months)
        rewrite_reports(loaded, layout, months, money_scale)
    return months


def rows_present(spark: SparkSession, layout: Layout, period: Period) -> list[tuple[str, int]]:
    """Rows each output holds for the period."""
    def folder(path: str) -> int:
        if not path_exists(spark, path):
            return 0
        df = read_partitioned(spark, path)
        return df.where((F.col("year") == period.year) & (F.col("month") == period.month)).count()

    return [
        ("table", tables.scan_period(spark, layout.name, period).count()),
        ("completed_report", folder(layout.completed_path)),
        ("all_report", folder(layout.all_path)),
    ]


def run_counts(runs: DataFrame, source: DataFrame) -> DataFrame:
    """Per requested run: its period, the period's rows and completed rows, and written or skipped.

    The month counts come from one aggregation over the source, joined to
    the runs, instead of one scan per run.
    """
    periods = runs.select("run_id", previous_month_bounds(F.col("as_of")).alias("b")).select(
        "run_id", F.col("b.period_year").alias("period_year"), F.col("b.period_month").alias("period_month")
    )
    counts = report_month_counts(source).withColumnsRenamed({"year": "period_year", "month": "period_month"})
    joined = periods.join(F.broadcast(counts), ["period_year", "period_month"], "left")
    return joined.select(
        "run_id",
        "period_year",
        "period_month",
        F.coalesce("all_rows", F.lit(0)).alias("all_rows"),
        F.coalesce("completed_rows", F.lit(0)).alias("completed_rows"),
        F.when(F.coalesce("all_rows", F.lit(0)) > 0, "written").otherwise("skipped").alias("status"),
    )


def _segments(requests: list[tuple[int, int, int, str]]) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Consecutive runs of one mode, in request order; each replace_table run stands alone."""
    segments: list[tuple[str, list[tuple[int, int, int]]]] = []
    for run_id, year, month, mode in requests:
        if segments and segments[-1][0] == mode and mode != "replace_table":
            segments[-1][1].append((run_id, year, month))
        else:
            segments.append((mode, [(run_id, year, month)]))
    return segments


def backfill_reports(
    spark: SparkSession, runs: DataFrame, source: DataFrame, layout: Layout, money_scale: int | None = None
) -> DataFrame:
    """Write both reports for every requested run, in request order and each run's mode; the rows written per run.

    Consecutive runs of the same mode are written together: a stretch of
    replace_period runs is one dynamic overwrite of their periods, a stretch
    of appends is one append in which each period's rows appear once per run.
    The result is the same as writing run by run. Empty periods are skipped.
    The request list is the report_runs table, one small row per request.
    """
    requests = [
        (r["run_id"], r["b"]["period_year"], r["b"]["period_month"], resolve_mode(r["mode"]))
        for r in runs.select("run_id", previous_month_bounds(F.col("as_of")).alias("b"), "mode", "requested_at")
        .orderBy("requested_at", "run_id").collect()
    ]
    results = []
    for mode, members in _segments(requests):
        runs_of = Counter((year, month) for _, year, month in members)
        written = [
            _write_periods(source, runs_of, completed, path, mode, money_scale)
            for completed, path in ((True, layout.completed_path), (False, layout.all_path))
        ]
        for run_id, year, month in members:
            completed_rows, all_rows = (rows[year, month] for rows in written)
            results.append((run_id, year, month, all_rows, completed_rows, "written" if all_rows else "skipped"))
    return spark.createDataFrame(
        results, "run_id long, period_year int, period_month int, all_rows long, completed_rows long, status string"
    )


def _write_periods(
    source: DataFrame, runs_of: Counter, completed: bool, path: str, mode: str, money_scale: int | None
) -> dict[tuple[int, int], int]:
    """Write one report for the given periods; the rows that each run of a period wrote."""
    periods = sorted(runs_of)
    chosen = filter_months(source, periods)
    if (filter_completed(chosen) if completed else chosen).isEmpty():
        return dict.fromkeys(periods, 0)
    rows = reports.reports_for_periods(source, periods, completed, money_scale)
    of_period = {(y, m): (F.col("year") == y) & (F.col("month") == m) for y, m in periods}
    written = Observation()
    rows = rows.observe(written, *[F.count_if(cond).alias(f"{y}-{m}") for (y, m), cond in of_period.items()])
    if mode == "append":
        copies = F.lit(1)
        for period, cond in of_period.items():
            copies = F.when(cond, runs_of[period]).otherwise(copies)
        rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")
    write_partitioned(rows, path, mode, rebalance=True)
    return {(y, m): written.get[f"{y}-{m}"] for y, m in periods}
