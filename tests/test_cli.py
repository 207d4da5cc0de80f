import datetime as dt
import json

from cardledger import cli, session


def test_parse_month_end():
    args = cli.parse_args(["month-end", "--as-of", "2025-01-15", "--root", "/w", "--source-parquet", "/s"])
    assert args.as_of == dt.datetime(2025, 1, 15) and args.db == "cards" and args.fail_rules is None


def test_resolve_job():
    from cardledger.jobs import analytics

    assert cli.resolve_job("analytics.merchant_monthly_totals") is analytics.merchant_monthly_totals


def test_month_end_from_command_line(spark, sf001, capsys):
    root = session.new_run_dir(spark, "cli")
    cli.main(["month-end", "--as-of", "2025-01-15", "--root", root, "--db", session.unique_name("cli"),
              "--source-parquet", f"{sf001}/card_txn.parquet"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert [r["output"] for r in out] == ["table", "completed_report", "all_report"]
    assert all(r["status"] == "written" for r in out)


def test_job_from_command_line(spark, sf001):
    out = session.new_run_dir(spark, "cli_job")
    cli.main(["job", "analytics.merchant_monthly_totals", sf001, out])
    assert spark.read.parquet(out).columns == ["month", "merchant_id", "rows", "cards", "total_spent"]
