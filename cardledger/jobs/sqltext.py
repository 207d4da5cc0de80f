"""Helpers that spell column lists and money expressions for the reference SQL."""

from __future__ import annotations

from cardledger import schema

SOURCE_LIST = ", ".join(schema.SOURCE_COLUMNS)
TABLE_LIST = ", ".join(schema.TABLE_COLUMNS)
REPORT_REST = ", ".join(c for c in schema.SOURCE_COLUMNS if c != "card_number")


def qualified_list(alias: str, columns=schema.SOURCE_COLUMNS) -> str:
    return ", ".join(f"{alias}.{c}" for c in columns)


def total(amount: str = "transaction_amount") -> str:
    """Exact sum of two-decimal amounts, as a double."""
    return f"CAST(SUM(CAST({amount} AS DECIMAL(18,2))) AS DOUBLE)"


def average(amount: str = "transaction_amount") -> str:
    return f"({total(amount)} / NULLIF(COUNT({amount}), 0))"


def in_month(ts: str, start: str, end: str) -> str:
    return f"({ts} >= TIMESTAMP '{start}' AND {ts} < TIMESTAMP '{end}')"
