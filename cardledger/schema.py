"""The one column specification of a card transaction.

The source table declares 22 columns with NOT NULL rules, text widths and a
card-number length check. Everything else (the Spark schema, the warehouse
DDL, the quality checks) is derived from the list below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    not_null: bool = False
    width: int | None = None


# The source columns in source order: name, type, NOT NULL at the source,
# declared text width in characters.
COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("transaction_id", T.LongType(), True),
    ColumnSpec("card_id", T.StringType(), True, 20),
    ColumnSpec("card_number", T.StringType(), True, 16),
    ColumnSpec("card_holder_name", T.StringType(), True, 100),
    ColumnSpec("card_type", T.StringType(), True, 20),
    ColumnSpec("card_expiry", T.StringType(), True, 20),
    ColumnSpec("cvv_code", T.StringType(), True, 3),
    ColumnSpec("issuer_bank_name", T.StringType(), True, 100),
    ColumnSpec("card_issuer_id", T.IntegerType(), True),
    ColumnSpec("transaction_amount", T.DoubleType(), True),
    ColumnSpec("transaction_date", T.TimestampNTZType(), True),
    ColumnSpec("merchant_id", T.StringType(), True, 50),
    ColumnSpec("transaction_status", T.StringType(), True, 20),
    ColumnSpec("transaction_type", T.StringType(), True, 20),
    ColumnSpec("payment_method", T.StringType(), True, 20),
    ColumnSpec("card_country", T.StringType(), True, 50),
    ColumnSpec("billing_address", T.StringType(), False, 255),
    ColumnSpec("shipping_address", T.StringType(), False, 255),
    ColumnSpec("fraud_flag", T.BooleanType()),
    ColumnSpec("fraud_alert_sent", T.BooleanType()),
    ColumnSpec("created_at", T.TimestampNTZType()),
    ColumnSpec("updated_at", T.TimestampNTZType()),
)

SOURCE_COLUMNS: tuple[str, ...] = tuple(c.name for c in COLUMNS)
NOT_NULL_COLUMNS: tuple[str, ...] = tuple(c.name for c in COLUMNS if c.not_null)
WIDTHS: dict[str, int] = {c.name: c.width for c in COLUMNS if c.width is not None}
TYPES: dict[str, T.DataType] = {c.name: c.dtype for c in COLUMNS}

PARTITION_COLUMNS: tuple[str, ...] = ("year", "month")
TABLE_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS + PARTITION_COLUMNS

# Usage figures attached to report rows, in output order.
USAGE_COLUMNS: tuple[str, ...] = ("total_spent", "transaction_count", "avg_transaction_amount")

# Report rows: the card number first, the other 21 source columns, the card's
# figures, then the partition columns.
REPORT_COLUMNS: tuple[str, ...] = (
    ("card_number",)
    + tuple(c for c in SOURCE_COLUMNS if c != "card_number")
    + USAGE_COLUMNS
    + PARTITION_COLUMNS
)

CARD_NUMBER_LENGTH = 16


def source_schema() -> T.StructType:
    """Spark schema of the 22 source columns, all nullable as stored."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in COLUMNS])


def table_schema() -> T.StructType:
    """Schema of the warehouse table: the source columns, then year and month."""
    fields = list(source_schema().fields)
    fields += [T.StructField(p, T.IntegerType(), True) for p in PARTITION_COLUMNS]
    return T.StructType(fields)


def report_schema() -> T.StructType:
    """Schema of the report rows."""
    types = {f.name: f.dataType for f in table_schema()}
    types |= {"total_spent": T.DoubleType(), "transaction_count": T.LongType(), "avg_transaction_amount": T.DoubleType()}
    return T.StructType([T.StructField(c, types[c], True) for c in REPORT_COLUMNS])


def text_schema(extra: tuple[str, ...] = ()) -> T.StructType:
    """All 22 columns as text, as a CSV export carries them."""
    names = extra + SOURCE_COLUMNS
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def table_ddl() -> str:
    """Column list for CREATE TABLE, partition columns included."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in table_schema().fields)
