"""Binding raw text records to the fixed 22-column schema.

Each field is trimmed and an empty field means NULL. A non-empty field that
does not parse for its column's type becomes NULL and its column name is
listed in ``bad_fields``; text columns never fail. Parsing is done with
built-in expressions (patterns and ``try_`` casts), so it runs inside
generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger import schema

KEY_COLUMNS = ("source_file", "line_no")
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ID_PATTERN = r"^\d+$"
INT_PATTERN = r"^-?\d+$"
AMOUNT_PATTERN = r"^-?\d+(\.\d+)?$"
TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def _field(name: str) -> Column:
    text = F.trim(F.col(name))
    return F.when(text != "", text)


def parse_field(name: str, text: Column) -> Column:
    """The typed value of one trimmed, non-empty field, or NULL when it does not parse."""
    dtype = schema.TYPES[name].simpleString()
    if dtype == "bigint":
        return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))
    if dtype == "int":
        return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))
    if dtype == "double":
        return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))
    if dtype == "timestamp_ntz":
        parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
        return F.when(text.rlike(TIMESTAMP_PATTERN), parsed)
    if dtype == "boolean":
        word = F.lower(text)
        return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
    return text


def check_shape(df: DataFrame, keys: tuple[str, ...] = KEY_COLUMNS) -> None:
    """Raise unless the records carry exactly the key columns and the 22 source columns."""
    expected = set(keys) | set(schema.SOURCE_COLUMNS)
    got = set(df.columns)
    if got != expected:
        raise ValueError(
            f"records do not match the schema: missing {sorted(expected - got)}, extra {sorted(got - expected)}"
        )


def typed_ingest(df: DataFrame, keys: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Key columns, the 22 typed columns in source order, then ``bad_fields``."""
    check_shape(df, keys)
    texts = {c: _field(c) for c in schema.SOURCE_COLUMNS}
    values = {c: parse_field(c, texts[c]) for c in schema.SOURCE_COLUMNS}
    bad = F.array_compact(
        F.array(*[F.when(texts[c].isNotNull() & values[c].isNull(), F.lit(c)) for c in schema.SOURCE_COLUMNS])
    )
    return df.select(
        *keys, *[values[c].cast(schema.TYPES[c]).alias(c) for c in schema.SOURCE_COLUMNS], bad.alias("bad_fields")
    )


def bad_field_counts(typed: DataFrame) -> DataFrame:
    """Per (source_file, column_name) with failures: failing fields and the file's row count."""
    per_file = typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    failures = (
        typed.select("source_file", F.explode("bad_fields").alias("column_name"))
        .groupBy("source_file", "column_name")
        .agg(F.count(F.lit(1)).alias("bad_fields"))
    )
    return failures.join(per_file, "source_file").select("source_file", "column_name", "bad_fields", "file_rows")


def split_records(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows and quarantined rows (with ``reasons``) of a typed export.

    A row is bad when a field failed to parse or it has no transaction id.
    """
    reasons = F.when(F.col("transaction_id").isNull() & ~F.array_contains("bad_fields", "transaction_id"),
                     F.array_append("bad_fields", F.lit("transaction_id"))).otherwise(F.col("bad_fields"))
    marked = typed.withColumn("reasons", reasons)
    good = marked.where(F.size("reasons") == 0).drop("reasons", "bad_fields")
    bad = marked.where(F.size("reasons") > 0).select(*KEY_COLUMNS, "reasons")
    return good, bad


def first_per_id(good: DataFrame) -> DataFrame:
    """One row per transaction id: the one at the lowest (source_file, line_no).

    The first-row filter lets Spark keep one row per id in every task before
    the shuffle, so repeats collapse early.
    """
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*KEY_COLUMNS))
    return good.withColumn("_rn", first).where(F.col("_rn") == 1).select(*schema.SOURCE_COLUMNS)
