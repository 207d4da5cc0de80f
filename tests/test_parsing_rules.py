"""Field parsing and length rules on hand-made records.

Every value below is made up for the test, including the card numbers.
"""

import datetime as dt

import pytest

from cardledger import schema
from cardledger.operators import quality
from cardledger.sources import text_records


def _record(spark, **fields):
    base = {c: "" for c in ("source_file", "line_no", *schema.SOURCE_COLUMNS)}
    base.update(source_file="f.csv", line_no="1", **fields)
    cols = ("source_file", "line_no", *schema.SOURCE_COLUMNS)
    df = spark.createDataFrame([tuple(base[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    return df.withColumn("line_no", df.line_no.cast("bigint"))


@pytest.mark.parametrize(
    "column,text,value,bad",
    [
        ("transaction_id", " 42 ", 42, False),
        ("transaction_id", "TX-42", None, True),
        ("transaction_id", "", None, False),
        ("card_issuer_id", "12a", None, True),
        ("card_issuer_id", "-7", -7, False),
        ("transaction_amount", "1,234.50", None, True),
        ("transaction_amount", "$5.00", None, True),
        ("transaction_amount", "N/A", None, True),
        ("transaction_amount", "-12.5", -12.5, False),
        ("transaction_date", "2025-02-30 10:00:00", None, True),
        ("transaction_date", "2025-02-03T10:00:00", None, True),
        ("transaction_date", "03/02/2025 10:00", None, True),
        ("transaction_date", "2025-02-03 10:00:00", dt.datetime(2025, 2, 3, 10), False),
        ("fraud_flag", "TRUE", True, False),
        ("fraud_flag", "0", False, False),
        ("fraud_flag", "yes", None, True),
        ("card_number", "4.12E+15", "4.12E+15", False),
        ("card_holder_name", "  Ana Lima  ", "Ana Lima", False),
    ],
)
def test_field_rules(spark, column, text, value, bad):
    row = text_records.typed_ingest(_record(spark, **{column: text})).first()
    assert row[column] == value
    assert (column in row.bad_fields) == bad


def test_wrong_shape_is_an_error(spark):
    df = _record(spark).drop("cvv_code")
    with pytest.raises(ValueError, match="cvv_code"):
        text_records.typed_ingest(df)


def test_missing_id_quarantines(spark):
    good, bad = text_records.split_records(text_records.typed_ingest(_record(spark, transaction_id="")))
    assert good.count() == 0 and bad.first().reasons == ["transaction_id"]


def _txn(spark, **kw):
    row = {c: None for c in schema.SOURCE_COLUMNS}
    row.update(transaction_id=1, **kw)
    return spark.createDataFrame([tuple(row[c] for c in schema.SOURCE_COLUMNS)], schema.source_schema())


def test_card_length_counts_bytes_and_width_counts_characters(spark):
    # 16 characters but 17 bytes: the length rule fails, the width rule passes.
    df = _txn(spark, card_number="400000000000000é", cvv_code="1234", card_holder_name="É" * 100)
    assert [r.column_name for r in quality.check_card_length(df).collect()] == ["card_number"]
    assert sorted(r.column_name for r in quality.check_widths(df).collect()) == ["cvv_code"]
    masked = _txn(spark, card_number="************1234")
    assert quality.check_card_length(masked).isEmpty()


def test_empty_string_is_not_null(spark):
    df = _txn(spark, card_id="")
    assert "card_id" not in {r.column_name for r in quality.check_not_null(df).collect()}
    assert "card_number" in {r.column_name for r in quality.check_not_null(df).collect()}


def test_typed_rows_rejects_other_shapes(spark):
    from cardledger.plans.ingest import typed_rows

    df = _txn(spark)
    assert typed_rows(df).columns == list(schema.SOURCE_COLUMNS)
    with pytest.raises(ValueError, match="extra"):
        typed_rows(df.withColumn("surplus", df.transaction_id))
    with pytest.raises(ValueError, match="missing"):
        typed_rows(df.drop("cvv_code"))
