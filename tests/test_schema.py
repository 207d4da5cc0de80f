"""The declared text widths and required columns, written out."""

from cardledger import schema


def test_text_widths():
    assert dict(schema.WIDTHS) == {
        "card_id": 20,
        "card_number": 16,
        "card_holder_name": 100,
        "card_type": 20,
        "card_expiry": 20,
        "cvv_code": 3,
        "issuer_bank_name": 100,
        "merchant_id": 50,
        "transaction_status": 20,
        "transaction_type": 20,
        "payment_method": 20,
        "card_country": 50,
        "billing_address": 255,
        "shipping_address": 255,
    }


def test_only_addresses_flags_and_row_times_may_be_missing():
    optional = set(schema.SOURCE_COLUMNS) - set(schema.NOT_NULL_COLUMNS)
    assert optional == {
        "billing_address", "shipping_address", "fraud_flag", "fraud_alert_sent", "created_at", "updated_at"
    }
