"""Card numbers replaced by keyed tokens, for tables that leave the secure zone."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schema

KEY_BYTES = 16


def tokenize_card_numbers(df: DataFrame, key: bytes) -> DataFrame:
    """``card_token`` in place of the card number, and no CVV; the other columns are unchanged.

    A token is the HMAC-SHA256 of the card number's exact text, so that equal numbers
    keep equal tokens in every table and run with the same key, and nobody can
    find a number by trying all of them without it. NULL stays NULL.

    The key is used in a Python function on purpose: as an argument of a SQL
    function it would show in query plans and event logs.
    """
    if len(key) < KEY_BYTES:
        raise ValueError(f"the key must have at least {KEY_BYTES} bytes")

    @F.pandas_udf("string")
    def token(numbers: pd.Series) -> pd.Series:
        tokens = {n: hmac.digest(key, n.encode(), "sha256").hex() for n in numbers.dropna().unique()}
        return numbers.map(tokens).astype(object).where(numbers.notna(), None)

    kept = [c for c in schema.SOURCE_COLUMNS if c not in ("card_number", "cvv_code")]
    return df.select(token("card_number").alias("card_token"), *kept)
