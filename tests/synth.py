"""Reproducible synthetic card transactions, generated in parallel.

One ``spark.range`` covers every requested month; each value is drawn from
a hash of (seed, field, key), so the rows do not depend on how the range is
partitioned and any slice can be regenerated alone. Value ranges and
proportions follow the sample data the reporting jobs were written for:
amounts 1 to 5000 with two decimals, a transaction on day 1 to 28 of its
month, ``updated_at`` 0 to 30 days later, expiry 1 to 5 years ahead, half
the shipping addresses missing, 5% fraud of which 70% alerted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schema

# Categorical values of the sample data.
CARD_TYPES = ("Visa", "MasterCard", "Amex", "Discover")
STATUSES = ("Completed", "Pending", "Failed")
TYPES = ("Purchase", "Refund", "Withdrawal")
METHODS = ("Online", "In-Store", "Mobile")
COUNTRIES = ("USA", "UK", "Canada", "Australia", "India", "Germany", "France", "Brazil", "Japan", "UAE")
MERCHANTS = 10

# Invented name and address parts.
FIRST_NAMES = ("Avery", "Jordan", "Riley", "Morgan", "Casey", "Quinn", "Harper", "Rowan", "Emerson", "Sawyer")
LAST_NAMES = ("Lindqvist", "Okafor", "Moreau", "Tanaka", "Novak", "Castillo", "Brennan", "Haddad", "Kowalski", "Ferreira")
STREETS = ("Maple", "Harbor", "Granite", "Willow", "Juniper", "Orchard", "Summit", "Bramble")
SUFFIXES = ("St", "Ave", "Rd", "Ln", "Blvd", "Ct")
CITIES = ("Eastbrook", "Millbrae Falls", "Port Carrow", "Ashford Hill", "Redmere", "Lakeport")


def draw(seed: int, field: str, key: Column) -> Column:
    """A uniform integer in [0, 2^32) from the first 8 hex digits of md5(seed:field:key)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(values: tuple[str, ...], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def between(h: Column, low: int, high: int) -> Column:
    """An integer in [low, high]."""
    return F.lit(low) + F.pmod(h, F.lit(high - low + 1))


def _address(seed: int, field: str, key: Column) -> Column:
    return F.concat_ws(
        ", ",
        F.concat_ws(
            " ",
            between(draw(seed, f"{field}-no", key), 100, 9999).cast("string"),
            pick(STREETS, draw(seed, f"{field}-street", key)),
            pick(SUFFIXES, draw(seed, f"{field}-suffix", key)),
        ),
        pick(CITIES, draw(seed, f"{field}-city", key)),
        F.lpad(between(draw(seed, f"{field}-zip", key), 0, 99999).cast("string"), 5, "0"),
    )


def synth_identities(df: DataFrame, seed: int, n_cards: int | None) -> DataFrame:
    """Card id, 16-digit number, holder name and billing address; ``n_cards`` makes cards repeat."""
    card = F.pmod(draw(seed, "card", F.col("transaction_id")), F.lit(n_cards)) if n_cards else F.col("transaction_id")
    df = df.withColumn("_card", card)
    c = F.col("_card")
    digits = F.concat(
        F.lpad(F.pmod(draw(seed, "num-hi", c), F.lit(100_000_000)).cast("string"), 8, "0"),
        F.lpad(F.pmod(draw(seed, "num-lo", c), F.lit(100_000_000)).cast("string"), 8, "0"),
    )
    return df.withColumns(
        {
            "card_id": F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("card-id"), c.cast("string"))), 1, 20),
            "card_number": digits,
            "card_holder_name": F.concat_ws(" ", pick(FIRST_NAMES, draw(seed, "first", c)), pick(LAST_NAMES, draw(seed, "last", c))),
            "card_type": pick(CARD_TYPES, draw(seed, "type", c)),
            "cvv_code": between(draw(seed, "cvv", c), 100, 999).cast("string"),
            "card_issuer_id": between(draw(seed, "issuer", c), 1000, 9999).cast("int"),
            "billing_address": _address(seed, "billing", c),
        }
    )


def synth_attributes(df: DataFrame, seed: int, bank: str) -> DataFrame:
    """Uniform categorical picks, a constant bank, and amount in range."""
    k = F.col("transaction_id")
    merchant = F.concat_ws(
        "-", F.lit("merchant"), F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("merchant"),
                                                            F.pmod(draw(seed, "merchant", k), F.lit(MERCHANTS)).cast("string"))), 1, 27)
    )
    return df.withColumns(
        {
            "issuer_bank_name": F.lit(bank),
            "transaction_amount": (between(draw(seed, "amount", k), 100, 500_000) / 100.0).cast("double"),
            "merchant_id": merchant,
            "transaction_status": pick(STATUSES, draw(seed, "status", k)),
            "transaction_type": pick(TYPES, draw(seed, "kind", k)),
            "payment_method": pick(METHODS, draw(seed, "method", k)),
            "card_country": pick(COUNTRIES, draw(seed, "country", k)),
        }
    )


def synth_timestamps(df: DataFrame, seed: int, as_of: dt.datetime) -> DataFrame:
    """Time on day 1 to 28 of the row's month; created at that time; updated 0 to 30 days later."""
    k = F.col("transaction_id")
    ts = F.make_timestamp_ntz(
        F.col("_year"), F.col("_month"), between(draw(seed, "day", k), 1, 28),
        between(draw(seed, "hour", k), 0, 23), between(draw(seed, "minute", k), 0, 59),
        between(draw(seed, "second", k), 0, 59).cast("decimal(8,6)"),
    )
    expiry = F.date_add(F.lit(as_of.date()), between(draw(seed, "expiry", F.col("_card")), 365, 5 * 365).cast("int"))
    return df.withColumns(
        {
            "transaction_date": ts,
            "created_at": ts,
            "updated_at": ts + F.make_dt_interval(between(draw(seed, "updated", k), 0, 30).cast("int")),
            "card_expiry": F.date_format(expiry, "yyyy-MM-dd"),
        }
    )


def synth_flags(df: DataFrame, seed: int) -> DataFrame:
    """Shipping address missing half the time; fraud 5%; an alert for 70% of fraud rows only."""
    k = F.col("transaction_id")
    fraud = F.pmod(draw(seed, "fraud", k), F.lit(100)) < 5
    return df.withColumns(
        {
            "shipping_address": F.when(F.pmod(draw(seed, "ship", k), F.lit(2)) == 0, _address(seed, "shipping", k)),
            "fraud_flag": fraud,
            "fraud_alert_sent": fraud & (F.pmod(draw(seed, "alert", k), F.lit(100)) < 70),
        }
    )


def synth_transactions(
    spark: SparkSession,
    year: int,
    months: tuple[int, ...] = tuple(range(1, 13)),
    rows_per_month: int = 10_000,
    seed: int = 42,
    n_cards: int | None = None,
    as_of: dt.datetime | None = None,
    bank: str = "Example Bank",
    num_partitions: int | None = None,
) -> DataFrame:
    """``rows_per_month`` rows for each month, ids ``(month-1)*n + 1`` upward, all 22 source columns."""
    as_of = as_of or dt.datetime(year, 1, 1)
    n = rows_per_month
    base = spark.range(0, len(months) * n, numPartitions=num_partitions)
    month = F.element_at(F.array(*[F.lit(m) for m in months]), (F.floor(F.col("id") / n) + 1).cast("int"))
    df = base.select(
        (((month - 1) * n) + F.pmod(F.col("id"), F.lit(n)) + 1).cast("bigint").alias("transaction_id"),
        F.lit(year).alias("_year"),
        month.alias("_month"),
    )
    df = synth_identities(df, seed, n_cards)
    df = synth_attributes(df, seed, bank)
    df = synth_timestamps(df, seed, as_of)
    df = synth_flags(df, seed)
    return df.select(*[F.col(c).cast(schema.TYPES[c]).alias(c) for c in schema.SOURCE_COLUMNS])
