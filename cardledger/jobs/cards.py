"""Jobs on cards: numbers behind damaged ones, refunds and the purchases they give back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import session
from cardledger.functions.periods import Period, in_period
from cardledger.jobs import DEFAULT_AS_OF, MONEY_SCALE, read_table
from cardledger.jobs.changes import DEDUPE_TRANSACTIONS_SQL, UPSERT_EXTRACT_INTO_WAREHOUSE_SQL, upsert_extract_into_warehouse
from cardledger.operators import damaged_cards, fraud_sources, level_shifts, refunds
from cardledger.operators.changes import dedupe_transactions
from cardledger.sources import card_index

# Reference SQL: damaged numbers compared with every full number.
RESOLVE_DAMAGED_CARDS_SQL = (
    "WITH p AS (SELECT DISTINCT card_number, card_id FROM card_txn WHERE card_number IS NOT NULL), "
    "f AS (SELECT * FROM p WHERE regexp_full_match(card_number, '[0-9]{16}')), "
    "d AS (SELECT *, replace(card_number, ' ', '') AS rest FROM p WHERE NOT regexp_full_match(card_number, '[0-9]{16}')), "
    "m AS (SELECT d.card_number, d.card_id, f.card_number AS fits, coalesce(f.card_id = d.card_id, false) AS own FROM d "
    "LEFT JOIN f ON regexp_full_match(d.rest, '[0-9*]*') AND f.card_number LIKE replace(d.rest, '*', '_') || '%'), "
    "c AS (SELECT card_number, card_id, COUNT(DISTINCT fits) FILTER (WHERE own) AS own, min(fits) FILTER (WHERE own) AS own_number, "
    "COUNT(DISTINCT fits) AS every, min(fits) AS any_number FROM m GROUP BY ALL) "
    "SELECT card_number, card_id, CASE WHEN own = 1 THEN own_number WHEN own = 0 AND every = 1 THEN any_number END AS full_number, "
    "CASE WHEN own > 0 THEN own ELSE every END AS candidates FROM c"
)

# Reference SQL: cards at each merchant in the two periods before their first fraud, and the sign test term by term.
COMMON_FRAUD_MERCHANTS_SQL = (
    f"WITH t AS (SELECT * FROM ({DEDUPE_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL AND card_number IS NOT NULL "
    "AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL), "
    "f AS (SELECT card_number, min(transaction_date) AS f FROM t WHERE fraud_flag GROUP BY 1 "
    "HAVING min(transaction_date) >= (SELECT min(transaction_date) FROM t) + INTERVAL 60 DAY), "
    "v AS (SELECT merchant_id, t.card_number, bool_or(transaction_date >= f - INTERVAL 30 DAY) AS b, bool_or(transaction_date < f - INTERVAL 30 DAY) AS c "
    "FROM t JOIN f ON t.card_number = f.card_number WHERE transaction_date < f AND transaction_date >= f - INTERVAL 60 DAY GROUP BY ALL), "
    "m AS (SELECT merchant_id, COUNT(*) FILTER (WHERE b AND NOT c) AS x, COUNT(*) FILTER (WHERE c AND NOT b) AS y FROM v GROUP BY 1 HAVING x + y > 0), "
    "p AS (SELECT *, (SELECT SUM(exp(lgamma(x + y + 1) - lgamma(k + 1) - lgamma(x + y - k + 1) - (x + y) * ln(2))) FROM range(x, x + y + 1) r(k)) AS p FROM m) "
    "SELECT merchant_id, x AS cards_before, y AS cards_control, p AS p_value, p * COUNT(*) OVER () <= 0.05 AS suspicious FROM p"
)

# Reference SQL: every row of the merged table whose card had its first fraud in December 2024.
CARD_HISTORY_LOOKUP_SQL = (
    f"WITH w AS ({UPSERT_EXTRACT_INTO_WAREHOUSE_SQL}), "
    "f AS (SELECT card_id FROM w WHERE fraud_flag GROUP BY card_id HAVING date_trunc('month', min(transaction_date)) = DATE '2024-12-01') "
    "SELECT w.* FROM w SEMI JOIN f ON w.card_id = f.card_id"
)


def resolve_damaged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full card number behind each spaced, cut or masked one, so that a card's totals can be brought together."""
    return damaged_cards.resolve_damaged_cards(read_table(spark, data_dir, "card_txn"))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase that each refund gives back, so that spending can be stated net of refunds."""
    return refunds.match_refunds(dedupe_transactions(read_table(spark, data_dir, "card_txn")))


def common_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants that cards visited shortly before their first fraud, more often than chance explains."""
    return fraud_sources.common_fraud_merchants(dedupe_transactions(read_table(spark, data_dir, "card_txn")))


def merchant_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The levels of every merchant's daily card turnover."""
    return level_shifts.merchant_level_shifts(dedupe_transactions(read_table(spark, data_dir, "card_txn")), MONEY_SCALE)


def card_history_lookup(spark: SparkSession, data_dir: str, card_ids: list[str] | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The complete history of the given cards from the merged table; by default of those with their first fraud in the month before ``as_of``."""
    table = upsert_extract_into_warehouse(spark, data_dir)
    path = session.new_run_dir(spark, "transactions-by-card")
    card_index.file_by_card(table, path)
    if card_ids is None:
        first = table.where("fraud_flag").groupBy("card_id").agg(F.min("transaction_date").alias("first"))
        cards = first.where(in_period(F.col("first"), Period.before(as_of)))
    else:
        cards = spark.createDataFrame([(c,) for c in card_ids], "card_id string")
    return card_index.card_history(spark, path, cards)
