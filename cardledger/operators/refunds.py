"""Refunds matched one to one with the purchases they give back.

Refunds are served in time order, and each takes the latest purchase of the same card
and merchant that is still free, earlier and large enough. Served one after another
that would be a single task for a card that holds a tenth of all rows. So the purchases of
a busy card and merchant are cut into segments of time, each worked on by itself. A
refund first applies to its own segment, whose purchases are later than all others
it could take. If it gets none, it applies to the latest earlier segment with a large enough
purchase, where it may displace a refund that is served after it; that one moves on
in turn. Only segments with new applicants are worked on again. As every purchase
goes by the same order of refunds, the outcome doesn't depend on the order of
applications: it equals serving the refunds one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger import session
from cardledger.functions import categories

GROUP = ["card_number", "merchant_id"]
# Rows of one card and merchant above which its time is cut into segments of about this size.
SEGMENT_ROWS = 50_000
_BLOCK = 128

_APPLICATIONS = (
    "card_number string, merchant_id string, segment int, transaction_date timestamp_ntz, refund_id long, refund_amount double, "
    "purchase_id long, purchase_amount double"
)


class _FreePurchases:
    """Purchases in time order, of which the latest large enough one can be taken."""

    def __init__(self) -> None:
        self.rows: list[tuple[int, float]] = []
        self.amounts: list[float] = []
        self.most: list[float] = []

    def add(self, purchase_id: int, amount: float) -> None:
        if len(self.rows) % _BLOCK == 0:
            self.most.append(0.0)
        self.rows.append((purchase_id, amount))
        self.amounts.append(amount)
        self.most[-1] = max(self.most[-1], amount)

    def take(self, least: float) -> tuple[int, float] | tuple[None, None]:
        for block in range(len(self.most) - 1, -1, -1):
            if self.most[block] >= least:
                begin = block * _BLOCK
                part = self.amounts[begin : begin + _BLOCK]
                at = next(k for k in range(len(part) - 1, -1, -1) if part[k] >= least)
                # Amounts are above 0, so a taken purchase fits no refund.
                self.amounts[begin + at] = part[at] = 0.0
                self.most[block] = max(part)
                return self.rows[begin + at]
        return None, None


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each refund its purchase; rows come by card, merchant and segment, each in time order."""
    current, free = None, _FreePurchases()
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in (*GROUP, "segment")))
        refunds, taken = [], []
        columns = (batch.column(c).to_pylist() for c in ("is_refund", "transaction_id", "transaction_amount"))
        for row, (key, is_refund, number, amount) in enumerate(zip(keys, *columns)):
            if key != current:
                current, free = key, _FreePurchases()
            if is_refund:
                refunds.append(row)
                taken.append(free.take(amount))
            else:
                free.add(number, amount)
        kept = batch.take(pa.array(refunds, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                *(kept.column(c) for c in (*GROUP, "segment", "transaction_date", "transaction_id", "transaction_amount")),
                pa.array([t[0] for t in taken], pa.int64()), pa.array([t[1] for t in taken], pa.float64()),
            ],
            [c.split()[0] for c in _APPLICATIONS.split(", ")],
        )


def _served(rows: DataFrame) -> DataFrame:
    # At equal times refunds come first, as a purchase must be strictly earlier.
    order = [*GROUP, "segment", "transaction_date", F.desc("is_refund"), "transaction_id"]
    ready = rows.select(*GROUP, "segment", "transaction_date", "is_refund", "transaction_id", "transaction_amount")
    return ready.repartition(*GROUP, "segment").sortWithinPartitions(*order).mapInArrow(_serve, _APPLICATIONS)


def _as_rows(applications: DataFrame) -> DataFrame:
    return applications.selectExpr(
        *GROUP, "segment", "transaction_date", "true AS is_refund", "refund_id AS transaction_id", "refund_amount AS transaction_amount"
    )


def _cut_into_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Number consecutive hours of busy cards and merchants by the rows before them; all others are one segment."""
    hour = F.date_trunc("hour", "transaction_date").alias("hour")
    hours = session.stored(rows.groupBy(*GROUP, hour).agg(F.count(F.lit(1)).alias("n")), "refund-hours")
    busy = hours.groupBy(*GROUP).agg(F.sum("n").alias("n")).where(F.col("n") > segment_rows).select(*GROUP)
    before = F.sum("n").over(Window.partitionBy(*GROUP).orderBy("hour")) - F.col("n")
    segments = hours.join(busy, GROUP).select(*GROUP, "hour", F.floor(before / segment_rows).cast("int").alias("segment"))
    segments = session.stored(segments, "refund-segments")
    return rows.withColumn("hour", hour).join(segments, [*GROUP, "hour"], "left").fillna(0, "segment").drop("hour")


def match_refunds(current: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per completed refund with the purchase it gives back, if any was free.

    ``current`` holds one row per transaction. Rows without an id, card number,
    merchant or date, or with an amount of 0 or less, take no part.
    """
    kind = categories.canonical("transaction_type", F.col("transaction_type"))
    rows = current.where(
        F.col("transaction_id").isNotNull() & F.col("card_number").isNotNull() & F.col("merchant_id").isNotNull()
        & F.col("transaction_date").isNotNull() & (F.col("transaction_amount") > 0) & ~F.isnan("transaction_amount")
        & (categories.canonical("transaction_status", F.col("transaction_status")) == "Completed") & kind.isin("Refund", "Purchase")
    ).select(*GROUP, "transaction_date", (kind == "Refund").alias("is_refund"), "transaction_id", "transaction_amount")
    rows = session.stored(rows, "refund-candidates")
    refunded = session.stored(rows.where("is_refund").select(*GROUP).distinct(), "refunded-cards")
    rows = session.stored(_cut_into_segments(rows.join(refunded, GROUP, "left_semi"), segment_rows), "refund-rows")
    purchases = rows.where("NOT is_refund")
    matched = session.stored(_served(rows), "refund-matches")
    # Per busy card and merchant its segments with their largest purchase: a few values for each hour at most.
    largest = purchases.groupBy(*GROUP, "segment").agg(F.max("transaction_amount").alias("most"))
    largest = session.stored(largest.groupBy(*GROUP).agg(F.collect_list(F.struct("segment", "most")).alias("tops")).where("size(tops) > 1 OR tops[0].segment > 0"), "refund-tops")
    while True:
        earlier = F.filter("tops", lambda t: (t["segment"] < F.col("segment")) & (t["most"] >= F.col("refund_amount")))
        moving = matched.where("purchase_id IS NULL AND segment > 0").join(largest, GROUP).withColumn("to", F.array_max(F.transform(earlier, lambda t: t["segment"])))
        moving = session.stored(moving.where("to IS NOT NULL").drop("tops"), "refund-moves")
        if moving.isEmpty():
            return matched.select("refund_id", "purchase_id", *GROUP, "refund_amount", "purchase_amount")
        again = session.stored(moving.select(*GROUP, F.col("to").alias("segment")).distinct(), "refund-again")
        stay = matched.join(moving.select("refund_id"), "refund_id", "left_anti")
        place = [*GROUP, "segment"]
        applicants = stay.join(again, place, "left_semi").unionByName(moving.drop("segment").withColumnRenamed("to", "segment"))
        served = _served(purchases.join(again, place, "left_semi").unionByName(_as_rows(applicants)))
        matched = session.stored(stay.join(again, place, "left_anti").unionByName(served), "refund-matches")
