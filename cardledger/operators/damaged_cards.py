"""Full card numbers behind spaced, cut and masked ones.

A number of sixteen digits fits into 64 bits, four for each digit, and so does a
mask of the places that a damaged number still shows. A full number fits a damaged
one if the two agree under the mask. The distinct masks, at most 2**16 however many
cards are damaged, make an index of the full numbers: under each mask, how many
full numbers show the same digits, and one of them. Every damaged number then
finds its answer in one row, and numbers are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger import session

DIGITS = 16
FULL_NUMBER = "^[0-9]{16}\\z"
# What may be left of a number once its spaces are removed.
PARTIAL_NUMBER = "^[0-9*]{0,16}\\z"


def is_full(number: Column) -> Column:
    return number.rlike(FULL_NUMBER)


def _bits(number: Column) -> Column:
    """Sixteen hexadecimal characters as a 64-bit value."""
    return F.conv(number, 16, -10).cast("long")


def _index(numbers: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and visible digits: how many distinct full numbers show them, and one of those."""
    return numbers.groupBy(*keys, "mask", F.col("digits").bitwiseAND(F.col("mask")).alias("visible")).agg(
        F.count(F.lit(1)).alias("fitting"), F.min("full_number").alias("full_number")
    )


def resolve_damaged_cards(df: DataFrame) -> DataFrame:
    """One row per distinct damaged ``card_number`` and ``card_id``: the one full number that fits, and how many do.

    Spaces are ignored, a '*' stands for any digit, and so do digits missing at the
    end. Only full numbers seen with the same card id count, if there are any;
    otherwise all do. ``full_number`` is NULL unless exactly one fits. Text that no
    card number could have become fits nothing. NULL numbers are left out.
    """
    pairs = session.stored(df.select("card_number", "card_id").where("card_number IS NOT NULL").distinct(), "card-pairs")
    full = pairs.where(is_full(F.col("card_number"))).select(
        "card_id", F.col("card_number").alias("full_number"), _bits(F.col("card_number")).alias("digits")
    )
    left = F.replace(F.col("card_number"), F.lit(" "), F.lit(""))
    shown = F.rpad(F.when(left.rlike(PARTIAL_NUMBER), left), DIGITS, "*")
    damaged = pairs.where(~is_full(F.col("card_number"))).select(
        "card_number", "card_id",
        _bits(F.translate(shown, "0123456789*", "FFFFFFFFFF0")).alias("mask"), _bits(F.translate(shown, "*", "0")).alias("visible"),
    )
    # Full numbers of the same card, under the masks of that card's damaged numbers.
    own_masks = damaged.where("mask IS NOT NULL").select("card_id", "mask").distinct()
    own = _index(full.join(own_masks, "card_id"), ["card_id"])
    known = session.stored(damaged.join(own, ["card_id", "mask", "visible"], "left"), "known-cards")
    # At most 2**16 masks of eight bytes.
    open_masks = known.where("fitting IS NULL").agg(F.collect_set("mask")).scalar()
    any_card = _index(full.select("full_number", "digits").distinct().withColumn("mask", F.explode(open_masks)), [])
    any_card = session.stored(any_card.withColumnsRenamed({"fitting": "others", "full_number": "other_number"}), "card-index")
    return known.join(any_card, ["mask", "visible"], "left").select(
        "card_number", "card_id",
        F.when(F.coalesce("fitting", "others") == 1, F.coalesce("full_number", "other_number")).alias("full_number"),
        F.coalesce("fitting", "others", F.lit(0)).cast("long").alias("candidates"),
    )
