"""A copy of the transaction table filed by card, for looking up the histories of a few cards.

Rows are filed in folders by a hash of the card id and sorted by card within each file,
whose row groups carry Bloom filters of the ids. A lookup lists only its cards'
folders, and there reads only row groups that may hold them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schema

FOLDERS = 256
# More cards than this are matched by a join instead of a filter that reaches the files.
MOST_FILTERED = 1000
# Parquet turns longer lists into a range of values.
_LIST = 10
ROW_GROUP_BYTES = 16 << 20


def _folder(card_id: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(card_id), F.lit(folders)).cast("int")


def file_by_card(table: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Write the rows that have a card id; the rows of a card that holds many are split over several files."""
    filed = table.where("card_id IS NOT NULL").select(*schema.TABLE_COLUMNS, _folder(F.col("card_id"), folders).alias("folder"))
    (
        filed.hint("rebalance", "folder").sortWithinPartitions("folder", "card_id").write.partitionBy("folder")
        .option("parquet.bloom.filter.enabled#card_id", "true").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    )


def card_history(spark: SparkSession, path: str, cards: DataFrame, folders: int = FOLDERS) -> DataFrame:
    """All rows of the given ``card_id`` values, each once however often a card is listed."""
    listed = cards.select("card_id").where("card_id IS NOT NULL").distinct()
    # A number for each folder, and one card more than a filter takes.
    wanted = [r[0] for r in listed.select(_folder(F.col("card_id"), folders)).distinct().collect()]
    few = [r.card_id for r in listed.limit(MOST_FILTERED + 1).collect()]
    filed = spark.read.schema(schema.table_schema().add("folder", T.IntegerType())).parquet(path).where(F.col("folder").isin(wanted))
    if len(few) > MOST_FILTERED:
        found = filed.join(listed, "card_id", "left_semi")
    else:
        found = filed.where(reduce(or_, (F.col("card_id").isin(few[k : k + _LIST]) for k in range(0, len(few), _LIST)), F.lit(False)))
    return found.select(*schema.TABLE_COLUMNS)
