"""Current versions of transactions: de-duplication, merges and the change feed.

All three are set-based: a group-by on the transaction id picks or folds
versions, and a join brings them together. A transaction has few versions,
so these groups stay small however many rows a card or merchant holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger import schema
from cardledger.operators.filters import derive_year_month

ID = "transaction_id"
CHANGED_FIELDS = ("transaction_status", "fraud_flag", "fraud_alert_sent")


def dedupe_transactions(df: DataFrame) -> DataFrame:
    """One current row per transaction id; rows without an id kept once each.

    The current row has the greatest ``updated_at`` (NULL lowest), then the
    greatest status in binary order (NULL lowest); remaining ties go by the
    other columns, so the choice is deterministic. Identical rows count once.
    The first-row filter lets Spark keep one row per id in every task before
    the shuffle (window group limit), so re-deliveries collapse early.
    """
    rest = [c for c in schema.SOURCE_COLUMNS if c not in (ID, "updated_at", "transaction_status")]
    order = [F.col("updated_at").desc_nulls_last(), F.col("transaction_status").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in rest]
    first = F.row_number().over(Window.partitionBy(ID).orderBy(*order))
    with_id = (
        df.where(F.col(ID).isNotNull())
        .select(*schema.SOURCE_COLUMNS)
        .withColumn("_rn", first)
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    # As a literal, the missing id lets Spark leave these rows out of plans that ask for rows with one.
    without_id = df.where(F.col(ID).isNull()).select(*schema.SOURCE_COLUMNS).distinct().withColumn(ID, F.lit(None).cast(schema.TYPES[ID]))
    return with_id.unionByName(without_id)


def _newer(a: Column, b: Column) -> Column:
    """``a`` is strictly later than ``b``, NULL lowest."""
    return F.coalesce(a > b, a.isNotNull() & b.isNull())


def upsert(extract: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Merge the extract into the warehouse rows by transaction id; returns the 24 table columns and ``_moved``.

    The extract is de-duplicated first; identical warehouse rows count once.
    For an id on both sides the extract row wins unless the warehouse row has
    a strictly later ``updated_at``; of several warehouse versions of such an id
    the latest is compared and the others go. Warehouse-only ids stay as filed; new
    ids and id-less extract rows are inserted. A written row takes year and
    month of its date. ``_moved`` marks rows that the merge writes, including
    warehouse rows stored more than once, whose copies the merge removes.
    """
    with_id, without_id = upsert_parts(extract, warehouse)
    return with_id.unionByName(without_id)


def upsert_parts(extract: DataFrame, warehouse: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`upsert` with an id, which lie by id for later joins, and those without."""
    has_id = F.col(ID).isNotNull()
    ex = dedupe_transactions(extract)
    versions = Window.partitionBy(ID)
    latest_first = [F.col("updated_at").desc_nulls_last(), *(F.col(c).desc_nulls_last() for c in schema.TABLE_COLUMNS if c not in (ID, "updated_at"))]
    copies = F.count(F.lit(1)).alias("_copies")
    # Dealt by id once: the grouping of copies, the windows and the join all find their rows together.
    wh = (
        warehouse.where(has_id).repartition(ID).groupBy(*schema.TABLE_COLUMNS).agg(copies)
        .withColumn("_version", F.row_number().over(versions.orderBy(*latest_first)))
        .withColumn("_versions", F.count(F.lit(1)).over(versions))
        .withColumn("_held", F.collect_set(F.struct("year", "month")).over(versions))
    )
    ex_id = ex.where(has_id).select(ID, F.struct(*schema.SOURCE_COLUMNS).alias("e"))
    wh_id = wh.select(ID, F.struct(*schema.TABLE_COLUMNS, "_copies", "_version", "_versions", "_held").alias("w"))
    # Unlike a full outer join, left joins to the ids leave the rows dealt by id in Spark's eyes too.
    ids = extract.select(ID).unionByName(warehouse.select(ID)).where(has_id).distinct()
    both = ids.join(ex_id, ID, "left").join(wh_id, ID, "left").where(F.col("e").isNull() | F.col("w").isNull() | (F.col("w._version") == 1))
    extract_wins = F.col("e").isNotNull() & (F.col("w").isNull() | ~_newer(F.col("w.updated_at"), F.col("e.updated_at")))
    chosen = both.select(
        *[F.col(ID) if c == ID else F.when(extract_wins, F.col(f"e.{c}")).otherwise(F.col(f"w.{c}")).alias(c) for c in schema.SOURCE_COLUMNS],
        F.when(extract_wins, F.year(F.col("e.transaction_date"))).otherwise(F.col("w.year")).cast("int").alias("year"),
        F.when(extract_wins, F.month(F.col("e.transaction_date"))).otherwise(F.col("w.month")).cast("int").alias("month"),
        (extract_wins | (F.col("w._copies") > 1)).alias("_moved"),
        F.when(F.col("e").isNotNull() & F.col("w").isNotNull() & (extract_wins | (F.col("w._versions") > 1)), F.col("w._held")).alias("_left"),
    )
    inserted = derive_year_month(ex.where(~has_id)).withColumn("_moved", F.lit(True))
    kept = warehouse.where(~has_id).groupBy(*schema.TABLE_COLUMNS).agg(copies).withColumn("_moved", F.col("_copies") > 1).drop("_copies")
    without_id = inserted.unionByName(kept).withColumn("_left", F.lit(None).cast("array<struct<year:int,month:int>>"))
    return chosen, without_id


def affected_partitions(merged: DataFrame) -> DataFrame:
    """Partitions a merge must rewrite: where written rows land and where replaced rows were filed."""
    landing = merged.where("_moved").select("year", "month")
    leaving = merged.select(F.explode("_left").alias("_left")).select("_left.year", "_left.month")
    return landing.unionByName(leaving).distinct()


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with identical re-deliveries once (a change is identified by ``change_seq``)."""
    return changes.dropDuplicates(["change_seq"])


def fold_changes(start: DataFrame, changes: DataFrame, known_at: str | None = None) -> DataFrame:
    """Apply changes to current rows; returns the rows, ``_removed`` and the old changed fields.

    Per row, changes are taken in (updated_at, change_seq) order, whatever their
    arrival. A change no later than the start row is stale and ignored (none is
    if the row's updated_at is NULL); all others apply, those with equal
    updated_at too. The fold reduces to sets: a 'D' among the applied changes
    removes the row; otherwise each field takes the value of the last applied
    change that gives one, and updated_at the last applied change's.

    The narrow changes are gathered by id, each once, and brought to the start rows, which
    stay where they are if they already lie by id. ``known_at`` names a column of ``start``: changes
    received after that time don't count. Further columns of ``start`` are kept, first.
    ``_old_<field>`` keeps the start values of the changed fields and of updated_at.
    """
    fields = ["updated_at", "change_seq", *CHANGED_FIELDS, *(["received_at"] if known_at else [])]
    gathered = changes.groupBy(ID).agg(F.collect_set(F.struct(*fields, (F.upper(F.trim("op")) == "D").alias("removes"))).alias("_changes"))

    def counts(change: Column) -> Column:
        newer = _newer(change["updated_at"], F.col("updated_at"))
        return newer & (change["received_at"] <= F.col(known_at)) if known_at else newer

    def last(field: str) -> Column:
        given = F.filter("_applied", lambda c: c[field].isNotNull())
        return F.array_max(F.transform(given, lambda c: F.struct(c["updated_at"], c["change_seq"], c[field].alias("value"))))["value"]

    applied = start.join(gathered, ID, "left").withColumn("_applied", F.filter("_changes", counts))
    new = {c: F.coalesce(last(c), F.col(c)).alias(c) for c in (*CHANGED_FIELDS, "updated_at")}
    return applied.select(
        *(c for c in start.columns if c not in schema.SOURCE_COLUMNS),
        *(new.get(c, F.col(c)) for c in schema.SOURCE_COLUMNS),
        F.coalesce(F.exists("_applied", lambda c: c["removes"]), F.lit(False)).alias("_removed"),
        *[F.col(f).alias(f"_old_{f}") for f in new],
    )


def apply_change_feed(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Current rows after the change feed: updates set changed fields, deletes remove rows, stale changes lose."""
    return fold_changes(start, changes).where(~F.col("_removed")).select(*schema.SOURCE_COLUMNS)


def unknown_changes(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that refer to transactions absent from the current rows, to be reported upstream."""
    return distinct_changes(changes).join(start.select(ID), ID, "left_anti")


def changed_months(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (year, month) of transaction date: transactions whose report contents change, and removals.

    A transaction changes when removed or when status or a flag differs
    (NULL equals NULL); a new updated_at alone does not count.
    """
    return months_of_changed(fold_changes(start, changes))


def months_of_changed(folded: DataFrame) -> DataFrame:
    """:func:`changed_months` from rows that :func:`fold_changes` returned."""
    differs = F.lit(False)
    for c in CHANGED_FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = folded.where(F.col("_removed") | differs)
    return changed.groupBy(
        F.year("transaction_date").cast("int").alias("year"), F.month("transaction_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("changed_transactions"),
        F.count(F.when(F.col("_removed"), 1)).alias("removed_transactions"),
    )
