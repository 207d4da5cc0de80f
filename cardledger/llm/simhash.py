"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A document's fingerprint takes each bit from the majority of its shingles'
hashes. Distinct fingerprints are linked when they differ in at most
``RADIUS`` bits, and linked ones form a group.

Pairs are found by covering locality-sensitive hashing. Every bit position
gets a random non-zero vector of ``RADIUS + 1`` bits; for each non-zero vector
v there is a table whose mask keeps the positions with an odd product with v.
Whatever ``RADIUS`` positions two fingerprints differ in, some v is orthogonal
to all their vectors, so that table's mask hides every difference and both
fall into one bucket: no pair within the radius is missed.

Buckets are linked without listing their pairs. A bucket beyond
``BUCKET_LIMIT`` fingerprints is dealt out again by a second covering of the
bits its mask hides. What is left varies in so few bits that the number of
distinct fingerprints in it is bounded.

Edge cases: null, empty and blank texts have the fingerprint zero, linked like
any other. Repeated rows get equal results. A null id keeps its row and never
names a group unless all ids of the group are null. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardledger import session
from cardledger.operators.graph import connected_components

SHINGLE = 3
RADIUS = 3
HASH_SEED = 42
BUCKET_LIMIT = 4096

_DIGEST = "md5(text) AS digest"


def covering_masks(positions: list[int], radius: int = RADIUS, seed: int = 1) -> list[int]:
    """Bit masks such that any ``radius`` of the positions are all left out by some mask."""
    size = 1 << (radius + 1)
    shuffled = np.random.Generator(np.random.PCG64(seed)).permutation(len(positions))
    vector = {p: 1 + int(k) % (size - 1) for p, k in zip(positions, shuffled)}
    return [sum(1 << p for p in positions if (vector[p] & v).bit_count() & 1) for v in range(1, size)]


MASKS = covering_masks(list(range(64)))


def fingerprint(text: bytes) -> int:
    """The 64 majority bits over the hashes of all shingles, repeats included."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(tokens) - SHINGLE + 1, 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """The id, fingerprint (as a signed long) and text digest of every document."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64)), batch.column("digest")], ["doc_id", "bits", "digest"]
            )

    return documents.select("doc_id", "text", F.expr(_DIGEST)).mapInArrow(task, "doc_id long, bits long, digest string")


def close_links(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly those of the distinct fingerprints that steps within the radius connect.

    Each fingerprint reached is compared with those not reached yet, so a
    group of n yields n - 1 links.
    """
    left, tails, heads = prints, [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= radius
            found = left[near]
            if len(found):
                tails.append(np.full(len(found), at))
                heads.append(found)
                frontier.extend(found)
                left = left[~near]
    none = np.zeros(0, prints.dtype)
    return np.concatenate([none, *tails]), np.concatenate([none, *heads])


def _links_of_bucket(members: pd.Series) -> pd.Series:
    out = []
    for prints in members:
        a, b = close_links(np.asarray(prints, np.int64).view(np.uint64))
        out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())])
    return pd.Series(out)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _in_tables(prints: DataFrame, masks: list[int], table: str, key: str) -> DataFrame:
    """Each row once per mask, with the table's number and the masked bits."""
    entries = [F.struct(F.lit(k).alias("t"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("k")) for k, m in enumerate(masks)]
    return prints.withColumn("_entry", F.explode(F.array(*entries))).select(
        *prints.columns, F.col("_entry.t").alias(table), F.col("_entry.k").alias(key)
    )


def near_links(prints: DataFrame, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) between distinct fingerprints; their connected groups are those of all pairs within the radius."""
    spark = prints.sparkSession
    keys = ["t", "k"]
    entries = _in_tables(prints.select("bits"), MASKS, *keys)
    shared = session.new_run_dir(spark, "simhash-buckets")
    entries.groupBy(*keys).count().where("count > 1").write.parquet(shared)
    # The stored sizes let Spark split the rows of a bucket that holds much of the table.
    members = entries.join(spark.read.parquet(shared), keys)
    common = members.where(F.col("count") <= bucket_limit).groupBy(*keys).agg(F.collect_list("bits").alias("members"))
    large = members.where(F.col("count") > bucket_limit).select("bits", "t", "k")
    # Every table has second masks of its own, over the bits that its first mask hides.
    hidden = [[p for p in range(64) if not mask >> p & 1] for mask in MASKS]
    second = F.array(*(F.array(*(F.lit(_signed(m)) for m in covering_masks(bits, seed=2))) for bits in hidden))
    split = large.select("*", F.posexplode(F.get(second, F.col("t"))).alias("t2", "mask")).withColumn("k2", F.col("bits").bitwiseAND(F.col("mask")))
    crowded = split.groupBy("t", "k", "t2", "k2").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)
    links = F.pandas_udf(_links_of_bucket, "array<struct<a:bigint,b:bigint>>")
    groups = common.select("members").unionByName(crowded.select("members"))
    return groups.select(F.explode(links("members")).alias("link")).select("link.a", "link.b").distinct()


def _grouped(documents: DataFrame, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Each document's id, fingerprint and text digest, with its group's least fingerprint and smallest id."""
    spark = documents.sparkSession
    stored, grouped = (session.new_run_dir(spark, f"simhash-{k}") for k in ("prints", "groups"))
    fingerprints(documents).write.parquet(stored)
    rows = spark.read.parquet(stored)
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("least"))
    links = near_links(prints, bucket_limit).select(F.col("a").alias("u"), F.col("b").alias("v"))
    groups = connected_components(prints.select(F.col("bits").alias("node")), links)
    named = prints.join(groups.withColumnRenamed("node", "bits"), "bits").checkpoint()
    by_group = named.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    named.join(by_group, "component").select("bits", "component", "component_id").write.parquet(grouped)
    # One fingerprint may belong to a large part of all documents; stored sides let Spark split it.
    return rows.join(spark.read.parquet(grouped), "bits")


def simhash_groups(documents: DataFrame, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Each document's id, fingerprint and group: the smallest id reachable over links."""
    return _grouped(documents, bucket_limit).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each group: that of the smallest id, and among rows that share it the one of the least text digest.

    Ids need not be unique or known: a row is told by its id and text together.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    first = _grouped(documents).groupBy("component").agg(F.min(order).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.expr(_DIGEST))
    chosen = rows.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("digest").eqNullSafe(F.col("_digest")), "left_semi")
    # Rows that repeat both are copies of one document.
    copies = Window.partitionBy("doc_id", "digest").orderBy("digest")
    return chosen.withColumn("n", F.row_number().over(copies)).where("n = 1").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
