"""Small document tables for the tests, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """A documents table; columns that the operators also return clash by name on purpose."""
    rows = [(i, t, "kept", "spans") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score string")


ODD = [None, "", " \t\n", "one", "Ünï cödé 日本語 \u0000 x", "a b c", "y" * 50_000]
