"""Distributed positions against a local sort, over many range partitions."""

from pyspark.sql import functions as F

from cardledger.operators.ordering import with_position


def test_positions_follow_the_total_order(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.range(0, 5000, numPartitions=7).select(
            F.col("id"), (F.pmod(F.xxhash64("id"), F.lit(97))).alias("k"), F.when(F.col("id") % 11 == 0, None)
            .otherwise(F.col("id") % 13).alias("n")
        )
        out = with_position(df, [F.col("k").desc(), F.col("n").asc_nulls_first(), F.col("id").asc()])
        assert out.rdd.getNumPartitions() > 1
        got = [r.id for r in out.orderBy("position").collect()]
        positions = sorted(r.position for r in out.select("position").collect())
    finally:
        spark.conf.set(key, old)
    rows = [tuple(r) for r in df.collect()]
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[2] is not None, r[2] if r[2] is not None else 0, r[0]))]
    assert positions == list(range(1, 5001))
    assert got == expected
