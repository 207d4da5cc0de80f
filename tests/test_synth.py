"""Generated transactions: reproducible, valid under the source rules, in range."""

from pyspark.sql import functions as F

from cardledger import schema
from cardledger.operators import quality
from tests import synth


def test_same_rows_under_any_partitioning(spark):
    a = synth.synth_transactions(spark, 2025, (1, 2, 12), 500, seed=7, n_cards=40, num_partitions=1)
    b = synth.synth_transactions(spark, 2025, (1, 2, 12), 500, seed=7, n_cards=40, num_partitions=7)
    assert a.columns == list(schema.SOURCE_COLUMNS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rows_pass_the_source_rules_and_ranges(spark):
    df = synth.synth_transactions(spark, 2025, (1, 2, 12), 1000, seed=3, n_cards=100).persist()
    assert df.count() == 3000
    assert quality.check_not_null(df).isEmpty()
    assert quality.check_card_length(df).isEmpty()
    assert quality.check_widths(df).isEmpty()
    assert quality.check_primary_key(df).isEmpty()
    ids = sorted(r[0] for r in df.select("transaction_id").collect())
    assert ids == list(range(1, 2001)) + list(range(11 * 1000 + 1, 12 * 1000 + 1))
    stats = df.agg(
        F.min("transaction_amount"), F.max("transaction_amount"),
        F.min(F.dayofmonth("transaction_date")), F.max(F.dayofmonth("transaction_date")),
        F.max(F.datediff("updated_at", "transaction_date")), F.avg(F.col("fraud_flag").cast("int")),
        F.avg(F.col("shipping_address").isNull().cast("int")), F.count_distinct("card_number"),
    ).first()
    assert 1.0 <= stats[0] and stats[1] <= 5000.0
    assert stats[2] >= 1 and stats[3] <= 28 and stats[4] <= 30
    assert 0.03 < stats[5] < 0.07 and 0.45 < stats[6] < 0.55 and stats[7] <= 100
    assert df.where("fraud_alert_sent and not fraud_flag").isEmpty()
    assert df.where("created_at != transaction_date").isEmpty()
