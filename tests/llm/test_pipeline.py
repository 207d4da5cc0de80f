import corpus_pipeline


def test_stages_keep_columns_and_drop_only_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001).cache()
        assert out.columns == docs.columns and 0.5 * before < out.count() <= docs.count(), name
        docs = out
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").collect()} == ids
