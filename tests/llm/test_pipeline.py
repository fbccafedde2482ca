import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        few = stage(spark, docs.limit(20), sf0001)
        assert few.columns == docs.columns
