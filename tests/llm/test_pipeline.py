import corpus_pipeline


def test_stages_keep_the_documents_columns_and_end_in_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        assert result.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
    final = corpus_pipeline.run(spark, folder)
    assert "ids" in final.columns and 0 < final.count() and final.where("size(ids) = 0").isEmpty()
