import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len({r.doc_id for r in result}) == len(result) > len(texts) / 2
    assert all(r.text == texts[r.doc_id] for r in result)


def test_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).dtypes == documents.dtypes
