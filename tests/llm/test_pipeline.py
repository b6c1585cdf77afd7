import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = raw = spark.read.parquet(f"{sf0001}/documents.parquet").cache()
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == raw.columns
        sizes.append(docs.count())
    assert sizes[0] == 200 and sizes[1] == sizes[2] == 185


def test_odd_rows(spark):
    text = "the quiet river runs past the old mill and on to the wide grey sea"
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, text + " token=abcdef123", None, "b"), (3, None, "en", None), (4, "", None, "a"), (None, text, None, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, "")
    assert [tuple(r) for r in left.collect()] == [(1, text, "en", "a", len(text))]
    for rows_left in (left, docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows_left, "").collect()


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the quiet river", None, "a", 15), (2, "élan", None, "a", 4), (3, "12 -", None, "a", 4), (4, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 200 and packed.where("length > 4096").count() == 0
