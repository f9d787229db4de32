import corpus_pipeline

#: Made-up texts without common words.
A, B, C, D = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")


def rows_of(docs):
    return sorted((row["doc_id"] or 0, row["text"]) for row in docs.collect())


def test_near_duplicates_go_by_text_where_ids_are_shared(spark):
    """Made-up documents: two texts with one id, a repeated row, and texts without an id."""
    rows = [(1, A), (1, B), (5, A), (7, B), (1, B), (5, C), (None, C), (None, D), (None, D)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert rows_of(kept) == [(0, D), (0, D), (1, A), (1, B), (5, C)]


def test_clean_texts_stay_where_a_contaminated_one_has_their_id(spark, tmp_path):
    """Made-up documents, of which one text is a benchmark item."""
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, A), (1, B), (None, A), (None, C), (2, D)], "doc_id long, text string")
    assert rows_of(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [(0, C), (1, B), (2, D)]


def test_stages_take_any_columns(spark, tmp_path):
    """Made-up documents whose extra columns have names that the stages use, and none that they could do without."""
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    secret = "password=abcdefgh12345"  # made up
    names = "doc_id long, text string, place int, doc int, rows int, text_hash int, component_id int, bad_id int, kept_id int"
    docs = spark.createDataFrame([(i, text, *range(7)) for i, text in ((1, A), (2, B), (3, B), (4, secret), (5, None))], names)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [column.split()[0] for column in names.split(", ")], name
    left = dict(rows_of(docs))
    assert left.keys() == {2, 4, 5} and left[2] == B and "[SECRET]" in left[4] and "abcdefgh12345" not in left[4]
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [2, 4, 5] and all(row["decodes"] for row in found.values()) and found[5]["ids"] == []
