"""The whole pipeline on a few documents."""

import corpus_pipeline
from starloom.session import scratch_path


def test_stages_take_effect(spark):
    english = "the quick brown fox jumps over the lazy dog while the old cat sleeps near the warm stove and dreams of fish " * 3
    german = "der schnelle braune fuchs springt über den faulen hund und die alte katze schläft neben dem warmen ofen " * 3
    rows = [(1, english, "en"), (2, english, "en"), (3, german, "de"), (4, None, "en"), (5, "1234 !!", None),
            (6, "write to the old cat at cat@mail.example or call the dog", "en")]
    root = scratch_path(spark, "test-pipeline")
    docs = spark.createDataFrame([(n, text, lang, "src", len(text or "")) for n, text, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    kept, results = docs, []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, root)
        path = scratch_path(spark, "test-stage")
        kept.write.parquet(path)
        kept = spark.read.parquet(path)
        results.append(kept)
    assert all(x.columns == docs.columns for x in results[:-1])
    assert [sorted(r.doc_id for r in x.collect()) for x in results] == [[1, 2, 3, 6], [1, 3, 6], [1, 3, 6], [1, 3, 6]]
    texts = {x.doc_id: x for x in results[2].collect()}
    assert texts[6].text == "write to the old cat at [EMAIL] or call the dog" and texts[6].n_chars == len(texts[6].text)
    assert texts[1].text == english
    final = corpus_pipeline.run(spark, root)
    assert sorted(final.select("doc_id", "length").collect()) == sorted(results[3].select("doc_id", "length").collect())


def test_one_row_of_each_group_stays(spark):
    same, other, third = "one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black grey"
    rows = [(7, same), (7, same), (5, same), (None, same), (None, other), (None, other), (7, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, same), (None, other), (7, third)], key=str)


def test_further_columns_of_any_name_survive(spark):
    english = "the quick brown fox jumps over the lazy dog while the old cat sleeps near the warm stove and dreams of fish "
    names = ["row_key", "component_id", "fingerprint", "lang_pred", "score", "bits", "row_key_", "held_out"]
    docs = spark.createDataFrame([(n, english * 4 + x, "en", "src", 0, *[x] * len(names)) for n, x in enumerate(["A B C D", "W X Y Z Q R"])],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{x} string" for x in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted({x[name] for name in names} == {x.text[len(english) * 4:]} for x in kept.collect()) == [True, True]
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == 2


def test_no_documents(spark):
    root = scratch_path(spark, "test-pipeline")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
