"""The whole pipeline on a small table."""

import corpus_pipeline


def test_runs_and_decides(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert before * 0.5 < docs.count() <= before, name
    texts = {r.doc_id for r in docs.collect()}
    tokens = corpus_pipeline.encoded(spark, docs, folder).collect()
    assert {r.doc_id for r in tokens} == texts and all(r.n_tokens == len(r.ids) for r in tokens)


def test_one_copy_of_a_text_with_many_copies_stays(spark):
    story = "\n".join(f"Line {i} of a story that was made up for this test and copied often." for i in range(20))
    docs = spark.createDataFrame([(i, story, "en", "web", len(story)) for i in range(12)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.own_lines, corpus_pipeline.one_of_each_group):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
    assert [r.text for r in docs.collect() if r.text] == [story]
