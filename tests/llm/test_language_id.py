"""Language identification on held-out documents and odd texts."""

import random

import numpy as np
import pyarrow as pa

from regsnap.llm import language_id


def test_held_out_documents_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    models = language_id.fit(docs.where("doc_id % 4 > 0"))
    rows = language_id.identify(docs.where("doc_id % 4 = 0"), models).collect()
    assert np.mean([r.language.lang == r.lang for r in rows]) > 0.95
    assert np.mean([r.language.rejected for r in rows]) < 0.02
    odd = models.identify(pa.array([None, "", "12 + 3!", "щука " * 40, "x"]), 2.0).to_pylist()
    assert [r["lang"] for r in odd[:3]] == ["und"] * 3 and all(r["rejected"] and r["score"] == 0 for r in odd[:3])
    assert odd[3]["rejected"] and all(0 <= r["score"] <= 1 for r in odd)


def test_gibberish_is_rejected_though_some_labels_are_wrong(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(3)

    def gibberish(letters):                     # made up for the test
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(60))
    latin, greek = "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψω"
    wrong = [(-i, gibberish(latin if i % 2 else greek), lang) for lang in ("de", "en", "es", "fr") for i in range(1, 5)]
    models = language_id.fit(docs.where("doc_id % 4 > 0").unionByName(spark.createDataFrame(wrong, docs.schema)))
    assert all(r["rejected"] for r in models.identify(pa.array([gibberish(x) for x in (latin, greek, "абвгдежзиклмнопрст") for _ in range(20)]), 2.0).to_pylist())
    rows = language_id.identify(docs.where("doc_id % 4 = 0"), models).collect()
    assert np.mean([r.language.rejected for r in rows]) < 0.02


def test_probabilities_add_up():
    gram, n = np.unique(language_id.grams(pa.array(["the cat sat on the mat", "Émile"]))[0], return_counts=True)
    counts = language_id.pd.DataFrame({"lang": 0, "gram": gram.view(np.int64), "n": n})
    models = language_id.LanguageModels(["en"], counts)
    after = np.unique(gram & np.uint64(0xFFFF))
    context = gram[5] >> np.uint64(16) << np.uint64(16)
    assert 0.9 < np.exp(models.log_p(context | after)).sum() <= 1.0001


def test_tables_without_labels_and_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id int, text string, lang string")
    for rows in (docs, docs.limit(0)):
        got = language_id.identify(docs, language_id.fit(rows)).collect()
        assert {tuple(r.language) for r in got} == {("und", 0.0, False)}
    taught = spark.createDataFrame([(f"words of number {i} and others", "en") for i in range(40)], "text string, lang string")
    odd = spark.createDataFrame([(1, "\U0001F600 \U0001F680"), (2, "12 !"), (3, "\U0001F600 others")], "doc_id int, text string")
    got = {r.doc_id: r.language.lang for r in language_id.identify(odd, language_id.fit(taught)).collect()}
    assert got == {1: "und", 2: "und", 3: "en"}
