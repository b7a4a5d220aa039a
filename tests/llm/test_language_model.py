"""Suffix-tree scores: probabilities add up, beat word counts, and the base is exact."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regsnap.llm import language_model
from regsnap.llm.language_model import DEPTH, END

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def read(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["\x20end"]


@pytest.mark.parametrize("frequent", [{"word": 1_000_000, "gram": 1_000_000}, {"word": 40, "gram": 900}])
def test_scores(spark, data_dir, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").limit(400).cache()
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "  Odd\t" + "The of " * 90_000)], "doc_id long, text string")
    taught, asked = docs.where("doc_id % 4 > 0"), docs.unionByName(extra)
    model = language_model.fit(taught)
    counts = Counter(t for r in taught.collect() for t in read(r.text))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct) == (total, distinct)
    texts = {r.doc_id: r.text for r in asked.collect()}
    rows = language_model.score(asked, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens, got = read(texts[row.doc_id]), row.likelihood
        want = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (got.n_tokens, got.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert math.isclose(got.base_score, want, rel_tol=1e-9)
        assert got.score < 0

    contexts = np.frombuffer(b"\xff\xff\xff\xff\xff the  of anqqqqq", np.uint8).astype(np.int64)
    keys = [(at, sum(int(b) << 8 * (DEPTH - i) for i, b in enumerate(contexts[at:at + DEPTH])) | after)
            for at in range(len(contexts) - DEPTH) for after in range(END + 1)]
    sums = model.tree.log_p(spark.createDataFrame(keys, "at int, key long")).groupBy("at").agg(F.sum(F.exp("log_p")).alias("p")).collect()
    assert all(math.isclose(r.p, 1, rel_tol=1e-9) for r in sums)


def plain_tree(grams, least, gain=1.5):
    """Kept contexts and their distributions, from counts of byte strings."""
    kept = {}

    def p(context, byte):
        while context not in kept and context:
            context = context[1:]
        if context not in kept:
            return 1 / 256
        after = kept[context]
        shorter = p(context[1:], byte) if context else 1 / 256
        return (after[byte] + len(after) * shorter) / (sum(after.values()) + len(after))

    for k in range(DEPTH + 1):
        found = defaultdict(Counter)
        for gram, n in grams.items():
            found[gram[DEPTH - k:DEPTH]][gram[DEPTH]] += n
        new = {}
        for context, after in found.items():
            total, kinds = sum(after.values()), len(after)
            gained = sum(n * math.log((n + kinds * p(context[1:], b)) / (total + kinds) / p(context[1:], b)) for b, n in after.items()) if k else 0
            if k == 0 or (total >= least and gained > gain * kinds):
                new[context] = after
        kept.update(new)
    return p


def test_scores_equal_a_plain_tree(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "then", "thaw", "é", "on"], [9, 5, 2, 2, 1], k=rng.randint(0, 30))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    streams = [b"\xff" * DEPTH + "".join(w + " " for w in t.split()).encode() + b"\xff" for t in texts]
    cut = [[s[i:i + DEPTH + 1] for i in range(len(s) - DEPTH)] for s in streams]
    p = plain_tree(Counter(g for own in cut for g in own), language_model.LEAST_SEEN)
    for row in language_model.score(docs, language_model.fit(docs)).collect():
        want = sum(math.log10(p(g[:DEPTH], g[DEPTH])) for g in cut[row.key])
        assert math.isclose(row.likelihood.score, want, rel_tol=1e-9)


def test_a_larger_corpus_loses_no_context(spark, data_dir):
    """A word that 30 texts have is as well known when all others are eight times as many."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text")
    seldom = spark.createDataFrame([("quokka",)] * 30, "text string")
    many = docs.crossJoin(spark.range(8)).select("text")
    key = spark.createDataFrame([(int.from_bytes(b"quokka"[-DEPTH - 1:], "big"),)], "key long")
    for others in (docs, many):
        p = math.exp(language_model.fit(others.unionByName(seldom)).tree.log_p(key).first().log_p)
        assert p > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    got = language_model.score(docs, language_model.fit(docs.limit(0))).first().likelihood
    assert (got.n_tokens, got.n_known, got.base_score) == (3, 0, 0)
    assert math.isclose(got.score, -5 * math.log10(256))


def test_better_than_word_counts_on_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    model = language_model.fit(docs.where("doc_id % 7 > 0"))
    unseen = language_model.score(docs.where("doc_id % 7 = 0"), model)
    row = unseen.selectExpr("sum(likelihood.score) score", "sum(likelihood.base_score) base").first()
    assert row.score > row.base
