"""Ranked search against scores of every document for every query, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from regsnap.llm import ranked_search
from regsnap.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    words = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    queries = defaultdict(set)
    for item, text in items:
        queries[item] |= set(terms(text))
    out = {}
    for item, own in queries.items():
        found = []
        for doc_id, c in counts:
            norm = 50 + (50 * sum(c.values()) * n_docs) // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * ((10**9 * c[t]) // (1000 * c[t] + 20 * norm)) for t in own if t in c)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out[item] = [(k + 1, None if null else doc_id, -score) for k, (score, null, doc_id) in enumerate(sorted(found)[:top])]
    return {item: rows for item, rows in out.items() if rows}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "naïve", "日本", "A1"]
    usual = [1 / (k + 1) for k in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, usual, k=rng.choice([1, 4, 30, 60])))) for i in range(700)]
    docs += [(800 + i, "w3, w5; W7") for i in range(90)]                      # many equal scores
    docs += [(None, "w3 w5"), (None, "w390 w391"), (5, "w9 w9"), (5, "w9 w9"), (901, None), (902, ""), (903, " ;_` "), (904, "w2 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, usual if i % 2 else None, k=12))) for i in range(25)]
    items += [(30, "w3 w5 w7"), (31, None), (32, ""), (33, "absent"), (None, "w1 w399"), (34, "w11"), (34, "w12 w12"), (35, "w390 w391 w0")]
    return docs, items


@pytest.mark.parametrize("segment, block", [(8 << 20, 4_000_000), (2000, 4_000_000), (2000, 200)])
def test_equals_scores_of_all_documents(spark, rows, monkeypatch, segment, block):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment)
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows[0]], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(rows[1], "item_id int, text string")
    got = defaultdict(list)
    for r in search(docs, items, top=20, block_chars=block).collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert {item: sorted(found) for item, found in got.items()} == plain(*rows, 20)


def test_lists_in_small_segments_agree(rows):
    """The search itself, with thresholds that grow from segment to segment."""
    import pyarrow as pa
    texts = [t for _, t in rows[0]]
    queries = ranked_search.Queries.of([t or "" for _, t in rows[1]])
    words = ranked_search.split_words(pa.array(texts), ranked_search.ALPHANUMERIC)
    holders = ranked_search.np.bincount(queries.find(words)[0], minlength=len(queries.vocabulary))
    weights = ranked_search.Weights.of(holders, int((words.counts > 0).sum()), len(words.hashes))
    lists = ranked_search.InvertedLists(pa.array(texts), queries, weights)
    for own in queries.terms:
        every, scores = lists.search(own, 1)
        for least in sorted({1, *scores.tolist()})[::7]:
            found, score = lists.search(own, least)
            assert found.tolist() == every[scores >= least].tolist() and score.tolist() == scores[scores >= least].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in search(docs, items).select("item_id", "rank", "doc_id").collect()] == [(1, 1, 1)]
