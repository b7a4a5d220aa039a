"""Passage search against a plain reading of every window, on made-up texts."""

import random
import re

import pyarrow as pa
import pytest

from regsnap.llm import passages
from regsnap.llm.words import ALPHANUMERIC, NON_SPACE, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window=10):
    ws, hit, found = words(text), set(), set()
    for name, item in items:
        iw = words(item)
        size = min(window, len(iw))
        for k in range(len(iw) - size + 1 if iw else 0):
            for at in range(len(ws) - size + 1):
                if ws[at:at + size] == iw[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(ws), len(hit), sorted(found)


def made_up(seed, n, most, vocabulary="the a of É x1 Big gap tail".split(" ")):
    rng = random.Random(seed)
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, most))) for _ in range(n)]


@pytest.mark.parametrize("block_chars", [4_000_000, 150])
def test_matches_a_plain_search(spark, block_chars):
    items = [(i, t) for i, t in enumerate(made_up(1, 12, 25))] + [(50, "the of"), (51, None), (52, "..."), (53, "x1")]
    items.append((54, items[3][1]))
    texts = made_up(2, 60, 60) + [None, "", "!!", items[0][1], "Tail. " + " - ".join(words(items[3][1])) + "!"]
    texts += ["word " * 3000 + (items[3][1] or "") + " word" * 3000] * 2
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, passages string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = passages.find_passages(docs, bench, block_chars=block_chars)
    assert found.columns == ["doc_id", "text", "passages"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, n_hit, names = plain(texts[row.doc_id], items)
        got = row.passages
        assert (got.n_words, sum(s.end - s.start for s in got.spans)) == (n_words, n_hit)
        assert sorted(map(int, got["items"])) == names


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id int, text string")
    bench = spark.createDataFrame([], "item_id int, text string")
    assert passages.find_passages(docs, bench).first().passages.spans == []
    assert passages.find_passages(docs.limit(0), bench).count() == 0


def test_words_are_those_of_the_pattern():
    texts = ["", None, " Ab\tcD  é x\n", "x", "a" * 40_000 + " b", "same Same"]
    column = pa.array(texts).slice(0)
    seen = {}
    for table, pattern in ((ALPHANUMERIC, WORD), (NON_SPACE, re.compile(r"[^\x20\x09-\x0D]+"))):
        got = split_words(column, table)
        for i, text in enumerate(texts):
            want = pattern.findall((text or "").translate(LOWER))
            have = got.hashes[got.first[i]:got.first[i + 1]].tolist()
            assert len(want) == len(have)
            assert all(seen.setdefault(w, h) == h for w, h in zip(want, have))
    assert len(set(seen.values())) == len(seen)
