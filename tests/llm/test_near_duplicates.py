"""Near-duplicate groups against all pairs of shingle sets, on made-up texts."""

import random
import re

import pytest

from regsnap.llm import near_duplicates as nd

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()


def brute(rows, size):
    sets = [shingle_set(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), d), d)
    return {d: (len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows)}


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 30, 80, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 2, 25])):
            copy = base[:]
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One two", "one  TWO", "one two three", texts[0], texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("limits", [None, (3, 500)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, limits):
    if limits:
        monkeypatch.setattr(nd, "BAND_LIMIT", limits[0])
        monkeypatch.setattr(nd, "PART_SHINGLES", limits[1])
    rows = made_up(3)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, key long")
    got = nd.near_duplicates(docs, words=4).collect()
    want = brute(rows, 4)
    assert {r.doc_id: (r.duplicates.n_shingles, r.duplicates.component_id) for r in got} == want
    assert {r.doc_id for r in got if r.duplicates.kept} == {component for _, component in want.values()}
    assert all(r.key == r.doc_id and r.text == dict(rows)[r.doc_id] for r in got)


def test_repeated_rows_and_missing_ids(spark):
    text = "a row that is there twice and once without an id"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "alone in the table"), (2, None)],
                                 "doc_id int, text string")
    kept = [(r.doc_id, r.text) for r in nd.near_duplicates(docs).collect() if r.duplicates.kept]
    assert sorted(kept, key=str) == sorted([(1, text), (None, "alone in the table"), (2, None)], key=str)
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_any_other_column_may_be_there(spark):
    names = ["best", "key", "band", "n", "cluster", "component", "src", "duplicates"]
    docs = spark.createDataFrame([(i, text, *names) for i, text in [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, None)]],
                                 "doc_id int, text string, " + ", ".join(f"{n} string" for n in names))
    got = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    assert [got[i].duplicates.kept for i in (1, 2, 3)] == [True, False, True] and got[1].best == "best"
    assert nd.near_duplicates(docs.limit(0)).count() == 0
