"""Runs of repeated words against a scan of every lag, on made-up texts."""

import random

import pytest

from regsnap.llm.periodic_runs import find_runs, run_digests, runs_of


def plain_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((start, end - start, q) for (start, end), q in found.items())


def looping(rng):
    """Random words of a small vocabulary, some of them with a repeated stretch inside."""
    words = [rng.randrange(rng.choice([1, 2, 3, 6, 30])) for _ in range(rng.randint(0, 110))]
    if words and rng.random() < 0.6:
        at, period = rng.randrange(len(words)), rng.randint(1, 25)
        words[at:at] = (words[at:at + period] * 40)[:rng.randint(1, 80)]
    return [str(w).encode() for w in words]


@pytest.mark.parametrize("least", [4, 7, 12])
def test_equals_a_scan_of_every_lag(least):
    rng = random.Random(least)
    texts = [looping(rng) for _ in range(1500)]
    got = [[] for _ in texts]
    for text, *run in runs_of(texts, least).tolist():
        got[text].append(tuple(run))
    assert got == [plain_runs(t, least) for t in texts]


def test_columns_of_odd_texts(spark):
    loop = "a b c " * 5
    texts = [None, "", " \n", "x  y\tz", f"start {loop}end", "A a " * 6, "é " * 12, "é " * 11, "q " * 70_000, "u v " * 12]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    assert got[4].runs == "kept"
    assert [tuple(r) for r in got[4].repeats.runs] == [(1, 15, 3)]
    assert [got[i].repeats.collapsed for i in range(10)] == ["", "", "", "x y z", "start a b c end", "A a", "é", " ".join(["é"] * 11), "q", "u v"]
    assert [len(got[i].repeats.runs) for i in range(10)] == [0, 0, 0, 0, 1, 1, 1, 0, 1, 1]
    assert find_runs(docs.limit(0)).count() == 0


def test_longest_run_and_digests(spark):
    two = "a b " * 6 + "c d e " * 4            # both runs have 12 words, and the first wins
    docs = spark.createDataFrame([(1, two), (2, "none"), (3, two + "c d")], "doc_id int, text string")
    one, none, three = sorted(run_digests(docs).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 12, 2, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert (three.start, three.length, three.period, three.exponent_milli) == (12, 14, 3, 4666)
    import hashlib
    assert one.runs_sha256 == hashlib.sha256(b"0,12,2\n12,12,3\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d e").hexdigest()
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()
