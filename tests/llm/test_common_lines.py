"""Common-line removal against a plain count, on made-up texts."""

import random
from collections import Counter

import pytest

from regsnap.llm.common_lines import BLANKS, LineRuns, drop_common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(texts, least_docs, least_chars=1):
    keys = [[line.strip(BLANKS).translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    docs = Counter(k for own in keys for k in set(own) if len(k) >= least_chars)
    out = []
    for text, own in zip(texts, keys):
        stay = [line for line, k in zip((text or "").split("\n"), own) if docs[k] < least_docs]
        out.append((len(own), len(own) - len(stay), "\n".join(stay)))
    return out


@pytest.mark.parametrize("least_chars", [1, 6])
def test_matches_a_plain_count(spark, least_chars):
    rng = random.Random(4)
    lines = ["", " ", "Menu", "menu\t", " MENU", "É", "é", "Éa", "ÉA", "All rights reserved.", "x\r", "\x0bX"]
    lines += [f"line {i}" for i in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts += [None, "", "\n", "menu", "menu\nmenu", "menu\n" * 400]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, key string")
    got = {r.doc_id: r for r in drop_common_lines(docs, least_docs=5, least_chars=least_chars).collect()}
    assert len(got) == len(texts) and got[0].key == "own"
    for i, want in enumerate(plain(texts, 5, least_chars)):
        assert (got[i].lines.n, got[i].lines.n_dropped, got[i].lines.text) == want


def test_repeated_rows_and_ids(spark):
    texts = ["a\nb", "a\nb", "a\nc", "a"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[2]), (None, texts[3])], "doc_id int, text string")
    got = drop_common_lines(docs, least_docs=4).select("lines.text").collect()
    assert sorted(r.text for r in got) == ["", "b", "b", "c"]
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_first_document_can_keep_a_common_line(spark):
    texts = [(None, "menu\nno id"), (3, "menu\nstory\nend"), (4, "menu\nstory\nend"), (5, "Story\nown\nstory"), (6, "end\nmenu")]
    docs = spark.createDataFrame(texts, "doc_id int, text string").repartition(3)
    got = {r.doc_id: (r.lines.n_dropped, r.lines.text) for r in drop_common_lines(docs, least_docs=3, keep_first=True).collect()}
    assert got == {None: (0, "menu\nno id"), 3: (1, "story\nend"), 4: (3, ""), 5: (2, "own"), 6: (2, "")}


def test_runs_are_merged_and_known_lines_are_not_counted_again(spark):
    runs = LineRuns(least_docs=3, merge_at=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([("often",), ("often",), ("once in each",)], "key string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {r.key for r in runs.common().collect()} == {"often", "once in each"}
