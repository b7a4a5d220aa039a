"""Mixing against plain targets and a bisected tilt, on made-up texts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regsnap.llm.mixing import mix_sources, tilts


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(most * sizes[s] for s in full)) / sum(weight[s] for s in rest) if rest else math.inf
        above = {s for s in rest if weight[s] * level > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in names}
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 2, 5, 30, 31, 200])), rng.choice(["b", "a", "É", None, "Z"])) for i in range(600)]
    rows += [(None, "no id", "a"), (7, "same id", "a"), (7, "same id", "a"), (900, None, "a"), (901, "", "only empty"),
             (902, " \x0b ", "b"), (903, "x " * 40_000, "long"), (904, "\tone\r\ntwo x ", "few")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("bucket", F.lit(1)).withColumn("owner", F.lit("x"))


def test_sources_get_their_words(docs):
    got = mix_sources(docs, [3, 1, 2], share=1.5).collect()
    assert len(got) == docs.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.copies in (0, 1, 2)
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    assert sizes["few"] == 2 and sizes["long"] == 40_000 and sizes["only empty"] == 0
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    for source, target in want.items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= max(2, 0.001 * target) or source == "long"


def test_the_order_of_rows_changes_nothing(docs):
    def result(rows):
        return sorted((str(r.doc_id), r["size"], r.copies) for r in mix_sources(rows, [2, 1]).collect())
    assert result(docs) == result(docs.orderBy(F.rand(5)).repartition(5))


def test_tilts_solve_the_dual(spark):
    sizes = {"up": [(1, 50), (10, 20), (1000, 3)], "down": [(3, 9), (4000, 2)], "all": [(5, 5)], "none": [(5, 5)]}
    share = {"up": 1.7, "down": 0.01, "all": 2.0, "none": 0.0}
    classes = spark.createDataFrame([(o, s, n) for o, own in sizes.items() for s, n in own], "owner string, size long, n long")
    words = {o: sum(s * n for s, n in own) for o, own in sizes.items()}
    wanted = spark.createDataFrame([(o, w, share[o] * w) for o, w in words.items()], "owner string, words long, target double")
    got = {r.owner: r.tilt for r in tilts(classes, wanted).collect()}
    assert got["all"] is None and got["none"] is None
    for owner in ("up", "down"):
        has = sum(s * n * min(2.0, math.exp(min(got[owner] * s, 1))) for s, n in sizes[owner])
        assert has == pytest.approx(share[owner] * words[owner], abs=0.6)


def test_empty_and_wordless_tables(docs):
    assert mix_sources(docs.limit(0), [1]).count() == 0
    got = mix_sources(docs.where("text IS NULL"), [1]).collect()
    assert [(r["size"], r.target) for r in got] == [(0, 0.0)]
