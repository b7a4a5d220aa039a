"""The factorization machine on made-up texts whose label depends on word pairs."""

import random

import numpy as np
import pyarrow as pa

from regsnap.llm import toxicity


def made_up(n, seed):
    """Made-up texts: toxic only where "blunt" and "crowd" stand together."""
    rng = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        words = [f"plain{rng.randrange(300)}" for _ in range(rng.randint(3, 40))]
        marks = [w for w in ("blunt", "crowd") if rng.random() < 0.5]
        texts.append(" ".join(rng.sample(words + marks, len(words) + len(marks))))
        labels.append(int(len(marks) == 2))
    return texts, np.array(labels)


def test_learns_what_single_words_do_not_say():
    texts, labels = made_up(3000, 1)
    model = toxicity.train(*toxicity.slots(pa.array(texts)), labels)
    texts, labels = made_up(500, 2)
    assert ((model.score(pa.array(texts)) >= 0.5) == labels).mean() > 0.95


def test_margin_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    size = 1 << toxicity.SLOT_BITS
    model = toxicity.FactorizationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, toxicity.FACTORS)))
    slot, first = toxicity.slots(pa.array(["a b c a", "", None, "one"]))
    plain = []
    for a, b in zip(first[:-1], first[1:]):
        own = slot[a:b]
        plain.append(0.3 + model.weight[own].sum()
                     + sum(model.factor[i] @ model.factor[j] for k, i in enumerate(own) for j in own[:k]))
    assert np.allclose(model.margin(slot, first), plain)


def test_scores_every_row(spark):
    texts, labels = made_up(400, 4)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (7, "")],
                                 "doc_id int, text string")
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(3, None), (None, 1)],
                                  "doc_id int, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, known)).collect()
    assert len(scored) == 402 and all(0 <= r.toxicity <= 1 for r in scored)
    nothing = toxicity.score_toxicity(docs, toxicity.fit(docs, known.limit(0)))
    assert nothing.select("toxicity").distinct().count() == 1
