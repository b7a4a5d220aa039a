"""Connected components: long chains and random graphs."""

import random

from pyspark.sql import functions as F

from regsnap.operators.components import connected_components, star_round


def test_a_long_chain_with_labels_falling_to_both_ends_takes_few_rounds(spark):
    n = 1000
    labels = list(range(n - 2, -1, -2)) [::-1]
    labels = labels + [x for x in range(n - 1, 0, -2)]
    links = spark.createDataFrame([(max(a, b), min(a, b)) for a, b in zip(labels, labels[1:])], "node int, other int")
    rounds = 0
    while True:
        after = star_round(links).checkpoint()
        rounds += 1
        if after.exceptAll(links).count() == 0:
            break
        links = after
    assert rounds <= 20
    assert after.select("other").distinct().count() == 1 and after.count() == n - 1


def test_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    root = list(range(300))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = connected_components(spark.range(300).select(F.col("id").alias("node")),
                               spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == {x: find(x) for x in range(300)}
