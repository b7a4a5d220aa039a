"""Equal shards that keep copies together, on made-up texts."""

import zlib
from collections import Counter, defaultdict

import pytest

from regsnap.llm.sharding import balanced_shards


def check(rows, texts, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_copies_stay_together_and_sizes_are_equal(spark):
    texts = [(i, f"alone {i}") for i in range(700)] + [(1000 + i, f"copied {i % 40}é") for i in range(160)]
    texts += [(2000 + i, "everywhere") for i in range(430)]
    rows = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), 8).collect()
    check(rows, texts, 8)
    homes = defaultdict(set)
    by_id = dict(texts)
    for r in rows:
        homes[by_id[r.doc_id]].add(r.shard)
    groups = [len(homes[f"copied {i}é"]) for i in range(40)]
    assert groups == [1] * 40
    assert len(homes["everywhere"]) <= 5            # 430 rows do not fit in three shards of 161


def test_groups_stay_whole_where_every_row_has_a_copy(spark):
    texts = [(i, f"pair {i // 2}") for i in range(1000)] + [(1000 + i, "everywhere") for i in range(504)] + [(2000 + i, f"many {i // 48}") for i in range(96)]
    rows = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), 16).collect()
    check(rows, texts, 16)
    homes, by_id = defaultdict(set), dict(texts)
    for r in rows:
        homes[by_id[r.doc_id]].add(r.shard)
    assert [text for text, own in homes.items() if len(own) > 1] == ["everywhere"]


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, None), (1, None), (None, ""), (2, "x"), (2, "x")]])
def test_small_tables(spark, texts):
    rows = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect()
    check(rows, texts, 4)
