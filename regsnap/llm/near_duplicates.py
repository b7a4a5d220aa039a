"""Groups of near-duplicate documents, with links confirmed on whole texts.

A document is the set of its word shingles.  Documents with equal sets form
one class and are handled once.  Then:

1. MinHash samples of each set are cut into bands; classes that share a band
   are candidates.  The samples are also folded into an odd sketch, a bitmap
   of parities: the number of ones in the XOR of two sketches tells how many
   samples differ, so unlikely candidates are dropped without their texts.
2. Chains of remaining candidates gather classes into clusters.  A band that
   very many classes share links them all to one of them, unseen.
3. Within a cluster, shared shingles are counted exactly.  A search goes from
   document to document and compares each only with those not reached yet, so
   a group of copies is linked without going through all its pairs, and no
   link that would join two groups is missed.  Large clusters are split into
   parts of bounded size and every two parts are searched together.
4. Linked classes are joined to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from regsnap.llm.sorted_runs import whole_groups
from regsnap.llm.storage import stored
from regsnap.llm.text_columns import slices, with_text_column
from regsnap.llm.words import NON_SPACE, U64, Words, mix, shingles, split_words
from regsnap.operators.components import connected_components
from regsnap.sources.tables import read_table

#: At a similarity of 0.8, a pair shares none of 32 bands of 4 samples once in 20 million times.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: Sketches that differ in more bits belong to sets under a similarity of 0.6, beyond all
#: doubt when the threshold is 0.8: 5.6 standard deviations of the samples.
MOST_BITS = round(SKETCH_BITS / 2 * (1 - np.exp(-2 * 2 * SAMPLES * 0.4 / SKETCH_BITS)))
LEAST_PERCENT = 80
BAND_LIMIT = 2000             # classes compared within one band
PART_SHINGLES = 1_000_000     # shingles in one part of a cluster

_rng = np.random.Generator(np.random.PCG64(7))
_FLIP = _rng.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)

_SIGNATURE = StructType([
    StructField("n_shingles", LongType()), StructField("key", BinaryType()),
    StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())])
_LINK = StructType([StructField("src", BinaryType()), StructField("dst", BinaryType())])


def distinct_shingles(texts: pa.Array, size: int) -> Words:
    """The sorted shingle set of every text."""
    every = shingles(split_words(texts, NON_SPACE), size)
    sets = [np.unique(every.hashes[a:b]) for a, b in zip(every.first[:-1], every.first[1:])]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return Words(np.concatenate([*sets, np.zeros(0, U64)]), first)


def set_key(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def minhash(sets: Words) -> np.ndarray:
    """One row of samples for each set; no set may be empty."""
    folded = (sets.hashes >> U64(32)).astype(np.uint32)
    out = np.empty((SAMPLES, len(sets.first) - 1), np.uint32)
    for k in range(SAMPLES):
        np.minimum.reduceat((folded ^ _FLIP[k]) * _TIMES[k], sets.first[:-1], out=out[k])
    return out.T


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps with a bit for each slot that an odd number of samples falls in."""
    which = np.arange(SAMPLES, dtype=U64) << U64(32)
    slots = (mix(samples.astype(U64) + which + U64(1)) >> U64(40)) % U64(SKETCH_BITS)
    rows = np.arange(len(samples))[:, None] * SKETCH_BITS
    counts = np.bincount((rows + slots.astype(np.int64)).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool).reshape(len(samples), SKETCH_BITS), axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), (len(samples), BANDS))
    for k in range(ROWS):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + samples[:, k::ROWS])
    return keys.view(np.int64)


def signatures(texts: pa.Array, size: int) -> pa.Array:
    sets = distinct_shingles(texts, size)
    some = np.flatnonzero(sets.counts)
    keys, bands, sketches = ([None] * len(texts) for _ in range(3))
    if len(some):
        samples = minhash(Words(sets.hashes, np.append(sets.first[some], len(sets.hashes))))
        for i, band, sketch in zip(some, band_keys(samples), odd_sketches(samples)):
            keys[i] = set_key(sets.hashes[sets.first[i]:sets.first[i + 1]])
            bands[i], sketches[i] = band, sketch.tobytes()
    return pa.StructArray.from_arrays(
        [pa.array(sets.counts, pa.int64()), pa.array(keys, pa.binary()),
         pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
        names=["n_shingles", "key", "bands", "sketch"])


def _bitmaps(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), U64).reshape(-1, SKETCH_BITS // 64)


def _alike(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ other).sum(axis=1) <= MOST_BITS


def _links(pairs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    src, dst = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], names=["src", "dst"])


def candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what the sketches of a band's classes connect."""
    for table, begins in whole_groups(batches, ["band"]):
        keys, sketches = table.column("key").to_pylist(), _bitmaps(table.column("sketch"))
        chained = np.append(_alike(sketches[1:], sketches[:-1]), True)
        chained[begins[1:] - 1] = True
        broken = np.add.reduceat(~chained, begins[:-1]) > 0
        links = []
        for a, b, search in zip(begins[:-1].tolist(), begins[1:].tolist(), broken.tolist()):
            if not search:
                links += zip(keys[a:b - 1], keys[a + 1:b])
                continue
            left = np.arange(a, b)
            while len(left):
                queue, left = [left[0]], left[1:]
                while queue and len(left):
                    at = queue.pop()
                    near = _alike(sketches[left], sketches[at])
                    queue += left[near].tolist()
                    links += [(keys[at], keys[i]) for i in left[near]]
                    left = left[~near]
        yield _links(links)


def exact_groups(sets: Words, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For every set, the first set of its group: those reachable over pairs of
    which ``100 * shared >= percent * joint`` shingles."""
    n, sizes = len(sets.first) - 1, sets.counts
    _, ids = np.unique(sets.hashes, return_inverse=True)
    marked = np.zeros(len(ids), dtype=bool)
    group, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            at = queue.pop()
            low, high = np.minimum(sizes[left], sizes[at]), np.maximum(sizes[left], sizes[at])
            near = left[(100 * low >= percent * high) & _alike(sketches[left], sketches[at])]
            if not len(near):
                continue
            own = ids[sets.first[at]:sets.first[at + 1]]
            marked[own] = True
            begins = np.cumsum(sizes[near]) - sizes[near]
            places = np.arange(sizes[near].sum()) + np.repeat(sets.first[near] - begins, sizes[near])
            shared = np.add.reduceat(marked[ids[places]], begins, dtype=np.int64)
            marked[own] = False
            linked = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            group[linked] = start
            queue += linked.tolist()
            left = left[group[left] == left]
    return group


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["cluster", "part", "other"]):
            links = []
            for a, b in zip(begins[:-1], begins[1:]):
                rows = table.slice(a, b - a).combine_chunks()
                sets = [distinct_shingles(part.column(0), size)
                        for batch in rows.select(["text"]).to_batches() for part in slices(batch, 0)]
                first = np.concatenate([[0], np.cumsum(np.concatenate([s.counts for s in sets]))])
                keys = rows.column("key").to_pylist()
                group = exact_groups(Words(np.concatenate([s.hashes for s in sets]), first),
                                     _bitmaps(rows.column("sketch")), percent)
                links += [(keys[i], keys[g]) for i, g in enumerate(group) if i != g]
            yield _links(links)
    return run


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                    percent: int = 80, into: str = "duplicates", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``into``: ``n_shingles`` of the text's set, the
    ``component_id`` (the least ``doc_id`` of its group) and ``kept``, true for
    one row of each group, one with that id.

    Two documents are linked if at least ``percent`` (80 or more) of their
    joint shingles of ``words`` words are shared; groups are what links
    connect.  A shorter text is one shingle.  Null and empty texts, and those
    without words, are linked with nothing and kept.  Repeated rows are
    copies of each other.  Rows without an id take part, and are kept only if
    no row of their group has one.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"bands and sketches are laid out for {LEAST_PERCENT} percent or more")
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    carried = list(dict.fromkeys([*columns, doc_id, text]))
    rows = stored(with_text_column(docs, text, "__set", _SIGNATURE,
                                   lambda: lambda texts: signatures(texts, words), carried)
                  .withColumn("__row", F.monotonically_increasing_id()), "near-duplicates")
    key = F.col("__set.key").alias("key")
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), "__row")
    sets = rows.where("__set.n_shingles > 0")
    classes = stored(sets.groupBy(key).agg(
        F.min(order).alias("best"), F.first("__set.n_shingles").alias("n_shingles"),
        F.first("__set.bands").alias("bands"), F.first("__set.sketch").alias("sketch")), "near-duplicates")

    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.min("key").alias("hub")).where("n > 1"))
    candidates = stored(banded.join(shared, "band"), "near-duplicates")
    searched = (candidates.where(F.col("n") <= BAND_LIMIT).join(classes.select("key", "sketch"), "key")
                .select("band", "key", "sketch").repartition("band").sortWithinPartitions("band", "key")
                .mapInArrow(candidate_links, _LINK))
    unseen = candidates.where(F.col("n") > BAND_LIMIT).select(F.col("key").alias("src"), F.col("hub").alias("dst"))
    links = searched.unionByName(unseen).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    clusters = connected_components(nodes, links).select(F.col("node").alias("key"), F.col("component").alias("cluster"))

    members = clusters.join(classes.select("key", "best", "n_shingles", "sketch"), "key")
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    placed = (members.join(parts, "cluster").withColumn("mine", mine)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .where((F.col("with") != F.col("mine")) | (F.col("parts") == 1))
              .select("cluster", "key", "sketch", F.col("best.__row").alias("__row"),
                      F.least("mine", "with").alias("part"), F.greatest("mine", "with").alias("other")))
    confirmed = (placed.join(rows.select("__row", F.col(text).alias("text")), "__row")
                 .select("cluster", "part", "other", "key", "sketch", "text")
                 .repartition("cluster", "part", "other").sortWithinPartitions("cluster", "part", "other", "key")
                 .mapInArrow(_confirm(words, percent), _LINK)).checkpoint()
    nodes = confirmed.select(F.explode(F.array("src", "dst")).alias("node"))
    grouped = connected_components(nodes, confirmed).select(F.col("node").alias("key"), "component")
    labelled = (classes.select("key", "best").join(grouped, "key", "left")
                .withColumn("component", F.coalesce("component", "key")))
    least = labelled.groupBy("component").agg(F.min("best").alias("best"))
    chosen = labelled.select("key", "component").join(least, "component").select(F.col("key").alias("__key"), F.col("best").alias("__best"))

    alone = F.col("__set.n_shingles") == 0
    result = F.struct(
        F.col("__set.n_shingles").alias("n_shingles"),
        F.when(alone, F.col(doc_id)).otherwise(F.col("__best")[doc_id]).alias("component_id"),
        (alone | (F.col("__best.__row") == F.col("__row"))).alias("kept"))
    return (rows.join(chosen, F.col("__set.key") == F.col("__key"), "left")
            .select(*[rows[c] for c in columns], result.alias(into)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = near_duplicates(docs, words=4, keep=["doc_id"])
    return found.select("doc_id", "duplicates.n_shingles", "duplicates.component_id",
                        F.coalesce(F.col("doc_id") == F.col("duplicates.component_id"), F.lit(False)).alias("kept"))
