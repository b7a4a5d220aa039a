"""Finds passages of a benchmark in documents by Wu-Manber multi-pattern search.

The symbols are words.  A passage is ``window`` consecutive words of a
benchmark item; an item with fewer words is one passage.  For passages of one
length, a shift table tells from the block of two words that ends at the
current position how far the next possible end of a passage is, so most words
are never looked at.  Where the shift is zero, the passages whose last and
first blocks have the same hashes are compared with the text word by word.
Many stretches of text are searched at once, each with its own position.

Benchmark items are read in blocks of bounded size and each block is
broadcast; the documents pass over one block after another.  No document is
shuffled, so repeated passages and copies skew nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from regsnap.llm.text_columns import with_text_column
from regsnap.llm.words import ALPHANUMERIC, U64, Words, mix, split_words
from regsnap.sources.tables import read_table

_STRETCH = 512                     # end positions searched in turn by one pointer
_SHIFT_BITS = 20
_KIND = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
])


def _block(previous: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(previous * U64(3) + last)


class PassageTable:
    """The passages of one length: shift table, suffix buckets and words."""

    def __init__(self, passages: np.ndarray, items: np.ndarray):
        """``passages``: one row of word hashes each; ``items``: whose it is."""
        self.length = passages.shape[1]
        self.block = min(2, self.length)
        order = np.lexsort((items, *passages.T[::-1]))
        passages, items = passages[order], items[order]
        new = np.ones(len(passages), dtype=bool)
        new[1:] = (passages[1:] != passages[:-1]).any(axis=1)
        self.passages = passages[new]
        self.items, self.item_at = items, np.append(np.flatnonzero(new), len(items))
        self.longest_shift = self.length - self.block + 1
        self.shift = np.full(1 << _SHIFT_BITS, self.longest_shift, np.uint8)
        for end in range(self.block - 1, self.length):
            slots = self._slot(self._blocks(self.passages, end))
            np.minimum.at(self.shift, slots, np.uint8(self.length - 1 - end))
        keys = self._bucket(self.passages)
        self.by_bucket = np.argsort(keys, kind="stable")
        self.buckets = keys[self.by_bucket]

    def _blocks(self, rows: np.ndarray, end: int) -> np.ndarray:
        return _block(rows[:, end - 1], rows[:, end]) if self.block == 2 else rows[:, end]

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> U64(64 - _SHIFT_BITS)).astype(np.int64)

    def _bucket(self, rows: np.ndarray) -> np.ndarray:
        return mix(self._blocks(rows, self.length - 1)) + self._blocks(rows, self.block - 1)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start positions in ``words.hashes`` of occurrences, and which passage it is."""
        h, m = words.hashes, self.length
        ends = np.maximum(words.counts - m + 1, 0)           # possible end positions of each text
        stretches = -(-ends // _STRETCH)
        text = np.repeat(np.arange(len(ends)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = words.first[text] + m - 1 + nth * _STRETCH
        stop = np.minimum(at + _STRETCH, words.first[text + 1])
        found = []
        while len(at):
            blocks = _block(h[at - 1], h[at]) if self.block == 2 else h[at]
            shift = self.shift[self._slot(blocks)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        begin = np.concatenate(found) - (m - 1) if found else np.zeros(0, np.int64)
        if not len(begin):
            return begin, begin
        there = h[begin[:, None] + np.arange(m)]
        keys = self._bucket(there)
        low, high = (np.searchsorted(self.buckets, keys, side) for side in ("left", "right"))
        tries = high - low
        row = np.repeat(np.arange(len(begin)), tries)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(tries) - tries, tries)
        passage = self.by_bucket[low[row] + nth]
        same = (there[row] == self.passages[passage]).all(axis=1)
        return begin[row[same]], passage[same]


def passage_tables(words: Words, window: int) -> list[PassageTable]:
    """One table for each length of passage in the items ``words``."""
    tables = []
    for length in range(1, window + 1):
        owners = np.flatnonzero(words.counts >= window if length == window else words.counts == length)
        n = words.counts[owners] - length + 1
        item = np.repeat(owners, n)
        begin = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n) + words.first[item]
        if len(item):
            tables.append(PassageTable(words.hashes[begin[:, None] + np.arange(length)], item))
    return tables


def _spans(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def find_in(texts: pa.Array, tables: list[PassageTable], names: list[str]) -> pa.Array:
    """Word count, covered word ranges and found items of every text."""
    words = split_words(texts, ALPHANUMERIC)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for table in tables:
        begin, passage = table.search(words)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + table.length, -1)
        text = np.searchsorted(words.first, begin, "right") - 1
        seen = np.unique(np.stack([text, passage], axis=1), axis=0)
        n = table.item_at[seen[:, 1] + 1] - table.item_at[seen[:, 1]]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = table.items[np.repeat(table.item_at[seen[:, 1]], n) + nth]
        pairs.append(np.stack([np.repeat(seen[:, 0], n), item], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    covered = np.cumsum(change[:-1]) > 0
    out = [{"n_words": int(n), "spans": [], "items": []} for n in words.counts]
    for i in np.unique(pairs[:, 0]):
        starts, ends = _spans(covered[words.first[i]:words.first[i + 1]])
        out[i]["spans"] = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]
    for i, item in pairs:
        out[i]["items"].append(names[item])
    return pa.array(out, pa.struct([
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string()))]))


def _item_blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    """Item names and texts in blocks of about ``limit`` characters; one block at least."""
    names, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).where(
            F.col(item).isNotNull() & F.col(text).isNotNull()).toLocalIterator():
        if texts and size + len(row[1]) > limit:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield names, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text", into: str = "passages",
                  keep: list[str] | None = None, block_chars: int = 4_000_000) -> DataFrame:
    """``docs`` with a column ``into``: ``n_words`` of the text, ``spans`` of
    word positions (end exclusive) covered by passages, and the ``items``
    they belong to.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Null and empty texts have no words.  Items without words,
    without a name or null are in no document; items with equal passages are
    all reported.  Repeated rows each get their result.  An empty benchmark
    finds nothing.  ``block_chars`` bounds what is broadcast at a time; with
    several blocks, results so far are checkpointed between them.
    """
    if into.lower() == text.lower():
        raise ValueError(f"{into} would replace the text")
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    found = docs.drop(into) if keep is None else docs.select(*dict.fromkeys([*columns, text]))
    blocks = _item_blocks(benchmark, item, item_text, block_chars)
    block, later = next(blocks), False
    while block:
        following = next(blocks, None)
        names, texts = block
        tables = passage_tables(split_words(pa.array(texts, pa.string()), ALPHANUMERIC), window)
        shared = docs.sparkSession.sparkContext.broadcast((tables, names))

        def prepare(shared=shared):
            return lambda batch: find_in(batch, *shared.value)

        carried = list(dict.fromkeys([*columns, *([text] if following else []), *([into] if later else [])]))
        found = with_text_column(found, text, "__block", _KIND, prepare, carried)
        now = _merged(F.col(into), F.col("__block")) if later else F.col("__block")
        found = found.withColumn(into, now).drop("__block")
        if following:
            found = found.checkpoint()
        block, later = following, True
    return found.select(*columns, into)


def _merged(a: Column, b: Column) -> Column:
    """Results of two blocks of items over the same text: overlapping spans become one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= F.try_element_at(done, F.lit(-1))["end"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    return F.struct(a["n_words"].alias("n_words"),
                    F.aggregate(spans, F.slice(spans, 1, 0), add).alias("spans"),
                    F.concat(a["items"], b["items"]).alias("items"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("passages.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
