"""Ranks documents for queries by the weights of the terms they share.

Each task inverts some documents at a time into lists, one for each term of a
query, and keeps the best documents of every query so far.  Short lists are
summed term at a time into accumulators; these then take part as one more list,
with a bound of its own, in a search that goes document at a time over the long
lists.  Lists whose bounds together can't lift a document among the best are
only looked up for documents that others have brought up.

Documents are never shuffled: tasks give their best of each query, and the best
of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from regsnap.llm.text_columns import slices
from regsnap.llm.words import ALPHANUMERIC, Words, split_words
from regsnap.sources.tables import read_table

SEGMENT_BYTES = 8 << 20           # of text whose documents are inverted together
SHORT = 1 / 16                    # a list is short if it holds at most this share of them
_NO_ID = 2**63 - 1                # stands for a null id, after all others


@dataclass
class Queries:
    vocabulary: np.ndarray        # term hashes, sorted
    terms: list[np.ndarray]       # for each query, places in the vocabulary

    @classmethod
    def of(cls, texts: list[str]) -> Queries:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        vocabulary, place = np.unique(words.hashes, return_inverse=True)
        return cls(vocabulary, [np.unique(place[a:b]) for a, b in zip(words.first, words.first[1:])])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each term and text that has it, in this order: both, and how often."""
        if not len(self.vocabulary) or not len(words.hashes):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        texts = len(words.first) - 1
        pair, times = np.unique(at[known] * texts + words.text_of_word()[known], return_counts=True)
        return pair // texts, pair % texts, times


@dataclass
class Weights:
    """Of every term, and what lengths are measured by."""
    term: np.ndarray
    docs: int                     # that have a term
    words: int                    # of all of them

    @classmethod
    def of(cls, holders: np.ndarray, docs: int, words: int) -> Weights:
        return cls(np.floor(1000 * np.log((2 * docs + 2) / (2 * holders + 1))).astype(np.int64), docs, words)

    def adds(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a text of ``length`` terms that has it ``times``."""
        norm = 50 + 50 * length * self.docs // max(self.words, 1)
        return self.term[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))


class InvertedLists:
    """The query terms of some texts: who has each, and what it adds there."""

    def __init__(self, texts: pa.Array, queries: Queries, weights: Weights):
        words = split_words(texts, ALPHANUMERIC)
        term, self.text, times = queries.find(words)
        self.texts = len(texts)
        self.adds = weights.adds(term, times, words.counts[self.text])
        self.first = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))
        self.most = np.zeros(len(queries.vocabulary), np.int64)
        some = np.flatnonzero(np.diff(self.first))
        if len(some):
            self.most[some] = np.maximum.reduceat(self.adds, self.first[some])

    def _accumulated(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term at a time: the texts that have any of ``terms``, and their sums."""
        begin, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        sums = np.bincount(self.text[at], weights=self.adds[at], minlength=self.texts).astype(np.int64)
        texts = np.flatnonzero(sums)
        return texts, sums[texts]

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts that score ``least`` or more, and their scores."""
        terms = terms[self.most[terms] > 0]
        short = self.first[terms + 1] - self.first[terms] <= SHORT * self.texts
        lists = [(self.text[a:b], self.adds[a:b], most) for a, b, most in
                 zip(self.first[terms[~short]], self.first[terms[~short] + 1], self.most[terms[~short]])]
        if short.any():
            texts, sums = self._accumulated(terms[short])
            lists.append((texts, sums, sums.max()))
        lists.sort(key=lambda one: one[2])
        reach = np.cumsum([most for _, _, most in lists])      # of a text that only this list and those before it have
        looked_up = int(np.searchsorted(reach, least))
        score = np.zeros(self.texts, np.int64)
        for texts, adds, _ in lists[looked_up:]:
            score[texts] += adds
        left = np.flatnonzero(score)
        for k in range(looked_up - 1, -1, -1):
            left = left[score[left] + reach[k] >= least]
            if not len(left):
                break
            texts, adds, _ = lists[k]
            at = np.minimum(np.searchsorted(texts, left), len(texts) - 1)
            has = texts[at] == left
            score[left[has]] += adds[at[has]]
        left = left[score[left] >= least]
        return left, score[left]


def _count(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    holders, docs, words = np.zeros(len(queries.vocabulary), np.int64), 0, 0
    for batch in batches:
        for part in slices(batch, 0):
            own = split_words(part.column(0), ALPHANUMERIC)
            holders += np.bincount(queries.find(own)[0], minlength=len(holders))
            docs, words = docs + int((own.counts > 0).sum()), words + len(own.hashes)
    some = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(holders[some], docs)),
                                      pa.array(np.append(np.zeros(len(some), np.int64), words))], names=["term", "docs", "words"])


def _best(batches: Iterator[pa.RecordBatch], queries: Queries, weights: Weights, top: int) -> Iterator[pa.RecordBatch]:
    ids = [np.zeros(0, np.int64)] * len(queries.terms)
    scores, least = list(ids), [1] * len(ids)
    for batch in batches:
        for part in slices(batch, 1, SEGMENT_BYTES):
            own = part.column(0).to_numpy()
            lists = InvertedLists(part.column(1), queries, weights)
            for q, terms in enumerate(queries.terms):
                found, score = lists.search(terms, least[q])
                if len(found):
                    ids[q], scores[q] = np.append(ids[q], own[found]), np.append(scores[q], score)
                    order = np.lexsort((ids[q], -scores[q]))[:top]
                    ids[q], scores[q] = ids[q][order], scores[q][order]
                    least[q] = int(scores[q][-1]) if len(order) == top else 1
    for q in range(len(ids)):
        if len(ids[q]):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids[q]), q, np.int32)), pa.array(ids[q]), pa.array(scores[q])],
                                             names=["query", "doc_id", "score"])


def _top(found: DataFrame, top: int, *by: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def _blocks(items: DataFrame, limit: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of queries, in blocks of about ``limit`` characters."""
    names, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        if texts and size + len(text) > limit:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text)
    yield names, texts


def search(docs: DataFrame, items: DataFrame, *, top: int = 50, text: str = "text", doc_id: str = "doc_id",
           item: str = "item_id", item_text: str = "text", block_chars: int = 4_000_000) -> DataFrame:
    """The ``top`` documents of each item: ``item``, ``rank`` from 1, ``doc_id`` (a
    whole number) and ``score``, a whole number above 0.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  One counts more the fewer documents have it; repeats count
    less and less, and in long documents less than in short ones.  An item's
    repeated terms count once, and items with one id are one item.  Items and
    documents without terms (null or empty ones) are in no result.  Equal scores
    go by ``doc_id``, null last; repeated rows are each ranked.

    ``block_chars`` bounds how much of the items is sent to all tasks at a time;
    the documents are read twice for each block.
    """
    spark, kind = docs.sparkSession, items.schema[item].dataType
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).cast("string").alias("text"))
    merged = items.groupBy(F.col(item).alias("name")).agg(F.array_join(F.collect_set(item_text), " ").alias("text"))
    results = []
    for names, texts in _blocks(merged, block_chars):
        queries = Queries.of(texts)
        shared = spark.sparkContext.broadcast(queries)
        counts = {r["term"]: r for r in rows.select("text").mapInArrow(
            lambda batches, shared=shared: _count(batches, shared.value), "term long, docs long, words long")
            .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect()}
        holders = np.array([counts[t]["docs"] if t in counts else 0 for t in range(len(queries.vocabulary))], np.int64)
        whole = counts.get(-1, {"docs": 0, "words": 0})
        weights = spark.sparkContext.broadcast(Weights.of(holders, whole["docs"], whole["words"]))
        found = rows.mapInArrow(lambda batches, shared=shared, weights=weights: _best(batches, shared.value, weights.value, top),
                                "query int, doc_id long, score long")
        # two steps, so that no task gets what all others have found for a query
        found = _top(_top(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), top, "query", "part"), top, "query")
        ids = spark.createDataFrame(list(enumerate(names)), StructType([StructField("query", IntegerType()), StructField(item, kind)]))
        results.append(found.join(F.broadcast(ids), "query").select(
            item, "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    return search(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark"))
