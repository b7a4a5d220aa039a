"""Scores texts with a probabilistic suffix tree learned from all of a corpus.

A text is read as its words, lower-cased in A-Z, each followed by one space, and
then a byte that ends it.  The tree gives each byte its probability after the
longest context that is kept.  Beside it, a score from plain word counts serves
as the base to compare with.

Bytes and words are counted in each task and added up by Spark.  A context that
was seen a few times may be in the tree, however large the corpus is, so the
tree is a table.  What each different word and stretch of bytes adds to a score
is worked out once.  Every task gets the most frequent of these; the few others
of a document are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from regsnap.llm.sampling import id_remainder
from regsnap.llm.storage import stored
from regsnap.llm.suffix_tree import SuffixTree, grow
from regsnap.llm.text_columns import slices, with_text_column
from regsnap.llm.words import LOWER, NON_SPACE, U64, split_words, text_bytes
from regsnap.sources.tables import read_table

DEPTH = 5
LEAST_SEEN = 20                   # a context must occur so often
FREQUENT = {"word": 1_000_000, "gram": 3_000_000}        # at most so many are sent to every task
END, SPACE = 0xFF, 0x20           # no UTF-8 text has the first
END_TOKEN = -1                    # stands for the end among word hashes
_STRETCH = 1 << 20
_WORD, _GRAM = 0, 1
_KIND = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                    StructField("base", DoubleType()), StructField("score", DoubleType()),
                    StructField("rare_words", ArrayType(LongType())), StructField("rare_grams", ArrayType(LongType()))])


def stream(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, each as its words with a space after every one, and an end."""
    data, at = text_bytes(texts)
    data = LOWER[np.insert(data, np.repeat(at[1:], 2), np.tile(np.array([SPACE, END], np.uint8), len(texts)))]
    in_word = NON_SPACE[data]
    follows = np.append(False, in_word[:-1] & (data[:-1] != END))
    data = np.where(in_word, data, np.uint8(SPACE))
    return data[in_word | follows]


def byte_grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For every place of a stream, that byte and the ``DEPTH`` before it, packed;
    what lies before the text counts as ends.  Long streams come in stretches."""
    data = np.concatenate([np.full(DEPTH, END, np.uint8), data])
    for a in range(DEPTH, len(data), _STRETCH):
        part = data[a - DEPTH:a + _STRETCH]
        n = len(part) - DEPTH
        out, inside = part[DEPTH:].astype(U64), np.ones(n, dtype=bool)
        for back in range(1, DEPTH + 1):
            before = part[DEPTH - back:DEPTH - back + n]
            inside &= before != END
            out |= np.where(inside, before, np.uint8(END)).astype(U64) << U64(8 * back)
        yield out


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and where each text begins."""
    words = split_words(texts, NON_SPACE)
    found = np.insert(words.hashes.view(np.int64), words.first[1:], END_TOKEN)
    return found, words.first + np.arange(len(words.first))


class _Tally:
    """Counts of 64-bit keys."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        which, distinct = pd.factorize(keys)
        self.keys.append(distinct)
        self.counts.append(np.bincount(which, minlength=len(distinct)))
        self.size += len(distinct)
        if self.size > 4_000_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        which, keys = pd.factorize(np.concatenate([np.zeros(0, np.int64), *self.keys]))
        counts = np.bincount(which, weights=np.concatenate([np.zeros(0), *self.counts]), minlength=len(keys))
        self.keys, self.counts = [keys], [counts.astype(np.int64)]
        self.size = 0                      # the next merge is due after as many new keys again
        return self.keys[0], self.counts[0]


def _count(batches: Iterator[pa.RecordBatch], kinds: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    tallies = {kind: _Tally() for kind in kinds}
    for batch in batches:
        for part in slices(batch, 0):
            if _WORD in tallies:
                tallies[_WORD].add(tokens(part.column(0))[0])
            for gram in byte_grams(stream(part.column(0))):
                tallies[_GRAM].add(gram.view(np.int64))
    for kind, tally in tallies.items():
        keys, counts = tally.merge()
        for a in range(0, len(keys), 100_000):
            k, n = keys[a:a + 100_000], counts[a:a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(k), kind, np.int32)), pa.array(k), pa.array(n)],
                                             names=["kind", "key", "n"])


def _counted(docs: DataFrame, text: str, *kinds: int) -> DataFrame:
    """How often all ``docs`` have each word or gram: ``kind, key, n``."""
    return stored(docs.select(F.col(text).cast("string").alias("text"))
                  .mapInArrow(lambda batches: _count(batches, kinds), "kind int, key long, n long")
                  .groupBy("kind", "key").agg(F.sum("n").alias("n")), "language-model")


@dataclass
class LanguageModel:
    tree: SuffixTree
    words: DataFrame               # ``key, n`` of every word
    total: int
    distinct: int


def fit(docs: DataFrame, *, text: str = "text") -> LanguageModel:
    """Learns from all ``docs``.  Null texts are empty and count as an end."""
    counts = _counted(docs, text, _WORD, _GRAM)
    words, grams = (counts.where(F.col("kind") == kind).select("key", "n") for kind in (_WORD, _GRAM))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return LanguageModel(grow(grams, DEPTH, LEAST_SEEN), words, size[0], size[1])


@dataclass
class _Frequent:
    """What the most frequent keys add to a score, by key; the others are in ``rare``."""
    keys: np.ndarray
    adds: np.ndarray

    @classmethod
    def of(cls, values: DataFrame, most: int) -> tuple[_Frequent, DataFrame]:
        """Splits ``values(key, n, adds)`` by the power of two that ``n`` reaches, so that at most ``most`` are frequent."""
        size = F.floor(F.log2("n")).cast("int")
        least, held = 63, 0
        for row in sorted(values.groupBy(size.alias("size")).count().collect(), reverse=True):
            held += row["count"]
            if held > most:
                break
            least = row["size"]
        found = values.where(size >= least).select("key", "adds").toArrow()
        keys = found.column("key").to_numpy()
        order = np.argsort(keys)
        return cls(keys[order], found.column("adds").to_numpy()[order]), values.where(size < least)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each key adds (0 for a rare one), and which are frequent."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.adds[at], 0.0), known


def _sums(keys: Iterator[np.ndarray], first: np.ndarray, frequent: _Frequent) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each text, what its frequent keys add, how many they are, and its other keys."""
    adds, known, rare = [], [], []
    for some in keys:
        which, distinct = pd.factorize(some)
        value, often = frequent.find(distinct)
        adds.append(value[which])
        known.append(often[which])
        rare.append(some[~known[-1]])
    known = np.concatenate(known)
    at = np.concatenate([[0], np.cumsum(~known)])[first]
    return (np.add.reduceat(np.concatenate(adds), first[:-1]), np.add.reduceat(known.astype(np.int64), first[:-1]),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(rare), pa.int64())))


def _score(texts: pa.Array, words: _Frequent, grams: _Frequent) -> pa.Array:
    token, first = tokens(texts)
    base, n_known, rare_words = _sums(iter([token]), first, words)
    data = stream(texts)
    begins = np.append(0, np.flatnonzero(data == END) + 1)
    score, _, rare_grams = _sums((gram.view(np.int64) for gram in byte_grams(data)), begins, grams)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first), pa.int64()), pa.array(n_known), pa.array(base), pa.array(score), rare_words, rare_grams],
        names=_KIND.names)


def _rest(scored: DataFrame, rare: str, values: DataFrame, prefix: str) -> DataFrame:
    """What the rare keys of each row add, and how many of them ``values`` has."""
    return (scored.select("__row", F.explode(f"__own.{rare}").alias("key")).join(values.select("key", "adds"), "key")
            .groupBy("__row").agg(F.sum("adds").alias(f"{prefix}adds"), F.count("*").alias(f"{prefix}n")))


def score(docs: DataFrame, model: LanguageModel, *, text: str = "text", into: str = "likelihood",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``into``: ``n_tokens`` (words and one end), how many
    of them the corpus has (``n_known``), ``score``, the log10 probability of
    the text, and ``base_score``, that of its words by add-one counts.

    Null, empty and blank texts are one end.  Equal texts score alike.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    grams = stored(model.tree.log_p(_counted(docs, text, _GRAM).select("key", "n")).select(
        "key", "n", (F.col("log_p") / np.log(10)).alias("adds")), "language-model")
    often_words, rare_words = _Frequent.of(model.words.withColumn("adds", F.log10(F.col("n") + 1)), FREQUENT["word"])
    often_grams, rare_grams = _Frequent.of(grams, FREQUENT["gram"])
    shared = docs.sparkSession.sparkContext.broadcast((often_words, often_grams))
    scored = stored(with_text_column(docs, text, "__own", _KIND, lambda: lambda texts: _score(texts, *shared.value), columns)
                    .withColumn("__row", F.monotonically_increasing_id()), "language-model")
    own, none = F.col("__own"), F.log10(F.lit(float(model.total + model.distinct + 1)))
    result = F.struct(
        own["n_tokens"].alias("n_tokens"), (own["n_known"] + F.coalesce("__w_n", F.lit(0))).alias("n_known"),
        (own["score"] + F.coalesce("__g_adds", F.lit(0.0))).alias("score"),
        (own["base"] + F.coalesce("__w_adds", F.lit(0.0)) - own["n_tokens"] * none).alias("base_score"))
    return (scored.join(_rest(scored, "rare_words", rare_words, "__w_"), "__row", "left")
            .join(_rest(scored, "rare_grams", rare_grams, "__g_"), "__row", "left").select(*columns, result.alias(into)))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model of six of seven folds of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    model = fit(docs.where(~held_out))
    found = score(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "likelihood.n_tokens", "likelihood.n_known",
                        F.lit(model.total).cast("long").alias("train_tokens"), "likelihood.base_score", "likelihood.score")
