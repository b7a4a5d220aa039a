"""Toxicity scores from a factorization machine over hashed words.

The words that a text has are hashed to slots.  A slot adds its own weight,
and every two slots add the product of their factor vectors, so a pair such as
an insult beside the mention of a group can count for more than its parts.
Weights and factors that the labels don't call for are drawn to zero, so long
texts don't gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from regsnap.llm.sampling import about, id_remainder
from regsnap.llm.text_columns import slices, with_text_column
from regsnap.llm.words import ALPHANUMERIC, U64, split_words
from regsnap.sources.tables import read_table

SLOT_BITS = 18
FACTORS = 8


def slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of every text after one another, and where each text begins."""
    words = split_words(texts, ALPHANUMERIC)
    slot = (words.hashes >> U64(64 - SLOT_BITS)).astype(np.int64)
    both = np.unique((words.text_of_word() << SLOT_BITS) | slot)
    first = np.searchsorted(both, np.arange(len(texts) + 1) << SLOT_BITS)
    return both & ((1 << SLOT_BITS) - 1), first


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of each text; none for an empty one."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values, first[some], axis=0)
    return out


@dataclass
class FactorizationMachine:
    bias: float
    weight: np.ndarray         # of each slot
    factor: np.ndarray         # a row for each slot

    def margin(self, slot: np.ndarray, first: np.ndarray) -> np.ndarray:
        out = self.bias + _sums(self.weight[slot], first)
        active = self.active[slot]
        v = self.factor[slot[active]]
        first = np.concatenate([[0], np.cumsum(active)])[first]
        return out + ((_sums(v, first) ** 2).sum(axis=1) - _sums((v ** 2).sum(axis=1), first)) / 2

    def __post_init__(self):
        self.active = (self.factor != 0).any(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(*slots(texts)), -500, 500)))


def _odds(slot: np.ndarray, first: np.ndarray, toxic: np.ndarray, evidence: float) -> tuple[np.ndarray, np.ndarray]:
    """How many texts have each slot, and the log-odds ratio that it gives for
    toxic texts: zero unless a likelihood-ratio test reaches ``evidence``."""
    of = np.repeat(toxic, np.diff(first))
    size = 1 << SLOT_BITS
    ones, zeros = (np.bincount(slot[of == y], minlength=size).astype(float) for y in (1, 0))
    texts, share = ones + zeros, (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        test = 2 * (np.nan_to_num(ones * np.log(ones / (texts * share)))
                    + np.nan_to_num(zeros * np.log(zeros / (texts * (1 - share)))))
    ratio = np.log((ones + 0.5) / (toxic.sum() + 1)) - np.log((zeros + 0.5) / ((toxic == 0).sum() + 1))
    return texts, np.where(test >= evidence, ratio, 0.0)


def train(slot: np.ndarray, first: np.ndarray, toxic: np.ndarray, *, epochs: int = 10, batch: int = 64,
          rate: float = 0.05, shrink: float = 0.002, evidence: float = 20.0, least_share: float = 0.01,
          seed: int = 1) -> FactorizationMachine:
    """Fits the logistic loss by adaptive gradient steps on ``batch`` texts at a
    time.  Weights start at what is sure of each slot's own odds.  Slots in
    under ``least_share`` of the texts that say nothing of their own stay at
    zero; ``shrink`` draws the others' weights and whole factor vectors there."""
    rng = np.random.default_rng(seed)
    size = 1 << SLOT_BITS
    texts, weight = _odds(slot, first, toxic, evidence)
    usual = (weight != 0) | (texts >= max(3, least_share * len(toxic)))
    bias = -float(np.median(_sums(weight[slot], first))) if len(toxic) else 0.0
    factor = np.where(usual[:, None], rng.normal(0, 0.01, (size, FACTORS)), 0.0)
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full(size, 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(toxic))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            n = first[rows + 1] - first[rows]
            of = np.repeat(np.arange(len(rows)), n)
            at = slot[np.repeat(first[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            of, at = of[usual[at]], at[usual[at]]
            begins = np.searchsorted(of, np.arange(len(rows) + 1))
            v = factor[at]
            total = _sums(v, begins)
            margin = bias + _sums(weight[at], begins) + ((total ** 2).sum(1) - _sums((v ** 2).sum(1), begins)) / 2
            error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic[rows]
            touched, back = np.unique(at, return_inverse=True)
            g_w = np.bincount(back, weights=error[of]) / len(rows)
            each = error[of, None] * (total[of] - v)
            g_v = np.stack([np.bincount(back, weights=each[:, f]) for f in range(FACTORS)], axis=1) / len(rows)
            seen_w[touched] += g_w ** 2
            seen_v[touched] += (g_v ** 2).mean(axis=1)
            seen_b += error.mean() ** 2
            step_w, step_v = rate / np.sqrt(seen_w[touched]), rate / np.sqrt(seen_v[touched])
            w = weight[touched] - step_w * g_w
            weight[touched] = np.sign(w) * np.maximum(np.abs(w) - step_w * shrink, 0)
            v = factor[touched] - step_v[:, None] * g_v
            norm = np.linalg.norm(v, axis=1)
            factor[touched] = v * np.maximum(1 - step_v * shrink / np.maximum(norm, 1e-12), 0)[:, None]
            bias -= rate / np.sqrt(seen_b) * error.mean()
    return FactorizationMachine(float(bias), weight, factor)


def fit(docs: DataFrame, labels: DataFrame, *, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
        sample_rows: int = 6000) -> FactorizationMachine:
    """A model from about ``sample_rows`` labelled documents of each class.

    Rows without a label or an id teach nothing.  The bias is set right for how
    common each class is among all ``labels``.  Where a class is missing,
    every text gets the score of the share of the other.
    """
    known = labels.select(F.col(doc_id).alias("__id"), (F.col(label) > 0).cast("int").alias("__label")).dropna()
    sizes = {r["__label"]: r["count"] for r in known.groupBy("__label").count().collect()}
    sample = about(known, "__label", sample_rows, F.col("__id"))
    taught = docs.join(F.broadcast(sample), docs[doc_id] == sample["__id"]).select("__label", text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                slot, first = slots(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(slot, pa.int32()))],
                    names=["label", "slots"])

    rows = taught.mapInArrow(read, "label int, slots array<int>").toArrow().combine_chunks()
    toxic = rows.column("label").to_numpy()
    lists = rows.column("slots").to_numpy() if len(toxic) else []
    slot = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    model = train(slot, first, toxic)
    ones, zeros = toxic.sum(), (toxic == 0).sum()
    prior = np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
    model.bias += prior - np.log((ones + 0.5) / (zeros + 0.5))
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, *, text: str = "text", into: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``into`` from 0 to 1.  Null and empty texts have no
    words and get the score of the bias; equal texts get equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_column(docs, text, into, DoubleType(), lambda: lambda texts: pa.array(shared.value.score(texts)), keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic")
    model = fit(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs, model, into="score", keep=["doc_id"]).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
