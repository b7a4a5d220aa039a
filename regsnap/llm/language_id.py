"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next character after the three before it,
interpolated down to single characters with continuation counts.  The grams of
all languages lie in one sorted array of 64-bit hashes per order, beside a
matrix with one column of log-probabilities for each language.  A text gets
the language of the lowest cross-entropy per character.  It is rejected if
even that is far above what texts of that language, kept out of the counts,
have shown.

Letters are lower-cased; every run of other characters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from regsnap.llm.sampling import about, id_remainder
from regsnap.llm.text_columns import slices, with_text_column
from regsnap.llm.words import U64, mix
from regsnap.sources.tables import read_table

ORDER = 4
USUAL_SHARE = 0.95             # of the texts for calibration; the others may be mislabelled or no language
UNKNOWN = "und"
_BITS = 16                     # of a character in a packed gram
_SPACE = 32
_KIND = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                    StructField("rejected", BooleanType())])

_classes: list[np.ndarray] = []


def _class_table() -> np.ndarray:
    """The lower-cased letter, or a space, for every character of the basic plane."""
    if not _classes:
        low = [ord(chr(i).lower()[0]) if chr(i).isalpha() else _SPACE for i in range(1 << _BITS)]
        _classes.append(np.array(low, np.uint16))
    return _classes[0]


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed gram that ends at each character of every text, and where
    each text begins.  Letters beyond the basic plane share one class; other signs there are no letters."""
    parts = [t.encode("utf-32-le", "replace") if t else b"" for t in texts.to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int64)
    points = np.frombuffer(b"".join(parts), np.uint32)
    codes = _class_table()[np.minimum(points, (1 << _BITS) - 1)]
    beyond = np.flatnonzero(points >= 1 << _BITS)
    signs, which = np.unique(points[beyond], return_inverse=True)
    codes[beyond] = np.array([0xFFFF if chr(c).isalpha() else _SPACE for c in signs], np.uint16)[which]
    begins = np.zeros(len(codes) + 1, dtype=bool)
    begins[first] = True
    again = (codes == _SPACE)
    again[1:] &= (codes[:-1] == _SPACE) | begins[1:-1]
    again[:1] &= True
    keep = ~again
    first = np.concatenate([[0], np.cumsum(keep)])[first]
    codes = codes[keep].astype(U64)
    packed = codes.copy()
    place = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    for back in range(1, ORDER):
        before = np.full(len(codes), _SPACE, U64)
        before[back:] = codes[:-back] if back < len(codes) else codes[:0]
        before[place < back] = _SPACE
        packed |= before << U64(_BITS * back)
    return packed, first


def _last(gram: np.ndarray, k: int) -> np.ndarray:
    return gram & U64((1 << (_BITS * k)) - 1) if k < 4 else gram


class _Level:
    """Grams of one order: log-probabilities, and back-off weights of their contexts."""

    def __init__(self, k: int, gram: np.ndarray, lang: np.ndarray, n: np.ndarray, languages: int, lower):
        self.k = k
        keys, row = np.unique(gram, return_inverse=True)
        counts = np.zeros((len(keys), languages))
        counts[row, lang] = n
        contexts, of = np.unique(keys >> U64(_BITS), return_inverse=True)
        total, kinds = np.zeros((len(contexts), languages)), np.zeros((len(contexts), languages))
        np.add.at(total, of, counts)
        np.add.at(kinds, of, counts > 0)
        once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
        with np.errstate(invalid="ignore", divide="ignore"):
            weight = np.where(total > 0, discount * kinds / total, 1.0)
            own = np.where(total[of] > 0, np.maximum(counts - discount, 0) / total[of], 0.0)
        probability = own + weight[of] * np.exp(lower(_last(keys, k - 1)))
        self.hashes, self.log_p = self._sorted(keys, np.log(probability))
        self.contexts, self.log_weight = self._sorted(contexts, np.log(weight))

    @staticmethod
    def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys)
        order = np.argsort(hashes)
        return hashes[order], values[order].astype(np.float32)


def _find(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wanted = mix(keys)
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return at, hashes[at] == wanted


class LanguageModels:
    """``languages``, their gram levels, and what cross-entropy is usual for them."""

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        """``counts``: ``lang`` (an index into ``languages``), ``gram`` and ``n``."""
        self.languages = languages
        gram, lang = counts["gram"].to_numpy().view(U64), counts["lang"].to_numpy()
        n = counts["n"].to_numpy().astype(float)
        tables = {ORDER: (gram, lang, n)}
        for k in range(ORDER - 1, 0, -1):       # in how many different places a shorter gram goes on
            shorter = pd.DataFrame({"gram": _last(gram, k), "lang": lang}).groupby(["gram", "lang"]).size()
            gram = shorter.index.get_level_values(0).to_numpy().astype(U64)
            lang, n = shorter.index.get_level_values(1).to_numpy(), shorter.to_numpy().astype(float)
            tables[k] = (gram, lang, n)
        self.floor = -np.log(len(tables[1][0]) + 1.0)
        self.levels: list[_Level] = []
        for k in range(1, ORDER + 1):
            self.levels.append(_Level(k, *tables[k], len(languages), self.log_p))
        self.usual = np.zeros(len(languages))
        self.spread = np.full(len(languages), np.inf)

    def log_p(self, gram: np.ndarray, k: int | None = None) -> np.ndarray:
        """Log-probability, in each language, of the last character of each gram."""
        k = len(self.levels) if k is None else k
        if k == 0:
            return np.full((len(gram), len(self.languages)), self.floor, np.float32)
        level = self.levels[k - 1]
        at, found = _find(level.hashes, gram)
        out = level.log_p[at]
        if not found.all():
            rest = gram[~found]
            ctx, known = _find(level.contexts, rest >> U64(_BITS))
            out[~found] = self.log_p(_last(rest, k - 1), k - 1) + np.where(known[:, None], level.log_weight[ctx], 0)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in each language, and the number of characters."""
        packed, first = grams(texts)
        n = np.diff(first)
        out = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(n)
        if len(some):
            which, distinct = pd.factorize(packed.view(np.int64))
            log_p = self.log_p(distinct.view(U64))
            for j in range(len(self.languages)):
                out[some, j] = -np.add.reduceat(np.ascontiguousarray(log_p[:, j])[which], first[some], dtype=float)
            out[some] /= n[some, None]
        return out, n

    def excess(self, entropies: np.ndarray, n: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How far above the usual a text is, on a scale on which short texts may be further off."""
        return (entropies[np.arange(len(n)), best] - self.usual[best]) * np.sqrt(n / (n + 50.0))

    def calibrate(self, seen: pd.DataFrame) -> None:
        """``seen``: ``lang``, the ``entropy`` of its own model and ``n`` characters of unseen texts.
        A few texts in another language, or in none, change little."""
        for lang, rows in seen.groupby("lang"):
            self.usual[lang] = rows["entropy"].median()
            above = (rows["entropy"] - self.usual[lang]) * np.sqrt(rows["n"] / (rows["n"] + 50.0))
            self.spread[lang] = max(above.quantile(USUAL_SHARE, interpolation="lower"), 0.5)

    def identify(self, texts: pa.Array, tolerance: float) -> pa.Array:
        entropies, n = self.entropies(texts)
        best = entropies.argmin(axis=1)
        ahead = (entropies - entropies.min(axis=1, keepdims=True)) * np.minimum(n, 200)[:, None]
        score = np.where(n > 0, 1 / np.exp(-ahead).sum(axis=1), 0.0)
        rejected = (n == 0) | (self.excess(entropies, n, best) > tolerance * self.spread[best])
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(n > 0, best, -1)], pa.string()), pa.array(score), pa.array(rejected)],
            names=["lang", "score", "rejected"])


def fit(rows: DataFrame, *, text: str = "text", lang: str = "lang", sample_rows: int = 2000) -> LanguageModels | None:
    """Models of every non-null value of ``lang`` from about ``sample_rows``
    whole texts of each.  One in five of these is kept for calibration.
    There are none if no row has both a language and a text with letters."""
    labelled = rows.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    sample = about(labelled, "lang", sample_rows, F.col("text"))
    aside = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(0), name))
                for part in slices(own, 1):
                    gram, n = np.unique(grams(part.column(1))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    counts = (sample.where(~aside).mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    index = {name: i for i, name in enumerate(languages)}
    models = LanguageModels(languages, counts.assign(lang=counts["lang"].map(index)))
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                entropies, n = shared.value.entropies(part.column(1))
                own = np.array([index.get(name, -1) for name in part.column(0).to_pylist()])
                ok = (own >= 0) & (n > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[ok]), pa.array(entropies[ok, own[ok]]), pa.array(n[ok])], names=["lang", "entropy", "n"])

    models.calibrate(sample.where(aside).mapInArrow(measure, "lang long, entropy double, n long").toArrow().to_pandas())
    return models


def identify(docs: DataFrame, models: LanguageModels | None, *, text: str = "text", into: str = "language",
             tolerance: float = 2.0, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``into``: the most likely ``lang``, a ``score``
    from 0 to 1 (its share of the likelihood of all), and ``rejected``.

    Null texts and those without a letter are ``und``, with score 0, and
    rejected.  Others are rejected if their cross-entropy is above the usual by
    more than ``tolerance`` times what nearly all texts for calibration keep to.
    Equally likely languages go by name.  Repeated rows get equal results.
    Without models every text is ``und``, with score 0, and none is rejected.
    """
    if models is None:
        columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
        return docs.select(*columns, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")).alias(into))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return with_text_column(docs, text, into, _KIND,
                            lambda: lambda texts: shared.value.identify(texts, tolerance), keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    models = fit(docs.where(~held_out))
    found = identify(docs, models, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.rejected")
