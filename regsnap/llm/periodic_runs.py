"""Finds runs of words that repeat with a period, such as looping generated text.

A run is a stretch with a smallest period that holds it at least twice, and
that no neighbouring word continues.  Every phrase of half the least length of
a run occurs twice within it.  So words, and then phrases, that occur but once
within a segment belong to no run: they split it, and the parts are split by
their own frequencies until nothing changes.  What survives is short, or truly
repetitive.  There, words are compared at every lag, but only at multiples of
it, since a run covers two of these; ranks of stretches of doubled lengths tell
how far an agreement goes on both sides.

All segments of some texts are worked on at once with array operations.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from regsnap.llm.text_columns import with_text_column

_PAIRS = 1 << 20                  # places compared at a time
_RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
_KIND = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def _ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers, equal for equal pairs."""
    return pd.factorize(a * (int(b.max(initial=0)) + 1) + b)[0]


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All whole numbers of ranges, one range after another."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _split(begin: np.ndarray, end: np.ndarray, phrase: np.ndarray, width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments without the words that are in no phrase found twice in its segment;
    ``phrase`` numbers the ``width`` words from each place on."""
    while len(begin):
        size = end - begin - width + 1
        of, at = np.repeat(np.arange(len(begin)), size), _ranges(begin, size)
        which = _ids(of, phrase[at])
        twice = at[np.bincount(which)[which] > 1]
        change = np.zeros(len(phrase) + width + 1, np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + width, -1)
        stays = np.cumsum(change) > 0
        place = _ranges(begin, end - begin)
        ends_here = np.zeros(len(stays) + 1, dtype=bool)
        ends_here[end] = True
        place = place[stays[place]]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (np.diff(place) > 1) | ends_here[place[1:]]
        opens = np.flatnonzero(new)
        b = place[opens]
        e = place[np.append(opens[1:], len(place)) - 1] + 1 if len(place) else b
        long = e - b >= least
        b, e = b[long], e[long]
        if len(b) == len(begin) and (b == begin).all() and (e == end).all():
            break
        begin, end = b, e
    return begin, end


class _Agreement:
    """How many words agree from two places on, and before them."""

    def __init__(self, words: np.ndarray, longest: int):
        self.ranks, width = [words], 1
        while 2 * width <= longest:
            last = self.ranks[-1]
            self.ranks.append(_ids(last[:-width], last[width:]))
            width *= 2

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            inside = np.flatnonzero(b + done < len(rank))
            same = inside[rank[(a + done)[inside]] == rank[(b + done)[inside]]]
            done[same] += 1 << k
        return done

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, width = self.ranks[k], 1 << k
            inside = np.flatnonzero(a - done >= width)
            same = inside[rank[(a - done)[inside] - width] == rank[(b - done)[inside] - width]]
            done[same] += width
        return done


def _lag_scan(words: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """``start, end, period`` of all runs of segments that follow one another, each
    ended by a word of its own; ``first`` is where they begin, and the end."""
    length = np.diff(first) - 1
    lags = length // 2
    of, lag = np.repeat(np.arange(len(length)), lags), _ranges(np.ones_like(lags), lags)
    places = (length[of] - 1) // lag
    upto = np.cumsum(places)
    agreement, found = _Agreement(words, int(length.max())), [np.zeros((0, 3), np.int64)]
    i = 0
    while i < len(of):
        j = max(i + 1, int(np.searchsorted(upto, (upto[i - 1] if i else 0) + _PAIRS, "right")))
        q = np.repeat(lag[i:j], places[i:j])
        a = np.repeat(first[of[i:j]], places[i:j]) + q * _ranges(np.zeros(j - i, np.int64), places[i:j])
        same = words[a] == words[a + q]
        a, q = a[same], q[same]
        start, end = a - agreement.before(a, a + q), a + q + agreement.after(a, a + q)
        run = end - start >= np.maximum(least, 2 * q)
        found.append(np.unique(np.stack([start[run], end[run], q[run]], axis=1), axis=0))
        i = j
    found = np.unique(np.concatenate(found), axis=0)
    new = np.ones(len(found), dtype=bool)        # a stretch also has the multiples of its period
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def runs_of(texts: list[list], least: int = 12) -> np.ndarray:
    """``text, start, length, period`` of every run in lists of words, in this order."""
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    flat = np.empty(first[-1], dtype=object)
    flat[:] = list(chain.from_iterable(texts))
    words = pd.factorize(flat)[0]
    long = np.diff(first) >= least
    begin, end = _split(first[:-1][long], first[1:][long], words, 1, least)
    if len(begin):
        # phrases matter within segments alone, so only these are numbered
        phrase, width = words, 1
        while width < least // 2:
            step = min(width, least // 2 - width)
            phrase, width = _ids(phrase[:len(phrase) - step], phrase[step:]), width + step
        begin, end = _split(begin, end, phrase, width, least)
    if not len(begin):
        return np.zeros((0, 4), np.int64)
    size = end - begin + 1                       # with a word that is nowhere else after each segment
    new_first = np.concatenate([[0], np.cumsum(size)])
    place = _ranges(begin, size)
    own = np.append(words, -1)[np.minimum(place, len(words))]
    own[new_first[1:] - 1] = int(words.max()) + 1 + np.arange(len(size))
    found = _lag_scan(own, new_first, least)
    start = place[found[:, 0]]
    text = np.searchsorted(first, start, "right") - 1
    out = np.stack([text, start - first[text], found[:, 1] - found[:, 0], found[:, 2]], axis=1)
    return out[np.lexsort(out.T[::-1])]


def _describe(texts: pa.Array, least: int) -> pa.Array:
    split = [(t or "").encode().split() for t in texts.to_pylist()]      # at ASCII blanks
    runs = runs_of(split, least)
    first = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
    for k in np.flatnonzero(np.diff(first)):
        words, gone = split[k], np.zeros(len(split[k]) + 1, np.int64)
        _, start, length, period = runs[first[k]:first[k + 1]].T
        np.add.at(gone, start + period, 1)
        np.add.at(gone, start + length, -1)
        split[k] = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
    items = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), items),
                                       pa.array([b" ".join(words).decode() for words in split], pa.string())],
                                      names=["runs", "collapsed"])


def find_runs(docs: DataFrame, *, text: str = "text", least_words: int = 12, into: str = "repeats",
              keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``into``: the ``runs`` of the text (``start`` word from 0,
    ``length`` and ``period`` in words), by start and then period, and the
    ``collapsed`` text, in which of each run only the first period is left.

    Words stand between ASCII blanks and are compared as they are.  A run has at
    least ``least_words`` words and twice its period.  Runs may overlap.  Null and
    empty texts have no runs and collapse to an empty text; other texts without
    runs keep all words, with one space between them.  Equal texts get equal results.
    """
    return with_text_column(docs, text, into, _KIND, lambda: lambda texts: _describe(texts, least_words), keep)


def longest_run(runs: Column) -> Column:
    """The run with the most words, of these the first, then that of the least period; null if there is none."""
    order = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period"))))
    return F.when(F.size(runs) > 0, F.struct(order["start"].alias("start"), (-order["l"]).alias("length"), order["period"].alias("period")))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs(doc_id, text)``: how many runs it has, the longest,
    and digests of all runs and of the collapsed text."""
    found = find_runs(docs, keep=["doc_id"]).withColumn("longest", longest_run(F.col("repeats.runs")))
    lines = F.transform("repeats.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("repeats.runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"))
