"""A probabilistic suffix tree over bytes: the next byte given the longest kept context.

A gram is a byte with those before it, packed into a whole number with the
byte itself last.  The tree is a table of contexts for each length, so it may
grow with what it is learned from.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.llm.storage import stored

SYMBOLS = 256


def _tail(gram: Column, k: int) -> Column:
    """The last ``k`` bytes of a gram."""
    return gram.bitwiseAND((1 << 8 * k) - 1)


@dataclass
class SuffixTree:
    """``levels[k]``: the kept contexts of ``k`` bytes, with what is added for a byte
    never seen after one (``rest``), and the log-probability of each that was (``after``)."""
    levels: list[DataFrame]

    def log_p(self, grams: DataFrame, upto: int | None = None) -> DataFrame:
        """``grams`` with ``log_p``, the natural log-probability of the last byte of ``key`` after those before it."""
        out = grams.withColumn("log_p", F.lit(-math.log(SYMBOLS)))
        for k, level in enumerate(self.levels[:upto]):
            seen = F.element_at("after", F.col("key").bitwiseAND(255).cast("int"))
            out = (out.withColumn("context", F.shiftright(_tail(F.col("key"), k + 1), 8)).join(level, "context", "left")
                   .withColumn("log_p", F.coalesce(seen, F.col("log_p") + F.coalesce("rest", F.lit(0.0))))
                   .drop("context", "rest", "after"))
        return out


def grow(grams: DataFrame, depth: int, least: int, gain: float = 1.5) -> SuffixTree:
    """The tree of ``grams(key, n)`` of ``depth`` bytes and the one that follows.

    A context seen ``least`` times is kept if what follows it diverges from what
    follows its longest kept suffix: the log-likelihood gained over the training
    text must exceed ``gain`` for each different byte that follows.
    Distributions are smoothed towards those of the shorter context (Witten-Bell).
    """
    pairs = [grams.select("key", "n")]
    for k in range(depth, 0, -1):
        pairs.append(stored(pairs[-1].groupBy(_tail(F.col("key"), k).alias("key")).agg(F.sum("n").alias("n")), "suffix-tree"))
    tree = SuffixTree([])
    for k, own in enumerate(reversed(pairs)):
        # a context has 256 followers at most, so its rows are few wherever they meet
        context = F.shiftright("key", 8)
        often = own.groupBy(context.alias("of")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where(
            (F.col("total") >= least) | F.lit(k == 0))
        shorter = tree.log_p(own.join(often, context == F.col("of"))).withColumn("shorter", F.exp("log_p"))
        p = (F.col("n") + F.col("kinds") * F.col("shorter")) / (F.col("total") + F.col("kinds"))
        entry = F.struct(F.col("key").bitwiseAND(255).cast("int").alias("byte"), F.log("p").alias("log_p"))
        nodes = shorter.withColumn("p", p).groupBy(F.col("of").alias("context")).agg(
            F.sum(F.col("n") * F.log(F.col("p") / F.col("shorter"))).alias("gained"), F.first("kinds").alias("kinds"),
            F.first("total").alias("total"), F.map_from_entries(F.collect_list(entry)).alias("after"))
        tree.levels.append(stored(nodes.where((F.col("gained") > gain * F.col("kinds")) | F.lit(k == 0)).select(
            "context", F.log(F.col("kinds") / (F.col("total") + F.col("kinds"))).alias("rest"), "after"), "suffix-tree"))
    return tree
