"""Mixes sources to target amounts of words by entropy balancing.

Each document gets a rate at which the mix repeats it.  Of all rates that give
every source its target, those that differ least from one (in relative
entropy) are taken: ``exp(tilt * size)``, with one tilt for each source, and
never above the most copies allowed.  Newton steps find the tilts as the
solution of the convex dual, for all sources at once.  Rates are then rounded
to whole copies so that the words of a source stay at its target.

A rate depends on nothing but source and size, so all steps work on the counts
of documents of each source and size; only the last one goes back to documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.llm.storage import stored
from regsnap.operators.links import rank_rows
from regsnap.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
_PARTS = 1000                    # words are added up in thousandths, as whole numbers: any order gives the same sum


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; none in a null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, "[\\x20\\x09-\\x0D]+"))).cast("long")


def measure(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``owner``, a key of the source
    that is never null, of every row."""
    named = F.col(source).cast("string")
    return stored(docs.select(F.col(doc_id).alias("doc_id"), named.alias("source"), word_count(F.col(text)).alias("size"),
                              F.coalesce(F.concat(F.lit("="), named), F.lit("")).alias("owner")), "mix-sizes")


def targets(rows: DataFrame, weights: list[int], share: float = 1.0, most_copies: int = 2) -> DataFrame:
    """``owner``, its ``words`` and ``docs``, and the ``target`` of every source.

    Sources in the order of their names, null last, have ``weights`` in turn.
    By these they divide ``share`` times all words.  None gets more than
    ``most_copies`` times its own; what is left over goes to the others by
    their weights.
    """
    sources = rows.groupBy("owner", "source").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    ranked = rank_rows(sources, [F.col("source").isNull(), F.col("source")], "nth")
    weight = F.get(F.array(*[F.lit(w).cast("long") for w in weights]), F.col("nth") % len(weights))
    sources = stored(ranked.select("owner", "words", "docs", weight.alias("weight")), "mix-sources")
    most = F.col("words") * most_copies
    total = share * (sources.agg(F.sum("words")).first()[0] or 0)
    level, full = 0.0, -1
    while True:                        # every turn fills more sources, or is the last
        above = F.col("weight") * F.lit(level) > most
        found = sources.agg(F.count_if(above), F.sum(F.when(above, most).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if found[0] <= full:
            break
        full, level = found[0], (total - (found[1] or 0)) / found[2] if found[2] else math.inf
    return sources.select("owner", "words", "docs", F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def _rate(tilt: Column, size: Column, most_copies: int) -> Column:
    free = tilt * size < math.log(most_copies)
    return F.when(free, F.exp(F.when(free, tilt * size))).otherwise(float(most_copies))


def tilts(classes: DataFrame, wanted: DataFrame, most_copies: int = 2, steps: int = 60) -> DataFrame:
    """``owner``, ``target`` and the ``tilt`` with which ``classes(owner, size, n)``
    of documents give ``wanted(owner, words, target)``.

    The slope of the dual at a tilt is what is missing to the target.  A Newton
    step that leaves the range in which the solution must lie halves it instead.
    A source that gets nothing, or all it may, has no tilt (null).
    """
    inner = (F.col("target") > 0) & (F.col("target") < F.col("words") * most_copies)
    widest = F.log(F.col("target") / F.col("words"))            # sizes are 1 at least, so this tilt goes too far down
    state = wanted.where(inner).select(
        "owner", "target", F.lit(0.0).alias("tilt"), F.least(widest, F.lit(0.0)).alias("low"),
        F.when(widest > 0, math.log(most_copies)).otherwise(0.0).alias("high"), F.lit(False).alias("done"))
    for _ in range(steps):
        size, rate = F.col("size"), _rate(F.col("tilt"), F.col("size"), most_copies)
        words = F.col("n") * size * rate
        bends = F.when(rate < most_copies, words * size).otherwise(0.0)
        sums = (classes.where("size > 0").join(state.where(~F.col("done")), "owner")
                .groupBy("owner").agg((F.sum((words * _PARTS).cast("long")) / _PARTS).alias("has"),
                                      (F.sum(bends.cast("decimal(38,3)"))).cast("double").alias("bend")))
        missing = F.col("target") - F.col("has")
        low = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(missing > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.try_divide(missing, F.col("bend"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        near = F.col("has").isNull() | (F.abs(missing) < 0.5)
        state = stored(state.join(sums, "owner", "left").select(
            "owner", "target", F.when(near, F.col("tilt")).otherwise(step).alias("tilt"),
            F.when(near, F.col("low")).otherwise(low).alias("low"), F.when(near, F.col("high")).otherwise(high).alias("high"),
            near.alias("done")), "mix-tilts")
        if not state.where(~F.col("done")).limit(1).count():
            break
    return wanted.select("owner", "words", "target").join(state.select("owner", "tilt"), "owner", "left")


def _whole_copies(classes: DataFrame, solved: DataFrame, most_copies: int, mends: int = 4) -> DataFrame:
    """``owner, size, n`` and the whole number of ``copies`` for each class.

    Copies are rounded on their running sum from the longest documents down, so
    a source is off by less than its longest one.  Then the class whose copies
    make up best for what is missing gives or takes them, ``mends`` times.
    """
    rate = (F.when(F.col("target") <= 0, 0.0).when(F.col("tilt").isNull(), float(most_copies))
            .otherwise(_rate(F.col("tilt"), F.col("size"), most_copies)))
    down = Window.partitionBy("owner").orderBy(F.desc("size"))
    upto = F.floor(F.sum(F.col("n") * F.col("rate")).over(down.rowsBetween(Window.unboundedPreceding, 0)) + 0.5)
    rounded = (classes.join(solved, "owner").withColumn("rate", rate).withColumn("upto", upto)
               .select("owner", "size", "n", "target", (F.col("upto") - F.lag("upto", 1, 0).over(down)).alias("copies")))
    rounded = stored(rounded, "mix-copies")
    for _ in range(mends):
        missing = rounded.groupBy("owner").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing"))
        change = F.greatest(-F.col("copies"), F.least(F.round(F.col("missing") / F.col("size")).cast("long"),
                                                       F.col("n") * most_copies - F.col("copies")))
        best = (rounded.where("size > 0").join(missing, "owner").withColumn("change", change)
                .groupBy("owner").agg(F.min(F.struct(F.abs(F.col("missing") - F.col("change") * F.col("size")).alias("left"),
                                                     F.col("size"), F.col("change"))).alias("best"))
                .select("owner", "best.size", "best.change"))
        rounded = stored(rounded.join(best, ["owner", "size"], "left").withColumn(
            "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change"), "mix-copies")
    return rounded.select("owner", "size", "n", "copies")


def with_copies(rows: DataFrame, wanted: DataFrame, most_copies: int = 2) -> DataFrame:
    """``rows`` of :func:`measure` with the number of ``copies`` the mix takes.

    Documents of one source and size get equal numbers, but for one copy that
    goes to those with the least hash of their ids.  They are numbered in
    buckets, so that a size which much of the table has is no single group.
    """
    buckets = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    cells = stored(rows.groupBy("owner", "size", "bucket").agg(F.count("*").alias("own")), "mix-cells")
    classes = stored(cells.groupBy("owner", "size").agg(F.sum("own").alias("n")), "mix-classes")
    copies = _whole_copies(classes, tilts(classes, wanted, most_copies), most_copies)
    upto = F.sum("own").over(Window.partitionBy("owner", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    cells = cells.withColumn("upto", upto).join(copies, ["owner", "size"]).selectExpr(
        "owner", "size", "bucket", "copies div n AS each",
        "(copies % n) * upto div n - (copies % n) * (upto - own) div n AS more")
    nth = F.row_number().over(Window.partitionBy("owner", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (rows.withColumn("nth", nth).join(cells, ["owner", "size", "bucket"])
            .withColumn("copies", F.col("each") + (F.col("nth") <= F.col("more")).cast("long"))
            .drop("bucket", "nth", "each", "more"))


def mix_sources(docs: DataFrame, weights: list[int], *, share: float = 1.0, most_copies: int = 2, text: str = "text",
                doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``doc_id``, ``source``, its ``size`` in words, ``source_size``, the ``target`` of
    its source and the ``copies`` that the mix takes, for every row of ``docs``.

    A null source is one of its own.  Null and empty texts have no words and
    get copies like the shortest documents, which cost nothing.  Repeated rows
    are documents of their own.  The result depends on the rows alone, not on
    their order or partitions.  Other columns of ``docs`` play no part.
    """
    rows = measure(docs, text=text, doc_id=doc_id, source=source)
    wanted = stored(targets(rows, weights, share, most_copies), "mix-targets")
    return with_copies(rows, wanted, most_copies).join(
        wanted.select("owner", F.col("words").alias("source_size"), "target"), "owner").select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of half as many words again as all documents have, with sources weighted 3, 1 and 2 in turn."""
    found = mix_sources(read_table(spark, folder, "documents", "doc_id", "source", "text"), [3, 1, 2], share=1.5)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
