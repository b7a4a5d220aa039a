"""Shards of equal row counts that keep copies of a text together.

Documents with equal texts are linked.  Balanced label propagation starts from
an even spread.  Each group of copies takes the label that most of them have,
if that shard has room for all; else it goes on to others that have.  What fits
into no shard as a whole comes last, and fills as few as it can.  Documents
without copies then fill the shards up, so that counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.llm.storage import stored
from regsnap.sources.tables import read_table

_BUCKETS = 1024            # of groups that a shard takes or refuses together
_PART_BITS = 33            # a generated row id is the number of its partition and that of the row in it


def _picked(values: list[int], at: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)


def _numbered(rows: DataFrame, by: str, into: str) -> DataFrame:
    """Numbers the rows of each value of ``by`` from 0 without gaps.  Tasks
    number the rows of one stored partition; only counts are added up."""
    rows = rows.withColumn("__part", F.shiftright("row", _PART_BITS))
    counts = rows.groupBy(by, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(by, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(by, "__part").orderBy("row"))
    return (rows.withColumn(into, place - 1).join(counts, [by, "__part"])
            .withColumn(into, F.col(into) + F.col("__before")).drop("__part", "__before"))


def _accepted(wishes: list, room: list[int]) -> list[tuple]:
    """The buckets of groups that fit, larger groups first, and of the others the
    smallest group if that does.  Takes their rows off ``room``."""
    taken, refused = [], []
    for w in sorted(wishes, key=lambda w: (-w["size"], w["bucket"])):
        if w["n"] <= room[w["target"]]:
            room[w["target"]] -= w["n"]
            taken.append((w["target"], w["size"], w["bucket"], None))
        else:
            refused.append(w)
    for w in refused:
        if w["least"]["n"] <= room[w["target"]]:
            room[w["target"]] -= w["least"]["n"]
            taken.append((w["target"], w["size"], w["bucket"], w["least"]["key"]))
    return taken


def propagate(groups: DataFrame, room: list[int]) -> tuple[DataFrame, DataFrame]:
    """The ``shard`` of each of ``groups(key, n, label)`` that fits into one, and
    the groups that don't: fewer than two for each shard.  Takes the rows of
    the former off ``room``."""
    spark, turn = groups.sparkSession, 0
    placed, waiting = groups.select("key", F.col("label").alias("shard")).limit(0), groups
    while True:
        open_shards = F.filter(F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(r).cast("long").alias("room")) for s, r in enumerate(room)]),
                               lambda s: s["room"] >= F.col("n"))
        other = F.get("open", F.pmod(F.xxhash64("key", F.lit(turn)), F.greatest(F.size("open"), F.lit(1))).cast("int"))["shard"]
        target = F.when((F.lit(turn) == 0) & (_picked(room, F.col("label")) >= F.col("n")), F.col("label")).otherwise(other)
        wishes = waiting.withColumn("open", open_shards).withColumn("target", target).drop("open").withColumns({
            "size": F.floor(F.log2("n")).cast("int"), "bucket": F.pmod(F.xxhash64("key", F.lit(-1 - turn)), F.lit(_BUCKETS)).cast("int")})
        wanted = wishes.where(F.col("target").isNotNull()).groupBy("target", "size", "bucket").agg(
            F.sum("n").alias("n"), F.min(F.struct("n", "key")).alias("least")).collect()
        if not wanted:
            return placed, waiting
        taken = spark.createDataFrame(_accepted(wanted, room), "target int, size int, bucket int, only string")
        decided = stored(wishes.join(F.broadcast(taken.withColumn("taken", F.lit(True))), ["target", "size", "bucket"], "left").select(
            "key", "n", "label", F.when(F.col("taken") & (F.col("only").isNull() | (F.col("only") == F.col("key"))), F.col("target")).alias("shard")),
            "label-propagation")
        placed = placed.unionByName(decided.where(F.col("shard").isNotNull()).select("key", "shard"))
        waiting, turn = decided.where(F.col("shard").isNull()).drop("shard"), turn + 1


def _pieces(groups: list, room: list[int]) -> list[tuple]:
    """Cuts groups, small ones first, into ``key, start, end, shard``."""
    out = []
    for group in sorted(groups, key=lambda g: (g["n"], g["key"])):
        start = 0
        while start < group["n"]:
            shard = max(range(len(room)), key=lambda s: room[s])
            end = min(group["n"], start + room[shard])
            out.append((group["key"], start, end, shard))
            room[shard] -= end - start
            start = end
    return out


def balanced_shards(docs: DataFrame, shards: int, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` from 0
    and a gapless ``slot`` in it, for every row.

    Row counts of shards differ by one at most.  A null text is an empty one.
    Repeated rows are copies of each other and each get a slot.  With fewer
    rows than shards, the last shards are empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.md5(content.cast("binary")).alias("key"),
        F.monotonically_increasing_id().alias("row")), "shards")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    spread = rows.groupBy("key", start.alias("shard")).agg(F.count("*").alias("n"))
    groups = stored(spread.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "shard"))["shard"].alias("label")).where("n > 1"), "shards")
    room = list(quotas)
    whole, others = propagate(groups, room)
    pieces = docs.sparkSession.createDataFrame(_pieces(others.collect(), room), "key string, start long, end long, shard int")
    split = F.broadcast(pieces.select("key").distinct())
    parts = _numbered(rows.join(split, "key"), "key", "nth").join(F.broadcast(pieces), "key").where("nth >= start AND nth < end")
    labelled = (rows.join(split, "key", "left_anti").join(whole, "key", "left").withColumn("shard", F.coalesce("shard", F.lit(-1)))
                .unionByName(parts.drop("nth", "start", "end")).drop("key"))
    placed = stored(_numbered(labelled, "shard", "slot").withColumn(
        "fits", (F.col("shard") >= 0) & (F.col("slot") < F.coalesce(_picked(quotas, F.greatest("shard", F.lit(0))), F.lit(0)))), "shards")
    taken = {r["shard"]: r["count"] for r in placed.where("fits").groupBy("shard").count().collect()}
    ends, free = [], 0
    for s in range(shards):
        free += quotas[s] - taken.get(s, 0)
        ends.append(free)
    starts = [0, *ends[:-1]]
    rest = _numbered(placed.where(~F.col("fits")).drop("slot", "shard"), "fits", "nth")
    shard = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("nth")))
    rest = rest.withColumn("shard", shard).withColumn(
        "slot", F.col("nth") - _picked(starts, F.col("shard")) + _picked([taken.get(s, 0) for s in range(shards)], F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    return placed.where("fits").select(*columns).unionByName(rest.select(*columns))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies together."""
    placed = balanced_shards(read_table(spark, folder, "documents", "doc_id", "text"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
