"""Header resolution and schema-drift reports.

Every archive's header travels as one array on the archive's row, so the
per-archive rules (snake case, alias lookup, leftmost-wins on clashes,
unknown and missing columns) are higher-order array expressions evaluated
in place: no shuffle, whatever the number of archives.  Row-per-position
tables are produced with ``posexplode`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.functions.names import alias_col, snake_case_col


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def resolve_layout(inspected: DataFrame, contract: SchemaContract = DENUE,
                   fold_accents: bool = False) -> DataFrame:
    """Per archive with a header: ``header``, ``snake_names``, ``resolved_names``
    and ``final_names`` arrays, position for position."""
    return with_layout(inspected.where(F.col("header").isNotNull()), contract, fold_accents)


def with_layout(inspected: DataFrame, contract: SchemaContract = DENUE, fold_accents: bool = False) -> DataFrame:
    """The names of :func:`resolve_layout` for every row; NULL where ``header`` is."""
    snake = F.transform("header", lambda x: snake_case_col(F.trim(x), fold_accents))
    with_snake = inspected.withColumn("snake_names", snake)
    resolved = F.transform("snake_names", lambda x: alias_col(x, contract.aliases))
    with_resolved = with_snake.withColumn("resolved_names", resolved)
    # leftmost position keeps a repeated name; later ones become name__pos
    final = F.transform(
        "resolved_names",
        lambda x, i: F.when(F.array_position("resolved_names", x) - 1 < i,
                            F.concat(x, F.lit("__"), i.cast("string"))).otherwise(x),
    )
    return with_resolved.withColumn("final_names", final)


def resolve_names(spark: SparkSession, names: list[str], contract: SchemaContract = DENUE,
                  fold_accents: bool = False) -> tuple[list[str], list[str]]:
    """The resolved and the final names of one header."""
    header = spark.createDataFrame([(names,)], "header array<string>")
    row = with_layout(header, contract, fold_accents).select("resolved_names", "final_names").first()
    return row["resolved_names"], row["final_names"]


def archive_headers(inspected: DataFrame) -> DataFrame:
    """One row per header field of every archive's data member: path, pos, raw_name."""
    return (inspected.where(F.col("header").isNotNull())
            .select("path", F.posexplode("header").alias("pos", "raw_name")))


def header_table(layout: DataFrame, *, with_resolution: bool = True) -> DataFrame:
    """Row per (path, pos) with raw, snake, resolved and final names."""
    zipped = F.arrays_zip(
        F.col("header").alias("raw_name"), F.col("snake_names").alias("snake_name"),
        F.col("resolved_names").alias("resolved_name"), F.col("final_names").alias("final_name"))
    out = layout.select("path", F.posexplode(zipped).alias("pos", "h")).select(
        "path", "pos", "h.raw_name", "h.snake_name", "h.resolved_name", "h.final_name")
    return out if with_resolution else out.select("path", "pos", "raw_name", "snake_name")


def unknown_columns(layout: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Per archive, sorted distinct final names outside the contract."""
    known = _str_array(contract.columns)
    unknown = F.array_sort(F.array_distinct(
        F.filter("final_names", lambda x: ~F.array_contains(known, x))))
    return layout.select("path", unknown.alias("unknown_columns"))


def missing_required(layout: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Per archive, sorted required columns absent from the resolved header."""
    missing = F.array_sort(F.array_except(_str_array(contract.required), F.col("resolved_names")))
    return layout.select("path", missing.alias("missing_required"))


def layout_changes(layout: DataFrame) -> DataFrame:
    """Per federation, archives whose ordered final names differ from the
    previous archive's (by snapshot_period, then path).  Expects ``federation``
    and ``snapshot_period`` columns on the layout rows."""
    from pyspark.sql import Window
    w = Window.partitionBy("federation").orderBy("snapshot_period", "path")
    prev = (layout.select("federation", "path", "snapshot_period", "final_names")
            .withColumn("previous_path", F.lag("path").over(w))
            .withColumn("previous_names", F.lag("final_names").over(w)))
    changed = prev.where(F.col("previous_path").isNotNull()
                         & (F.col("final_names") != F.col("previous_names")))
    common_now = F.filter("final_names", lambda x: F.array_contains("previous_names", x))
    common_before = F.filter("previous_names", lambda x: F.array_contains("final_names", x))
    # names can repeat only through clashes, which carry their position, so
    # the relative order of common names is compared on the distinct lists
    reordered = F.array_distinct(common_now) != F.array_distinct(common_before)
    return changed.select(
        "federation", "path", "snapshot_period", "previous_path",
        F.array_sort(F.array_distinct(F.array_except("final_names", "previous_names"))).alias("added"),
        F.array_sort(F.array_distinct(F.array_except("previous_names", "final_names"))).alias("removed"),
        reordered.alias("reordered"),
    )
