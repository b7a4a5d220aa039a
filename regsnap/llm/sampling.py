"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def id_remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``.
    Rows without an id are in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def about(rows: DataFrame, label: str, most: int, seed: Column) -> DataFrame:
    """About ``most`` rows of each value of ``label``: all rows if there are no
    more, else an even share of them chosen by the hash of ``seed``."""
    share = rows.groupBy(label).agg(F.least(F.lit(1.0), F.lit(float(most)) / F.count("*")).alias("__share"))
    place = F.pmod(F.xxhash64(seed), F.lit(_STEPS)) / _STEPS
    return (rows.join(F.broadcast(share), label).where(place < F.col("__share")).drop("__share"))
