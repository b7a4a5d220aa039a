"""Adds a column computed from each row's text, in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from regsnap.llm.words import text_bytes

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes; a longer text is alone."""
    _, at = text_bytes(batch.column(column))
    i, n = 0, batch.num_rows
    while i < n:
        j = max(i + 1, int(at.searchsorted(at[i] + limit, side="right")) - 1)
        yield batch.slice(i, min(j, n) - i)
        i = j


def with_text_column(docs: DataFrame, text: str, into: str, kind: DataType,
                     prepare: Callable[[], Callable[[pa.Array], pa.Array]],
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``into``, which the function that ``prepare``
    returns computes from an array of texts.

    ``prepare`` runs once in each task.  ``keep`` names the columns to return
    beside the new one (all by default).  A column that is already named
    ``into`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    source = docs.select(*[docs[c] for c in kept], docs[text].cast("string").alias("__text"))
    schema = StructType([source.schema[c] for c in kept] + [StructField(into, kind)])
    arrow_kind = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, len(kept)):
                values = compute(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], values.cast(arrow_kind)], names=[*kept, into])

    return source.mapInArrow(run, schema)
