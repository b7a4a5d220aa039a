"""Whole key groups of sorted Arrow streams, for work on small groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where a group begins, with the number of rows at the end."""
    n = table.num_rows
    new = np.ones(n, dtype=bool)
    for key in keys:
        column = table.column(key).to_numpy()
        if n:
            new[1:] &= column[1:] == column[:-1]
    new = ~new
    new[:1] = True
    return np.append(np.flatnonzero(new), n)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that each hold one or more complete groups, and where these begin.
    Rows must come sorted by ``keys``; at most one group is carried over."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        begins = key_changes(table, keys)
        if waiting:
            seam = pa.concat_tables([waiting[-1].slice(waiting[-1].num_rows - 1), table.slice(0, 1)])
            if len(key_changes(seam, keys)) == 3:        # the carried group has ended
                done = pa.concat_tables(waiting).combine_chunks()
                yield done, np.array([0, done.num_rows])
                waiting = []
        if len(begins) == 2:
            waiting.append(table)
            continue
        last = int(begins[-2])
        done = pa.concat_tables([*waiting, table.slice(0, last)]).combine_chunks()
        yield done, key_changes(done, keys)
        waiting = [table.slice(last)]
    if waiting:
        done = pa.concat_tables(waiting).combine_chunks()
        yield done, np.array([0, done.num_rows])
