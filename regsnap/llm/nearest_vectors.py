"""Nearest vectors by inner product, over an inverted multi-index.

Each half of a vector is quantised on its own, so two short lists of centroids
make a fine grid of cells.  A query visits pairs of centroids from the nearest
on, taking the next best pair from a heap, until the cells visited hold a
given share of all vectors; the vectors in them are then ranked by their true
inner products.

The centroids are fitted on a bounded sample; every vector is in the index.
Cells are laid out in chunks of bounded size (a large cell takes several), and
each chunk meets the queries that visit it in blocks, so neither a crowded
cell nor a long list of queries lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.llm.storage import stored
from regsnap.sources.tables import read_table

CHUNK = 4096
BLOCK = 1024


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


class MultiIndex:
    """The centroids of both halves, and after ``lay_out`` how full each cell is."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = sample.shape[1] // 2
        self.first, self.second = (_centroids(x, centroids) for x in (sample[:, :self.half], sample[:, self.half:]))

    def cells(self, x: np.ndarray) -> np.ndarray:
        return _nearest(x[:, :self.half], self.first) * len(self.second) + _nearest(x[:, self.half:], self.second)

    def lay_out(self, sizes: dict[int, int]) -> None:
        self.sizes = np.zeros(len(self.first) * len(self.second), np.int64)
        self.sizes[list(sizes)] = list(sizes.values())
        ends = np.cumsum(self.sizes)
        self.first_chunk = (ends - self.sizes) // CHUNK
        self.last_chunk = np.maximum(ends - 1, 0) // CHUNK

    def visit(self, query: np.ndarray, enough: int) -> np.ndarray:
        """The cells from the nearest on that together hold ``enough`` vectors."""
        a, b = -(self.first @ query[:self.half]), -(self.second @ query[self.half:])
        by_a, by_b = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
        a, b, sizes, width = np.sort(a).tolist(), np.sort(b).tolist(), self.sizes, len(self.second)
        heap, visited, held = [(a[0] + b[0], 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heappop(heap)
            cell = by_a[i] * width + by_b[j]
            if sizes[cell]:
                visited.append(cell)
                held += sizes[cell]
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return np.array(visited, np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _best_of_chunk(k: int):
    def rank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if entries.num_rows and queries.num_rows:
            cell = entries.column("cell").to_numpy()
            order = np.argsort(cell, kind="stable")
            x, ids, cell = _matrix(entries.column("vector"))[order], entries.column("id").to_numpy()[order], cell[order]
            q, own = _matrix(queries.column("vector")), queries.column("id").to_numpy()
            visits = queries.column("cells").combine_chunks()
            row = np.repeat(np.arange(len(q)), visits.value_lengths().to_numpy())
            visited = pd.Series(row).groupby(visits.flatten().to_numpy()).indices
            scores = np.full((len(q), len(x)), -np.inf)
            begins = np.append(np.flatnonzero(np.diff(cell, prepend=-1)), len(cell))
            for a, b in zip(begins[:-1], begins[1:]):
                rows = visited.get(cell[a])
                if rows is not None:
                    scores[row[rows], a:b] = q[row[rows]] @ x[a:b].T
            scores[own[:, None] == ids] = -np.inf
            for i, line in enumerate(scores):
                least = np.partition(line, -k)[-k] if len(line) > k else -np.inf
                near = np.flatnonzero((line >= least - 1e-9) & (line > -np.inf))
                exact = (x[near] * q[i]).sum(axis=1)       # the same sum for equal vectors, so ties are ties
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), own[i]), ids[near][best], exact[best]))
        query, near, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return rank


def nearest(vectors: DataFrame, queries: Column, *, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            centroids: int = 64, visit_share: float = 0.5, sample_rows: int = 5000) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that
    ``queries`` selects: ``query_id, rank, vec_id, score``.

    Rows with a query's own id are no candidates.  Equal scores go by the
    smaller id.  Null and zero vectors and those with a null or non-finite
    component take no part, nor do rows without an id or of another length
    than most.  With fewer than ``k`` candidates, all are returned.
    ``visit_share`` of the vectors are ranked for each query.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.where(F.size("vector") == lengths["length"]), lengths["count"]
    share = min(1.0, sample_rows / total)
    chosen = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    index = MultiIndex(_matrix(rows.where(chosen).select("vector").toArrow().column(0)), centroids)
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shared.value.cells(_matrix(batch.column(1))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["id", "vector", "asks", "cell"])

    placed = stored(rows.mapInArrow(place, "id long, vector array<double>, asks boolean, cell long"), "multi-index")
    index.lay_out({r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()})
    full = spark.sparkContext.broadcast(index)
    enough = max(int(np.ceil(visit_share * total)), k + 1)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = full.value
        for batch in batches:
            for i, query in enumerate(_matrix(batch.column(1)) if batch.num_rows else []):
                cells = layout.visit(query, enough)
                spans = layout.last_chunk[cells] - layout.first_chunk[cells] + 1
                chunk = np.repeat(layout.first_chunk[cells], spans) + np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
                by = np.argsort(chunk, kind="stable")
                chunks, begins = np.unique(chunk[by], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(by)), pa.int32()), pa.array(np.repeat(cells, spans)[by]))
                same = pa.array(np.full(len(chunks), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), pa.array(chunks), lists],
                    names=["id", "vector", "chunk", "cells"])

    blocks = max(1, -(-placed.where("asks").count() // BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    asked = (placed.where("asks").select("id", "vector").repartition("id")
             .mapInArrow(traverse, "id long, vector array<double>, chunk long, cells array<long>")
             .select("*", block))
    chunks = spark.createDataFrame(
        [(i, int(index.first_chunk[i]), int(index.last_chunk[i])) for i in np.flatnonzero(index.sizes).tolist()],
        "cell long, low long, high long")             # at most centroids * centroids rows
    entries = (placed.join(F.broadcast(chunks), "cell")
               .select("id", "vector", "cell", (F.col("low") + F.pmod(F.xxhash64("id"), F.col("high") - F.col("low") + 1)).alias("chunk"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))
    best = entries.groupBy("chunk", "block").cogroup(asked.groupBy("chunk", "block")).applyInArrow(
        _best_of_chunk(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
