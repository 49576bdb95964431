"""Exact nearest vectors by inner product, found through a vector-approximation file.

The file holds each vector's components rounded down to one of 256 cells per
dimension, one byte each.  A cell gives a lower and an upper bound of the inner
product with a query.  The first scan reads only the cells and finds, for each
query, a score that at least k vectors are certain to reach.  The second reads
exact vectors in the order of their upper bounds, and only as long as a bound
can still enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.stored import stored
from netkpi.llm.vectors import matrix, padded

CELLS = 256
QUERY_BLOCK = 2048
READ_STEP = 128


class Grid:
    """Equal cells between the smallest and the largest component of each dimension."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.step = low, (high - low) // CELLS + 1

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.step).astype(np.uint8)

    def lowest_corner(self, cells: np.ndarray) -> np.ndarray:
        return (cells * self.step + self.low).astype(np.float64)

    def bounds(self, cells: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of queries @ vectors, one row per query."""
        q, span = queries.astype(np.float64), (self.step - 1).astype(np.float64)
        base = q @ self.lowest_corner(cells).T
        slack = 1e-9 * (1 + np.abs(q) @ (np.abs(self.low) + self.step * CELLS).astype(np.float64))[:, None]
        return base + (np.minimum(q, 0) @ span)[:, None] - slack, base + (np.maximum(q, 0) @ span)[:, None] + slack


def component_ranges(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).collect()  # one row a dimension
    found = {pos: (low, high) for pos, low, high in rows}
    return np.array([found[i][0] for i in range(width)], np.int64), np.array([found[i][1] for i in range(width)], np.int64)


def approximation_file(vectors: DataFrame, grid: Grid, width: int) -> DataFrame:
    """The stored table (vec_id, cells, vector); a scan of the cells alone doesn't read the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.cells(matrix(batch.column("vector"), width))
            packed = pa.array([row.tobytes() for row in cells], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed, batch.column("vector")], names=["vec_id", "cells", "vector"])

    return stored(vectors.mapInArrow(run, "vec_id long, cells binary, vector array<long>"), "vector-cells")


def unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)


def query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The queries' ids and vectors in blocks of bounded size, one block in memory at a time; of a repeated id the smallest vector."""
    block: list = []
    for row in queries.groupBy("vec_id").agg(F.min("vector")).toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield np.array([r[0] for r in block]), np.array([r[1] for r in block], np.int64)
            block = []
    if block:
        yield np.array([r[0] for r in block]), np.array([r[1] for r in block], np.int64)


def certain_scores(index: DataFrame, grid: Grid, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that k vectors with other ids than its own reach for certain."""
    width = queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries), 0))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                lower, _ = grid.bounds(unpacked(part.column("cells"), width), queries)
                lower[part.column("vec_id").to_numpy() == ids[:, None]] = -np.inf
                best = np.concatenate([best, lower], axis=1)
                if best.shape[1] > k:
                    best = -np.partition(-best, k - 1, axis=1)[:, :k]
        if best.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(list(best))], names=["query", "bounds"])

    bounds = index.select("vec_id", "cells").mapInArrow(run, "query long, bounds array<double>")
    merged = bounds.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("bounds")), False).alias("b"))
    scores = np.full(len(queries), -np.inf)
    for query, score in merged.select("query", F.get("b", F.lit(k - 1))).toLocalIterator():
        if score is not None:
            scores[query] = score
    return scores


def search(vectors: np.ndarray, ids: np.ndarray, upper: np.ndarray, query: np.ndarray, k: int, certain: float) -> list[tuple[int, int]]:
    """The k best (score, id) among ``vectors``, read in the order of their upper bounds."""
    order = np.flatnonzero(upper >= certain)
    order = order[np.argsort(-upper[order], kind="stable")]
    best: list[tuple[int, int]] = []
    for at in range(0, len(order), READ_STEP):
        if len(best) == k and upper[order[at]] < best[-1][0]:
            break
        part = order[at : at + READ_STEP]
        best += zip((vectors[part] @ query).tolist(), ids[part].tolist())
        best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
    return best


def best_of_block(index: DataFrame, grid: Grid, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    certain, width = certain_scores(index, grid, ids, queries, k), queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                own, exact = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width)
                _, upper = grid.bounds(unpacked(part.column("cells"), width), queries)
                upper[own == ids[:, None]] = np.nan  # never at or above a bound
                found = [(q, int(ids[q]), vec_id, score) for q in np.flatnonzero((upper >= certain[:, None]).any(1)).tolist() for score, vec_id in search(exact, own, upper[q], queries[q], k, certain[q])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["query", "query_id", "vec_id", "score"])

    # At most k rows for each query and batch come here, whatever the number of equal scores.
    found = index.mapInArrow(run, "query long, query_id long, vec_id long, score long")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    return found.groupBy("query", "query_id").agg(best.alias("best"))


def exact_top_k(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner products for each query.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers whose
    products must fit into 64 bits; ``queries`` is a condition that picks the
    queries among them.  A vector isn't compared with rows of its own vec_id;
    equal scores go to the smaller vec_id.  A repeated vec_id is searched for once, with its smallest
    vector, and each of its rows can be found by others.  Rows whose id, vector or component is
    null take no part, and shorter vectors count as ending in zeros.  An
    empty table gives an empty result.

    The queries go through the index in blocks of ``QUERY_BLOCK``, so memory
    doesn't grow with their number.
    """
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0), F.lit(False))
    usable, width = padded(vectors.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & whole), "vector")
    results = []
    if width:
        grid = Grid(*component_ranges(usable, width))
        index = approximation_file(usable, grid, width)
        results = [stored(best_of_block(index, grid, ids, block, k), "top-k") for ids, block in query_blocks(index.where(queries))]
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranked = reduce(DataFrame.union, results).select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.low")).alias("score"))
