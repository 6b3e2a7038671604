"""Exact nearest neighbours by inner product, from quantised vectors first.

Vectors are compared as whole numbers, ``floor(256 * component)``. A table of
approximations holds one byte for each component: the number of the cell that
the component falls into, out of at most 256 equal cells of its dimension.
The cells bound a candidate's score from both sides without its vector, so a
query scans the cells, reads exact vectors in the order of their highest
possible score, and stops when the k-th score found is beyond what any unread
vector can reach. The results are exact.

Queries and candidates meet in blocks of bounded size. Every task gets one
block of each, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.storage import written
from reeltally.llm.vectors import is_finite, matrix

SCALE = 256
CELLS = 256
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 256


def _dimensions(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Lowest whole number and cell width of each dimension (one short row per dimension reaches the driver)."""
    values = vectors.select(F.posexplode("embedding").alias("dimension", "value"))
    bounds = values.groupBy("dimension").agg(F.min("value"), F.max("value")).orderBy("dimension").collect() or [(0, 0.0, 0.0)]
    low, high = (np.floor(SCALE * np.array([r[i] for r in bounds], np.float64)).astype(np.int64) for i in (1, 2))
    # Shorter vectors count as ending in zeros, so zero must have a cell as well.
    low, high = np.minimum(low, 0), np.maximum(high, 0)
    return low, (high - low) // CELLS + 1


def approximate(vectors: DataFrame, low: np.ndarray, width: np.ndarray) -> DataFrame:
    """Each vector's whole numbers (``exact``) and their cells (``cells``), with a row number."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(SCALE * matrix(batch.column("embedding"), len(low))).astype(np.int64)
            cells = ((whole - low) // width).astype(np.uint8)
            columns = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (cells, whole)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("is_query"), *columns], names=["vec_id", "is_query", "cells", "exact"])

    table = vectors.mapInArrow(quantise, "vec_id long, is_query boolean, cells binary, exact binary")
    return written(table.withColumn("row", F.monotonically_increasing_id()), "approximations")


def _stacked(column: pa.ChunkedArray, kind: type, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size)


def best_of_block(queries: np.ndarray, own: np.ndarray, corners: np.ndarray, slack: np.ndarray, exact: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of each query's k best candidates, ties to the first.

    ``corners`` holds the lowest point of each candidate's cells, ``slack`` how far
    a cell reaches beyond it, and ``own`` marks the pairs that don't count.
    A place without a candidate has the position -1.
    """
    highest = queries @ corners.T.astype(np.float64) + (np.maximum(queries, 0) @ slack)[:, None]
    highest += 1e-12 * np.abs(highest).max(initial=1)  # more than rounding can take away
    highest[own] = -np.inf
    places = np.full((len(queries), k), -1)
    scores = np.zeros((len(queries), k), np.int64)
    todo, read = np.arange(len(queries)), 4 * k
    while len(todo):
        bounds = highest[todo]
        if read < len(exact):
            ranked = np.argpartition(-bounds, read, axis=1)
            first, next_bound = ranked[:, :read], bounds[np.arange(len(todo)), ranked[:, read]]
        else:
            first, next_bound = np.broadcast_to(np.arange(len(exact)), bounds.shape), np.full(len(todo), -np.inf)
        found = np.einsum("qd,qcd->qc", queries[todo].astype(np.int64), exact[first])
        counts = np.take_along_axis(bounds, first, 1) > -np.inf
        order = np.lexsort((first, -found, ~counts))[:, :k]
        first, found, counts = (np.take_along_axis(a, order, 1) for a in (first, found, counts))
        certain = next_bound == -np.inf
        if found.shape[1] == k:
            certain |= counts[:, -1] & (next_bound < found[:, -1])
        places[todo[certain], : found.shape[1]] = np.where(counts, first, -1)[certain]
        scores[todo[certain], : found.shape[1]] = found[certain]
        todo, read = todo[~certain], 4 * read
    return places, scores


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """The k other vectors with the highest inner product, for each vector that is a query.

    ``vectors`` needs ``vec_id`` (a whole number) and ``embedding``; ``is_query``
    is a condition on its columns. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``. A query has fewer
    rows if there are fewer other vectors. Rows without an id, and vectors
    that are null or hold null, NaN or infinity, take no part; a row never
    finds rows with its own id. Shorter vectors count as ending in zeros.
    Scores must fit 64 bits.
    """
    usable = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    )
    low, width = _dimensions(usable)
    size = len(low)
    table = approximate(usable, low, width)
    rows, queries = table.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    parts, blocks = rows // CANDIDATE_BLOCK + 1, queries // QUERY_BLOCK + 1

    def search(asked: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("vec_id")
        ids, asked_ids = (t.column("vec_id").to_numpy() for t in (others, asked))
        corners = low + _stacked(others.column("cells"), np.uint8, size) * width
        exact = _stacked(others.column("exact"), np.int64, size)
        wanted = _stacked(asked.column("exact"), np.int64, size).astype(np.float64)
        found = []
        for start in range(0, len(wanted) if len(ids) else 0, QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            places, scores = best_of_block(wanted[some], asked_ids[some, None] == ids, corners, (width - 1.0), exact, k)
            there = places >= 0
            found.append((np.repeat(asked_ids[some], there.sum(1)), ids[places[there]], scores[there]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    each = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    asked = table.where("is_query").select(
        "vec_id", "exact", (F.col("row") % blocks).alias("block"), each(parts).alias("part")
    )
    others = table.select(
        "vec_id", "cells", "exact", each(blocks).alias("block"), (F.col("row") % parts).alias("part")
    )
    keys = ["block", "part"]
    found = asked.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
