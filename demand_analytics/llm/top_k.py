"""Exact top-k search by inner product with a three-phase uniform threshold.

A vector's components are dealt into a few lists, and its score is the sum of one partial
score from each list. First, every task looks only at the best partial scores of each list
and sends the exact scores of those vectors. The k-th best score gathered for a query is a
safe cutoff, as the true top k cannot lie below it. Second, the cutoff goes to all tasks:
a vector that reaches it must reach an equal share of it in at least one list, so only such
entries are collected. Third, their remaining partial scores are added up exactly and the
best k of each task are ranked. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTS = 2

#: Queries sent to the tasks in one pass over all vectors, and vectors scored together.
PASS_QUERIES, BLOCK_VECTORS = 4096, 1024

_LEAST = np.iinfo("i8").min


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each query."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], vec_id[rank < k], score[rank < k]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; missing ones are 0, further ones meet none in a query."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat, row = vectors.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), "i8")
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def _partial_scores(queries: np.ndarray, vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """Integer partial scores of every query and vector, one matrix for each list of components."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = "f8" if largest < 2 ** 53 else "i8"  # doubles hold the sums exactly below that
    return [(queries[:, i::lists].astype(kind) @ vectors[:, i::lists].astype(kind).T).astype("i8") for i in range(lists)]


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int, lists: int,
            cutoff: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The best k entries of each query in a partition, among those that each phase looks at."""
    held = tuple(np.empty(0, "i8") for _ in range(3))
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(at, BLOCK_VECTORS)
            own = part.column("vec_id").to_numpy()
            partial = _partial_scores(queries, _matrix(part.column("vector"), queries.shape[1]), lists)
            if cutoff is None:
                chosen = np.zeros(partial[0].shape, bool)
                for scores in partial:
                    top = min(k + 1, len(own))  # one more, as a query may find itself
                    np.put_along_axis(chosen, np.argpartition(-scores, top - 1, axis=1)[:, :top], True, axis=1)
            else:
                chosen = np.any([scores >= (cutoff / lists)[:, None] for scores in partial], axis=0)
            query, vector = np.nonzero(chosen & (ids[:, None] != own))
            score = sum(scores[query, vector] for scores in partial)
            if cutoff is not None:
                query, vector, score = (x[score >= cutoff[query]] for x in (query, vector, score))
            held = _best(*(np.concatenate(x) for x in zip(held, (query, own[vector], score))), k)
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in held], ["query", "vec_id", "score"])


def _passes(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows: list = []
    for row in queries.select("vec_id", "vector").toLocalIterator():
        rows.append(row)
        if len(rows) == PASS_QUERIES:
            yield _packed(rows)
            rows = []
    if rows:
        yield _packed(rows)


def _packed(rows: list) -> tuple[np.ndarray, np.ndarray]:
    vectors = pa.array([r.vector for r in rows], pa.list_(pa.int64()))
    return np.array([r.vec_id for r in rows]), _matrix(vectors, max(len(r.vector) for r in rows))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int = LISTS) -> DataFrame:
    """The k vectors of highest inner product for each query, all if there are fewer.

    Both tables have ``vec_id`` (long, never null) and ``vector`` (an array of longs). A
    query never finds rows of its own id; components missing from a shorter vector count
    as 0. Queries are processed in passes of bounded size. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.
    """
    vectors = vectors.select("vec_id", "vector")
    schema = "query long, vec_id long, score long"
    results = []
    for ids, matrix in _passes(queries):
        place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        lists_gathered = vectors.mapInArrow(lambda b, i=ids, m=matrix: _scored(b, i, m, k, lists, None), schema)
        cutoff = np.full(len(ids), _LEAST)
        for row in lists_gathered.withColumn("rank", F.row_number().over(place)).where(F.col("rank") == k).collect():
            cutoff[row["query"]] = row["score"]
        entries = vectors.mapInArrow(lambda b, i=ids, m=matrix, c=cutoff: _scored(b, i, m, k, lists, c), schema)
        names = vectors.sparkSession.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        results.append(entries.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
                       .join(names, "query").select("query_id", "rank", "vec_id", "score"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
