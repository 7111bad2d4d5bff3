"""Exact search for the vectors with the highest inner products, by pivot elimination.

The distances of all vectors to a few pivots are computed once. By the triangle
inequality they bound how close a candidate can be to a query, and so how high
their inner product can be. Candidates are evaluated from the highest bound
down until the next bound is below the k-th best score, which makes the result
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.checkpoint import checkpointed

PIVOTS = 16
BLOCK = 4096  # vectors
STEP = 256  # candidates that are evaluated first; each further step takes twice as many


def whole_vectors(table: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``, each component floor(scale * x); vectors with null or non-finite parts are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's ``k`` best of a block, ties to the smaller id.

    Vectors are whole numbers held as doubles, whose products are exact below 2**53.
    """
    distance = lambda a: np.sqrt(np.maximum(((a**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)) - 2 * a @ pivots.T, 0))
    of_queries, of_vectors = distance(queries).astype(np.float32), distance(vectors).astype(np.float32).T.copy()
    norms, out = (vectors**2).sum(axis=1), []
    for query_id, query, own in zip(query_ids, queries, of_queries):
        nearest = np.abs(of_vectors[0] - own[0])
        for distances, mine in zip(of_vectors[1:], own[1:]):
            np.maximum(nearest, np.abs(distances - mine), out=nearest)
        both = norms + query @ query
        bound = (both - nearest.astype(float) ** 2) / 2 + 1e-5 * both + 1e-5  # with slack for rounding
        order, start, step = np.argsort(-bound), 0, STEP
        found_ids, found = np.zeros(0, dtype=np.int64), np.zeros(0)
        while start < len(order) and (len(found) < k or bound[order[start]] >= found[k - 1]):
            chosen = order[start : start + step]
            start, step = start + step, 2 * step
            scores = vectors[chosen] @ query
            good = (ids[chosen] != query_id) & (scores >= (found[k - 1] if len(found) >= k else -np.inf))
            found_ids, found = np.concatenate([found_ids, ids[chosen[good]]]), np.concatenate([found, scores[good]])
            rank = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[rank], found[rank]
        out.append((np.full(len(found), query_id), found_ids, found.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k(table: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` highest inner products of each query.

    ``is_query`` is a condition on ``vec_id``; every other vector is a candidate
    for each query, but not the query itself. Components are floor(scale * x).
    Ties go to the smaller vec_id, and a query with fewer candidates gets all.
    Vectors that are null, or hold null or non-finite parts, take no part, and
    neither do those whose length differs from most. Rows that repeat a vec_id
    are one candidate each, and none for a query of that id.

    Queries and candidates meet block by block, and each meeting keeps ``k``
    rows a query, so no task holds more than two blocks of vectors.
    """
    rows = whole_vectors(table, scale)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = checkpointed(rows.where(F.size("vector") == length.n))
    # Pivots are a bounded sample: the rows that come first by a hash.
    pivots = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], dtype=float)
    blocks = lambda df, name: df.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(1 + df.count() // BLOCK)).cast("int"))
    queries, candidates = blocks(rows.where(is_query), "_queries"), blocks(rows, "_candidates")
    n_queries = (queries.agg(F.max("_queries")).first()[0] or 0) + 1
    n_candidates = candidates.agg(F.max("_candidates")).first()[0] + 1
    left = queries.withColumn("_candidates", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))))
    right = candidates.withColumn("_queries", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))

    def meet(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        a, b = (np.vstack(x["vector"].to_numpy()).astype(float) for x in (own, others))
        found = best(own["vec_id"].to_numpy(), a, others["vec_id"].to_numpy(), b, pivots, k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["_queries", "_candidates"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
