"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Candidates lie in blocks of columns, one for each dimension. An anchor reads
the columns in the order of its own largest components. After each few columns,
the least and the most that the remaining ones can add, from each column's
range, rule out the candidates that can't reach the wanted scores any more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.checkpoint import checkpointed

BLOCK = 4096  # vectors
STEP = 8  # columns that are read between two looks at the bounds


@dataclass
class Columns:
    """A block of vectors by dimension, with each dimension's range."""

    values: np.ndarray  # dimensions x vectors
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: pd.Series) -> Columns:
        values = np.ascontiguousarray(np.vstack(vectors.to_numpy()).astype(float).T)
        return cls(values, values.min(axis=1), values.max(axis=1))


def scan(anchor: np.ndarray, block: Columns, places: np.ndarray, floor: float, ceiling: float, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Those of a block's ``places`` whose inner product lies from ``floor`` to ``ceiling``, and these products.

    With ``first``, places that at least so many others surely beat may be left out.
    Vectors hold whole numbers as doubles, whose products are exact below 2**53.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * block.low[order], anchor[order] * block.high[order]
    rest = lambda part: np.append(np.cumsum(part[::-1])[::-1], 0.0)
    least, most = rest(np.minimum(*ends)), rest(np.maximum(*ends))
    score = np.zeros(len(places))
    for start in range(0, len(order), STEP):
        if not len(places):
            break
        columns = order[start : start + STEP]
        score = score + anchor[columns] @ block.values[np.ix_(columns, places)]
        end = start + len(columns)
        if first and len(places) > first:
            floor = max(floor, np.partition(score, -first)[-first] + least[end])
        able = (score + most[end] >= floor) & (score + least[end] <= ceiling)
        if not able.all():
            places, score = places[able], score[able]
    return places, score


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _labelled(table: DataFrame, scale: float) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def _meet(anchors: DataFrame, candidates: DataFrame, keys: list[str], n_anchors: int, n_candidates: int, find, schema: str) -> DataFrame:
    """``find`` on each pair of a block of anchors and a block of candidates that agree in ``keys``."""
    number = lambda df, name, n: df.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int"))
    each = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    left = each(number(anchors, "_anchors", n_anchors), "_candidates", n_candidates)
    right = each(number(candidates, "_candidates", n_candidates), "_anchors", n_anchors)
    keys = [*keys, "_anchors", "_candidates"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(find, schema)


def _first(found: DataFrame, keys: list[str], by: str, score: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), by))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, least: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the first negatives that score from ``least`` percent of the positive up to all of it.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``. A score is the inner product with the anchor after
    each component became floor(scale * x); higher scores come first, and ties go
    to the smaller vec_id. An anchor's positives are its first rows of the same
    label, its negatives have another one. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    A positive without such negatives, like any with a score below 0, has no row.

    Rows take no part when their vec_id, label or vector is null, when the vector
    holds a null or non-finite part, or when its length differs from most. Rows
    that repeat a vec_id are a candidate each, but one anchor: the one with the
    least label, then vector. An empty table gives an empty one.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = _labelled(table, scale)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = checkpointed(rows.where(F.size("vector") == length.n))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.*")
    total, n_anchors = rows.count(), 1 + anchors.count() // BLOCK
    most = rows.groupBy("label").count().agg(F.max("count")).first()[0]

    def nearest_of_label(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(others):
            block, ids = Columns.of(others["vector"]), others["vec_id"].to_numpy()
            for anchor, vector in zip(own["vec_id"], own["vector"]):
                places, scores = scan(vector.astype(float), block, np.flatnonzero(ids != anchor), -np.inf, np.inf, positives)
                out += [(anchor, ids[places[i]], int(scores[i])) for i in _best(ids[places], scores, positives)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    near = _meet(anchors, rows, ["label"], n_anchors, 1 + most // BLOCK, nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_id", "positive_score", positives).where("positive_score >= 0")
    wanted = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("windows"))
    wanted = checkpointed(anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))

    def within_windows(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(others):
            block, ids, labels = Columns.of(others["vector"]), others["vec_id"].to_numpy(), others["label"].to_numpy()
            for anchor, label, vector, windows in zip(own["vec_id"], own["label"], own["vector"], own["windows"]):
                low, high = windows[0]["positive_score"] * least / 100, windows[-1]["positive_score"]
                other = np.flatnonzero((labels != label) & (ids != anchor))
                places, found = scan(vector.astype(float), block, other, np.floor(low), high)
                found = found.astype(np.int64)
                for window in windows:
                    score = window["positive_score"]
                    inside = np.flatnonzero((100 * found >= least * score) & (found <= score))
                    best = inside[_best(ids[places[inside]], found[inside], negatives)]
                    out += [(anchor, window["positive_id"], ids[places[i]], score, found[i]) for i in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _meet(wanted, rows, [], n_anchors, 1 + total // BLOCK, within_windows, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    found = _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_id", "negative_score", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
