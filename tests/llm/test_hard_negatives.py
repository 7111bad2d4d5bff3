"""Hard negatives against a comparison with every row."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import Columns, hard_negatives, scan

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, vector string"


def _brute(rows, scale=256):
    """All rows compared with all, in plain Python."""
    clean = []
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector and len(vector) == 6 and all(x is not None and math.isfinite(x) for x in vector):
            clean.append((vec_id, label, [math.floor(float(np.float32(x)) * scale) for x in vector]))
    out = set()
    for anchor, label, vector in clean:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in clean if i != anchor)
        for negative, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            p = -negative
            near = [(i, -s) for s, i, y in scored if y != label and 80 * p <= 100 * -s <= 100 * p][:5]
            out |= {(anchor, positive_id, rank, i, p, s) for rank, (i, s) in enumerate(near, 1)}
    return out


def _rows(n, seed, spread):
    draw = random.Random(seed)
    return [(i, [draw.choice(spread) for _ in range(6)], draw.randrange(3), "r", "v") for i in range(n)]


def test_equals_comparison_of_all_rows_with_ties_and_odd_rows(spark):
    rows = _rows(300, 1, [-0.5, -0.25, 0.0, 0.25, 0.5, 0.75])
    rows += [
        (1000, None, 1, None, None), (1005, [0.1] * 5 + [None], 1, None, None), (1010, [0.5] * 6, None, None, None), (None, [0.5] * 6, 1, None, None),
        (1015, [0.5] * 5 + [float("nan")], 1, None, None), (1020, [0.5] * 5 + [float("inf")], 1, None, None), (1025, [0.5], 1, None, None), (1030, [], 1, None, None),
    ]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _brute(rows) and len(found) > 500


def test_scan_leaves_out_only_what_cannot_qualify():
    draw = np.random.default_rng(3)
    for _ in range(30):
        vectors = draw.integers(-9, 10, (200, 20)).astype(float)
        anchor, block = draw.integers(-9, 10, 20).astype(float), Columns.of(pd.Series(list(vectors)))
        exact = vectors @ anchor
        places, scores = scan(anchor, block, np.arange(200), 50, 120)
        assert set(places) == set(np.flatnonzero((exact >= 50) & (exact <= 120))) and (scores == exact[places]).all()
        places, _ = scan(anchor, block, np.arange(200), -np.inf, np.inf, 7)
        assert set(np.flatnonzero(exact >= np.sort(exact)[-7])) <= set(places)


def test_empty_table_and_too_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(5, [0.5, 0.5], 1, None, None), (6, [0.5, 0.5], 1, None, None), (7, [0.5, 0.5], 2, None, None)], SCHEMA)
    got = [(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in hard_negatives(one, F.col("vec_id") == 5).collect()]
    assert got == [(5, 6, 1, 7)]
