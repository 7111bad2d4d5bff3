"""Heavy hitters in one pass, from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(keys: DataFrame, share: float, tracked: int = 10_000) -> DataFrame:
    """(key, estimate) of the keys holding about ``share`` of the non-null rows or more.

    A sketch that tracks ``tracked`` keys is off by at most 3.5/tracked of the
    rows. No key with the full share is missed, and none is reported that is
    below it by more than twice that error.
    """
    column = keys.columns[0]
    top = F.expr(f"approx_top_k(`{column}`, {math.ceil(2 / share)}, {tracked})")
    found = keys.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    rows = found.select("n", F.inline("top")).toDF("n", "key", "estimate")
    return rows.where(F.col("estimate") >= (share - 3.5 / tracked) * F.col("n")).select("key", "estimate")
