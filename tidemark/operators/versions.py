"""Pick one row per key from feeds that repeat and re-deliver rows.

Both helpers aggregate by key with ``max_by`` / ``min_by``, so a key's copies
never have to be sorted or collected together. Versions are combined before
the shuffle; copies in event feeds, which are few, only after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Rows dealt out by key to as many tasks as ``spark.sql.shuffle.partitions`` says.

    For feeds with few repeats of a key: combining rows before the shuffle would
    fill the memory of each reading task and save next to nothing. The number is
    given, as Spark would otherwise join small parts by their compressed size,
    and repeated rows compress to far less than what they take in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def latest_version(df: DataFrame, key: str, order_col: str = "landed_at") -> DataFrame:
    """Each key's row with the latest ``order_col`` (copies at that time are identical).

    Rows with a null key are left out. Adds ``versions`` (distinct ``order_col``
    values), ``first_<order_col>`` and keeps ``order_col`` as the latest one.
    """
    # One aggregate a column, so that a report reads only the columns it uses.
    latest = [F.max(c).alias(c) if c == order_col else F.max_by(c, order_col).alias(c) for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*latest, F.count_distinct(order_col).alias("versions"), F.min(order_col).alias(f"first_{order_col}"))
    )


def first_copy(df: DataFrame, key: str, order_col: str = "landed_at") -> DataFrame:
    """Each key's earliest-landed copy, with ``copies`` (rows of that key).

    The result has the input's columns with ``order_col`` renamed to
    ``first_<order_col>``.
    """
    earliest = [F.min_by(c, order_col).alias(c) for c in df.columns if c not in (key, order_col)]
    return (
        dealt_by_key(df.where(F.col(key).isNotNull()), key)
        .groupBy(key)
        .agg(*earliest, F.min(order_col).alias(f"first_{order_col}"), F.count(F.lit(1)).alias("copies"))
    )
