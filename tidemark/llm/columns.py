"""Keep a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all columns but the ``used`` ones under neutral names, and a function that gives the names back.

    Of the columns added meanwhile, that function keeps only those that it is given.
    """
    names = {c: c if c in used else f"own{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(new) for c, new in names.items()])
    return renamed, lambda df, *added: df.select(*[F.col(new).alias(c) for c, new in names.items()], *added)
