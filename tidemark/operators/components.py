"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.checkpoint import checkpointed

log = logging.getLogger(__name__)


def _closer(links: DataFrame) -> DataFrame:
    """One round: (node, parent) links, each moved towards the smallest id in reach."""
    both = links.unionAll(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    low = both.groupBy("node").agg(F.min("parent").alias("low"))
    # Neighbours above a node take the smallest id among the node and its neighbours.
    up = (
        both.join(low, "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent"))
        .distinct()
    )
    # Neighbours below a node, and the node itself, take the smallest of them.
    low = up.groupBy("node").agg(F.min("parent").alias("low"))
    down = up.join(low, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return (
        down.where(F.col("node") != F.col("parent"))
        .unionAll(low.select("node", F.col("low").alias("parent")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links``; a component is named by its smallest id.

    The first two columns of ``links`` hold the ids at either end; rows with a
    null end are ignored, and a node linked only to itself is its own component.
    Each round halves the way to the smallest id, so a chain of n nodes takes
    about log n rounds. Every round is written to the checkpoint folder, and no
    ids or links reach the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = checkpointed(
        links.where(a.isNotNull() & b.isNotNull())
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .distinct()
    )
    alone = links.where(F.col("node") == F.col("parent")).select("node", F.col("node").alias("component"))
    state, mark, rounds = links.where(F.col("node") != F.col("parent")), None, 0
    while True:
        seen = state.agg(
            F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64("node", "parent")).alias("print")
        ).first()
        if seen == mark or seen.links == 0:
            break
        mark, rounds = seen, rounds + 1
        state = checkpointed(_closer(state))
        log.info("connected components round=%d links=%d", rounds, seen.links)
    roots = state.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    found = state.select("node", F.col("parent").alias("component")).unionAll(roots).unionAll(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
