"""Mix sources to target weights, in fixed-length blocks of words.

Each source's documents form one long run of words, cut into blocks. Output
shards have a fixed number of block slots; how many go to each source is drawn
at random from what is left of the sources' quotas, and a keyed permutation of
each source's block numbers says which blocks fill them. Only block numbers are
joined, and every task can work out its own shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import set_aside

WORD = r"[^\x20\x09-\x0D]+"
DRAW_LIMIT = 1 << 28  # slots that one draw without replacement can cover


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, none above ``most`` times its size.

    What a full source can't take goes to the others, again by weight.
    """
    wanted, out, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if wanted * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else wanted * weights[i] / total
        if not full:
            break
        wanted -= sum(out[i] for i in full)
        open_ -= full
    return out


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0 .. size-1 sends each number (a Feistel network, walked until in range)."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask, out, open_ = (np.uint64(1) << half) - np.uint64(1), numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 8 + turn * 2 + 1) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def draw(quota: np.ndarray, shard: int, shards: int, per_shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of slots of each source in one shard, and in all shards before it.

    The counts are multinomial draws without replacement, so over all shards
    they add up to ``quota``. Halving the range of shards again and again gives
    any one of them in a logarithmic number of draws.
    """
    low, high, left, before = 0, shards, quota.copy(), np.zeros_like(quota)
    while high - low > 1:
        middle = (low + high) // 2
        taken = min(int(left.sum()), (middle - low) * per_shard)
        first = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, taken, method="marginals")
        if shard < middle:
            high, left = middle, first
        else:
            low, left, before = middle, left - first, before + first
    return left, before


def _measured(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> tuple[DataFrame, list[tuple]]:
    """Documents with their size, source number and place in their source; and (size, target) of each source.

    Only one row for each source reaches the driver.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    found = sized.groupBy("source").agg(F.sum("_size").alias("n"), F.count(F.lit(1)).alias("docs")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in found]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    names = [(i, r.source, r.n, t, 1 + r.docs // 5000) for i, (r, t) in enumerate(zip(found, goal))]
    sources = spark.createDataFrame(names, "_source int, _name string, _source_size long, _target double, _buckets long")
    # A running total within each source, by buckets of a few thousand documents and then across buckets.
    keyed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    keyed = keyed.withColumn("_hash", F.xxhash64("doc_id", "text")).withColumn("_bucket", F.pmod("_hash", "_buckets"))
    totals = keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_n"))
    w = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_source", "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    w = Window.partitionBy("_source", "_bucket").orderBy("_hash", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_start", F.coalesce(F.sum("_size").over(w), F.lit(0)))
    placed = placed.join(totals, ["_source", "_bucket"]).withColumn("_start", F.col("_start") + F.col("_before"))
    return placed.drop("_bucket", "_buckets", "_before", "_hash"), [(r[2], r[3]) for r in names]


def block_slots(spark, sources: list[tuple[int, float]], block: int, per_shard: int, seed: int) -> DataFrame:
    """(shard, slot, _source, _block, _pass, _words): which block of which source fills each slot.

    A source is gone through as often as its target needs. In each pass its
    blocks come in a new order, the short last block last; the last slot takes
    only the words still owed, so the target is met to the word.
    """
    sizes = np.array([s for s, _ in sources], dtype=np.int64)
    goal = np.array([round(t) for _, t in sources], dtype=np.int64)
    blocks = -(-sizes // block)
    full = sizes // block
    passes, rest = np.divmod(goal, np.maximum(sizes, 1))
    quota = np.where(sizes > 0, passes * blocks + -(-rest // block), 0)
    parts = int(quota.sum() // DRAW_LIMIT) + 1
    shards_in = -(-(quota // parts + 1).sum() // per_shard)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, shard in ((int(i) // shards_in, int(i) % shards_in) for b in batches for i in b["id"]):
            first, last = quota * part // parts, quota * (part + 1) // parts
            counts, before = draw(last - first, shard, int(shards_in), per_shard, seed * 1000 + part)
            source = np.repeat(np.arange(len(quota)), counts)
            slot = np.concatenate([np.arange(c) + b for c, b in zip(counts, first + before)]) if len(source) else source
            turn, place = np.divmod(slot, np.maximum(blocks[source], 1))
            chosen = place.copy()
            for s, p in set(zip(source.tolist(), turn.tolist())):
                own = (source == s) & (turn == p) & (place < full[s])
                chosen[own] = permute(place[own], int(full[s]), seed * 1_000_003 + s * 1009 + p)
            length = np.minimum(block, sizes[source] - chosen * block)
            words = np.minimum(length, goal[source] - turn * sizes[source] - place * block)
            order = np.random.default_rng([seed, part, shard]).permutation(len(source))
            yield pd.DataFrame(
                {"shard": part * int(shards_in) + shard, "slot": np.arange(len(source)), "_source": source[order], "_block": chosen[order], "_pass": turn[order], "_words": words[order]}
            )

    shards = spark.range(0, parts * int(shards_in))
    return shards.mapInPandas(fill, "shard long, slot long, _source int, _block long, _pass long, _words long")


def _taken(placed: DataFrame, slots: DataFrame, block: int) -> DataFrame:
    """Each document (by source and start) with the stretches of its words that each pass takes."""
    size = F.col("_size")
    first, last = F.floor(F.col("_start") / block), F.floor((F.col("_start") + size - 1) / block)
    pieces = placed.where(size > 0).select("_source", "_start", "_size", F.explode(F.sequence(first, last)).alias("_block"))
    a = F.greatest(F.col("_start"), F.col("_block") * block)
    b = F.least(F.col("_start") + size, F.col("_block") * block + F.col("_words"))
    return (
        # Spark can't tell the number of slots beforehand, which grows with the corpus; it must not broadcast them.
        pieces.join(slots.hint("merge"), ["_source", "_block"])
        .select("_source", "_start", "_pass", (a - F.col("_start")).alias("a"), (b - F.col("_start")).alias("b"))
        .where("b > a")
    )


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2, block: int = 1024, per_shard: int = 1024, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes.

    Returns ``doc_id``, ``size`` (words of the text; 0 for null), ``source_size``,
    ``target`` (words wanted of its source) and ``taken`` (repeats counted), a row
    for each document. Sources in code point order, null last, get ``weights`` in
    turn; see :func:`targets` for ``share`` and ``most``. Sources without words
    have target 0, and repeated rows are documents of their own.
    """
    placed, sources = _measured(docs.select("doc_id", "source", "text"), weights, share, most)
    placed = placed.drop("text")
    slots = block_slots(docs.sparkSession, sources, block, per_shard, seed)
    taken = _taken(placed, slots, block).groupBy("_source", "_start").agg(F.sum(F.col("b") - F.col("a")).alias("taken"))
    taken = taken.withColumn("_some", F.lit(True))
    joined = placed.withColumn("_some", F.col("_size") > 0).join(taken.hint("merge"), ["_source", "_start", "_some"], "left")
    return joined.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), F.coalesce("taken", F.lit(0)).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2, block: int = 1024, per_shard: int = 1024, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with each document once for each pass that takes words of it.

    ``text`` holds the words taken: the whole text where all are, else the parts
    joined by a line break; ``n_chars`` is set anew where it exists. Documents
    without words are left out, since a mix is counted in words. Other arguments
    are those of :func:`mix_report`.
    """
    docs, restored = set_aside(docs, ["doc_id", "text", "source", "n_chars"])
    placed, sources = _measured(docs, weights, share, most)
    slots = block_slots(docs.sparkSession, sources, block, per_shard, seed)
    stretches = _taken(placed.drop("text"), slots, block).groupBy("_source", "_start", "_pass").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("_parts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, sizes: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for text, size, own in zip(texts, sizes, parts):
            runs: list[list[int]] = []
            for part in own:
                if runs and runs[-1][1] == part["a"]:
                    runs[-1][1] = part["b"]
                else:
                    runs.append([part["a"], part["b"]])
            if runs != [[0, size]]:
                places = [m.span() for m in re.finditer(WORD, text)]
                text = "\n".join(text[places[a][0] : places[b - 1][1]] for a, b in runs)
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = placed.where(F.col("_size") > 0).join(stretches.hint("merge"), ["_source", "_start"]).withColumn("text", cut("text", "_size", "_parts"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return restored(joined)
