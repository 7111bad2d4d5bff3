"""Exact dedup against a stored index: a minimal perfect hash over known text digests.

The index parts digests by their first bits into shards of bounded size. A
shard's hash sends each of its n digests to a slot of its own among n; the slot
holds the full digest and where its winner is, so a lookup compares bytes and
never takes an unknown text for a known one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.checkpoint import checkpointed

DIGEST = 32
INDEX = "shard int, sizes array<long>, bits binary, digests binary, winners array<long>, counts array<long>"


def _mix(digests: np.ndarray, level: int) -> np.ndarray:
    """A new 64-bit hash of each digest (rows of four unsigned 64-bit integers) for each level."""
    h = digests[:, level % 4] ^ (digests[:, (level + 1) % 4] * np.uint64(2 * level + 0x9E3779B97F4A7C15))
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _words(digests: np.ndarray) -> np.ndarray:
    return digests.reshape(-1, DIGEST).view("<u8")


def build_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash of distinct digests: the size of each level, and all levels' bits.

    At each level the digests that are alone in their cell take it, and the
    others go on to the next, smaller level. A digest's slot is the number of
    taken cells before its own.
    """
    left, sizes, levels = _words(digests), [], []
    while len(left):
        size = max(64, 2 * len(left))
        cell = _mix(left, len(sizes)) % np.uint64(size)
        alone = np.bincount(cell.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[cell]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool)


def slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1, or any slot, for a digest that the hash wasn't built on."""
    words, out = _words(digests), np.full(len(digests), -1, dtype=np.int64)
    before, start, open_ = np.concatenate([[0], np.cumsum(bits)]), 0, np.arange(len(digests))
    for level, size in enumerate(sizes):
        cell = start + (_mix(words[open_], level) % np.uint64(size)).astype(np.int64)
        hit = bits[cell]
        out[open_[hit]] = before[cell[hit]]
        open_, start = open_[~hit], start + size
    return out


def _matrix(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, DIGEST)


def _digested(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))


def _shard(shards: int):
    return F.pmod(F.conv(F.hex(F.substring("_digest", 1, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def build_index(docs: DataFrame, per_shard: int = 50_000) -> DataFrame:
    """The index of all distinct texts: a row for each shard of about ``per_shard`` digests.

    A text's winner is its row with the largest doc_id. Copies are counted
    before anything is shuffled, so a text with very many copies costs no more
    than others. A null text counts as empty.
    """
    distinct = _digested(docs).groupBy("_digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("n"))
    distinct = checkpointed(distinct)
    shards = 1 + distinct.count() // per_shard

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        digests = _matrix(rows["_digest"])
        sizes, bits = build_hash(digests)
        order = np.argsort(slots(digests, sizes, bits))
        winners = rows["winner"].astype("Int64").iloc[order]
        return pd.DataFrame(
            {
                "shard": [rows["shard"].iloc[0]],
                "sizes": [sizes],
                "bits": [np.packbits(bits).tobytes()],
                "digests": [digests[order].tobytes()],
                "winners": [[None if pd.isna(w) else int(w) for w in winners]],
                "counts": [rows["n"].to_numpy()[order].tolist()],
            }
        )

    return distinct.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(pack, INDEX)


def look_up(docs: DataFrame, index: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """``doc_id``, ``text_sha256`` and, from the index, ``known``, ``winner`` and ``count`` of each row's text.

    Rows go to their digest's shard. A shard that gets more than about
    ``rows_per_task`` rows, as the copies of one text may, is split into several
    groups by doc_id, each with the shard's slots.
    """
    index = checkpointed(index)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    rows = _digested(docs).select("doc_id", "_digest").withColumn("shard", _shard(shards))
    parts = checkpointed(
        rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).select("shard", (1 + F.col("n") / rows_per_task).cast("long").alias("parts"))
    )
    # One small row a shard; joined by size, as Spark measures it.
    rows = rows.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("parts")))
    slots_ = index.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def find(own: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"doc_id": own["doc_id"], "text_sha256": [d.hex() for d in own["_digest"]]})
        out["known"], out["winner"], out["count"] = False, None, None
        if len(own) and len(index):
            digests, shard = _matrix(own["_digest"]), index.iloc[0]
            held = np.frombuffer(shard["digests"], dtype=np.uint8).reshape(-1, DIGEST)
            bits = np.unpackbits(np.frombuffer(shard["bits"], dtype=np.uint8), count=sum(shard["sizes"])).view(bool)
            slot = slots(digests, list(shard["sizes"]), bits)
            known = (slot >= 0) & (held[slot] == digests).all(axis=1)
            out["known"] = known
            for name, values in (("winner", shard["winners"]), ("count", shard["counts"])):
                out[name] = pd.Series(np.asarray(values)[slot], index=out.index).where(known).astype("Int64")
        return out

    return rows.groupBy("shard", "part").cogroup(slots_.groupBy("shard", "part")).applyInPandas(
        find, "doc_id long, text_sha256 string, known boolean, winner long, count long"
    )


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """For each row of ``docs``, the row with the same text that stays.

    Texts are the same when their bytes are; a null text counts as empty. Of
    equal texts the row with the largest doc_id stays, among ``docs`` or, where
    ``history`` (an index by :func:`build_index`) knows the text, the winner it
    holds. Texts that the history doesn't know are grouped among themselves,
    through an index of their own. Without a history that is every text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with this text,
    history included), ``kept`` and ``text_sha256``, one row for each input row.
    Rows that repeat a doc_id and its text are kept or dropped alike; a row with
    a null doc_id stays only where no other has its text.
    """
    docs = docs.select("doc_id", "text")
    if history is None:
        found = look_up(docs, build_index(docs))
    else:
        first = checkpointed(look_up(docs, history))
        sizes = first.where("known").groupBy("text_sha256").agg(F.count(F.lit(1)).alias("more"))
        old = first.where("known").join(sizes, "text_sha256").withColumn("count", F.col("count") + F.col("more")).drop("more")
        new = first.where("not known").select("text_sha256").distinct()
        fresh = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)).join(new, "text_sha256", "left_semi")
        found = old.select("doc_id", "text_sha256", "winner", "count", F.lit(False).alias("_in")).unionByName(
            look_up(fresh, build_index(fresh)).select("doc_id", "text_sha256", "winner", "count", F.lit(True).alias("_in"))
        )
    kept = F.col("doc_id").eqNullSafe(F.col("winner"))
    if history is not None:
        kept = kept & F.col("_in")
    return found.select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("count").alias("group_size"), kept.alias("kept"), "text_sha256"
    )
