"""Drop lines that many documents share, found with a pair of Bloom filters.

One filter holds the lines seen once, the other those seen at least twice. Only
lines in the second can be repeats, so only they are shuffled and counted
exactly; the rest of the corpus never leaves its tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import set_aside
from tidemark.sources.checkpoint import checkpointed

SEGMENT = 1 << 16  # bytes of a filter that are merged as one row


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip(b" \t\n\v\f\r").lower()


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text's lines that have at least ``min_chars`` characters."""
    keys = {line_key(line) for line in (text or "").encode().split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)}


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(size - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def _hash(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64)


class _SeenTwice:
    """The once-seen and twice-seen filters of the documents added so far."""

    def __init__(self, size: int):
        self.size = size
        self.once = np.zeros(size, dtype=bool)
        self.twice = np.zeros(size, dtype=bool)

    def add(self, hashes: np.ndarray) -> None:
        values, counts = np.unique(hashes, return_counts=True)
        a, b = _bits(values, self.size)
        again = (counts > 1) | (self.once[a] & self.once[b])
        self.twice[a[again]] = self.twice[b[again]] = True
        self.once[a] = self.once[b] = True


def repeat_filter(docs: DataFrame, min_chars: int, size: int) -> np.ndarray:
    """The packed twice-seen filter (``size`` bits) over the lines of all documents.

    Each task fills its own pair of filters. They are merged segment by segment:
    a line is seen twice if any task saw it twice or if two tasks saw it once.
    The result has ``size / 8`` bytes, however large the corpus is.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = _SeenTwice(size)
        for batch in batches:
            seen.add(_hash(k for text in batch["text"] for k in _keys(text, min_chars)))
        once, twice = np.packbits(seen.once), np.packbits(seen.twice)
        for start in range(0, len(once), SEGMENT):
            part = once[start : start + SEGMENT]
            if part.any():
                pair = [zlib.compress(x.tobytes(), 1) for x in (part, twice[start : start + SEGMENT])]
                yield pd.DataFrame({"start": [start], "once": pair[:1], "twice": pair[1:]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for start, *pair in batch.itertuples(index=False):
                once, twice = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in pair)
                if start in merged:
                    before, again = merged[start]
                    once, twice = before | once, again | twice | (before & once)
                merged[start] = once, twice
        for start, (_, twice) in merged.items():
            yield pd.DataFrame({"start": [start], "twice": [zlib.compress(twice.tobytes(), 1)]})

    parts = docs.select("text").mapInPandas(fill, "start long, once binary, twice binary")
    found = parts.repartition("start").mapInPandas(merge, "start long, twice binary").toPandas()
    bits = np.zeros(size // 8, dtype=np.uint8)
    for start, twice in found.itertuples(index=False):
        part = np.frombuffer(zlib.decompress(twice), dtype=np.uint8)
        bits[start : start + len(part)] = part
    return bits


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_filter_bits: int = 1 << 28,
) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents (2 or more).

    Lines are parted by ``\\n`` and compared by :func:`line_key`; keys of fewer
    than ``min_chars`` characters are never dropped. With ``keep_first`` the
    first such line of the document with the smallest doc_id stays. All columns
    of ``docs`` stay, with ``text`` replaced; ``n_lines`` (before dropping) and
    ``n_dropped`` are added, and replace columns of those names.

    A null or empty text is one empty line and becomes an empty text. Repeated
    rows count as documents of their own. A document all of whose lines go stays
    with an empty text. The filters take 64 bits a document, up to
    ``max_filter_bits``; a fuller filter lets more lines through to the exact
    count, which alone decides.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    size = min(max_filter_bits, max(1 << 16, 1 << (64 * docs.count()).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, min_chars, size).tobytes())
    docs, restored = set_aside(docs.drop("n_lines", "n_dropped"), ["doc_id", "text"])
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = np.unpackbits(np.frombuffer(shared.value, dtype=np.uint8)).view(bool)
        for batch in batches:
            rows, keys = [], []
            for row, text in zip(batch["_row"], batch["text"]):
                own = _keys(text, min_chars)
                rows += [row] * len(own)
                keys += own
            a, b = _bits(_hash(keys), size)
            again = np.flatnonzero(twice[a] & twice[b])
            yield pd.DataFrame({"_row": np.array(rows, dtype="int64")[again], "key": [keys[i] for i in again]})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in suspects(batches):
            counts = Counter(batch["key"])
            yield pd.DataFrame({"key": list(counts), "n": list(counts.values())})

    texts = docs.select("_row", "text")
    repeated = checkpointed(
        texts.mapInPandas(counted, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("key")
    )
    found = texts.mapInPandas(suspects, "_row long, key binary").join(repeated, "key")
    dropped = found.groupBy("_row").agg(F.collect_set("key").alias("_keys"))
    if keep_first:
        ids = docs.select("_row", F.col("doc_id").alias("_id")).dropDuplicates(["_row"])
        first = found.join(ids, "_row").groupBy("key").agg(F.min_by("_row", F.struct(F.col("_id").isNull(), "_id")).alias("_row"))
        # Joined by document, not by line: a very common line would be a single task's work.
        dropped = dropped.join(first.groupBy("_row").agg(F.collect_set("key").alias("_firsts")), "_row", "left")
    else:
        dropped = dropped.withColumn("_firsts", F.lit(None).cast("array<binary>"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, keys: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, first in zip(texts, keys, firsts):
            lines = kept = (text or "").encode().split(b"\n")
            if own is not None:
                gone = dict.fromkeys(map(bytes, own), False)
                gone.update(dict.fromkeys(map(bytes, () if first is None else first), True))
                kept = []
                for line in lines:
                    key = line_key(line)
                    if not gone.get(key):
                        stays = key not in gone
                    else:  # the first such line of the document that keeps it
                        stays, gone[key] = True, False
                    if stays:
                        kept.append(line)
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(dropped, "_row", "left").withColumn("_new", without("text", "_keys", "_firsts"))
    return restored(joined.withColumn("text", F.col("_new.text")), "_new.n_lines", "_new.n_dropped")
