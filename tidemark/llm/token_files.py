"""Token ids of a corpus in compact files: one id array a block, with Elias-Fano coded document ends.

A block holds the ids of neighbouring documents end to end, in 16 bits each
where the vocabulary allows. Where each document ends takes about two bits and
the logarithm of the mean length, and can be looked up without decoding the
others. Blocks are rows of Parquet files, so that Spark commits them as a whole
on any store it can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import Encoder

GROUP = 64  # bytes of the high bits that one entry of the directory covers
BLOCK = "part int, number int, n_ids long, doc_ids array<long>, width int, ids binary, n_docs int, low_bits int, low binary, high binary, directory binary"


@dataclass
class Boundaries:
    """Ascending numbers in Elias-Fano code: low bits as they are, high bits in unary, and a directory for select."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    directory: bytes  # ones before each group of the high bits, unsigned 32-bit

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(-(-((top >> width) + n + 1) // (8 * GROUP)) * 8 * GROUP, dtype=np.uint8)
        high[ones] = 1
        counts = high.reshape(-1, 8 * GROUP).sum(axis=1)
        directory = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
        return cls(n, width, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), directory.tobytes())

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places (0 is the first)."""
        places = np.asarray(places, dtype=np.int64)
        if not len(places):
            return places
        before = np.frombuffer(self.directory, dtype="<u4").astype(np.int64)
        group = np.searchsorted(before, places, side="right") - 1
        # Only the groups that are asked for are unpacked.
        needed, which = np.unique(group, return_inverse=True)
        bits = np.unpackbits(np.frombuffer(self.high, dtype=np.uint8).reshape(-1, GROUP)[needed], axis=1)
        rows, columns = np.nonzero(bits)
        first = np.searchsorted(rows, np.arange(len(needed)))
        one = columns[first[which] + places - before[group]] + group * 8 * GROUP
        value = (one - places) << self.low_bits
        if self.low_bits:
            packed = np.frombuffer(self.low, dtype=np.uint8)
            bit = places[:, None] * self.low_bits + np.arange(self.low_bits)
            value += (((packed[bit >> 3] >> (7 - (bit & 7))) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 20) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending doc_id order.

    Null doc_ids come first; rows that repeat a doc_id are documents of their
    own, in the order of a hash of their text. A null or empty text has only
    ``end_id``. A block has at least ``block_ids`` ids, except for the last of
    each file. ``path`` must not exist.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = Encoder(tokenizer), TaskContext.get().partitionId(), 0
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        names, texts, total = [], [], 0

        def block() -> pd.DataFrame:
            ends = Boundaries.encode(np.cumsum([len(t) // width for t in texts]))
            row = (part, number, total, names, width, b"".join(texts), ends.n, ends.low_bits, ends.low, ends.high, ends.directory)
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK.split(", ")])

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                ids = np.frombuffer(encoder.encode(text), dtype="<u4")
                names.append(None if pd.isna(name) else int(name))
                texts.append(np.append(ids, end_id).astype(f"<u{width}").tobytes())
                total += len(ids) + 1
                if total >= block_ids:
                    yield block()
                    names, texts, total, number = [], [], 0, number + 1
        if texts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash"))
    ordered = rows.repartitionByRange("doc_id", "_hash").sortWithinPartitions("doc_id", "_hash")
    ordered.drop("_hash").mapInPandas(encode, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of each document in the files.

    The checksum is of the ids as little-endian unsigned 32-bit integers, which
    ``with_ids`` adds as ``ids``.
    """
    blocks = spark.read.parquet(path)
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One small row a block of a million ids.
    bases = blocks.select("part", "number", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = Boundaries(row.n_docs, row.low_bits, row.low, row.high, row.directory).select(np.arange(row.n_docs))
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row.ids, dtype=f"<u{row.width}").astype("<u4")
                own = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                out = pd.DataFrame({"doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], dtype="Int64"), "start": starts, "n_tokens": ends - starts, "part": row.part, "number": row.number})
                out["ids_crc32"] = np.array([zlib.crc32(x) for x in own], dtype=np.int64)
                if with_ids:
                    out["ids"] = own
                yield out

    schema = "doc_id long, start long, n_tokens long, part int, number int, ids_crc32 long" + ", ids binary" * with_ids
    # Joined after decoding, so that the blocks themselves aren't shuffled.
    found = blocks.mapInPandas(decode, schema).join(bases, ["part", "number"])
    return found.withColumn("start", F.col("start") + F.col("base")).drop("part", "number", "base")
