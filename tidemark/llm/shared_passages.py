"""Find passages that documents share, by content-defined chunks.

A gear hash rolls over each text's bytes, and a chunk ends at the spaces where
it takes certain values. Whether a place ends a chunk depends only on the 32
bytes before it, so text put in before a passage doesn't move the chunks inside
it, and their digests still match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.checkpoint import checkpointed

GEAR = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORDS_PER_CHUNK = 4  # on average
PLAIN = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()  # white space and case make no difference


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text (its UTF-8 bytes, made plain) end; the last end is its length."""
    rolled = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        rolled[step:] += rolled[:-step] << np.uint64(step)
    ends = np.flatnonzero((data == 32) & ((rolled >> np.uint64(40)) % np.uint64(WORDS_PER_CHUNK) == 0)) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, digest, start, length): for each chunk, the fewest chunks from it on that hold ``min_words`` words.

    Places are in bytes of UTF-8. Chunks too near the end of a text have no stretch.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                out = []
                for doc_id, text in batch.iloc[first : first + 256].itertuples(index=False):
                    raw = text.encode().translate(PLAIN)
                    data = np.frombuffer(raw, dtype=np.uint8)
                    ends = chunk_ends(data)
                    starts = np.concatenate([[0], ends[:-1]])
                    blank = np.concatenate([[True], data == 32, [True]])
                    words = np.cumsum(blank[1:] & ~blank[:-1])  # that end at or before each byte
                    before = np.where(starts > 0, words[starts - 1], 0)
                    upto = words[ends - 1]
                    upto[-1] = words[-1]
                    last = np.searchsorted(upto, before + min_words)
                    starts = starts[last < len(ends)]
                    stops = ends[last[last < len(ends)]]
                    digests = np.fromiter(
                        (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), stops.tolist())), dtype=np.uint64, count=len(starts)
                    )
                    out.append((np.full(len(starts), doc_id), digests.view(np.int64), starts, stops - starts))
                yield pd.DataFrame(dict(zip(("doc_id", "digest", "start", "length"), map(np.concatenate, zip(*out)))))

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text != ''")
    return rows.mapInPandas(cut, "doc_id long, digest long, start int, length int")


def shared_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """The passages that a document with a smaller doc_id has too.

    Returns ``doc_id``, ``start`` and ``length`` (in bytes of UTF-8) and
    ``first_doc_id``. Stretches of chunks with at least ``min_words`` words are
    compared as a whole, so common phrases that merely follow each other are no
    passage, however large the corpus is; stretches that touch are one passage.
    White space and the case of A to Z make no difference. A passage's first and
    last few words lie in chunks that reach out of it and aren't counted, so the
    default finds nearly all passages of 50 words and more.

    Null and empty texts have no passages, and rows with a null doc_id take no
    part. Rows that repeat a doc_id are one document.
    """
    stretches = _stretches(docs, min_words)
    # Counted in each task first, so a stretch that very many documents share is no burden.
    seen = stretches.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
    repeated = checkpointed(seen.where("first_doc_id < _last").drop("_last"))
    again = stretches.join(repeated, "digest").where("doc_id > first_doc_id").withColumn("_end", F.col("start") + F.col("length"))
    # One shuffle by document serves the runs and their sums.
    place = Window.partitionBy("doc_id").orderBy("start", "_end")
    reached = F.max("_end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    again = again.withColumn("_new", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (
        again.withColumn("_run", F.sum("_new").over(place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "_run")
        .agg(
            F.min("start").cast("long").alias("start"),
            (F.max("_end") - F.min("start")).cast("long").alias("length"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("_run")
    )


def drop_shared_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with each shared passage left only in the first document that has it."""
    found = shared_passages(docs, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_gone"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, gone):
            if text is not None and spans is not None:
                raw, kept, at = text.encode(), [], 0
                for span in spans:
                    kept.append(raw[at : span["start"]])
                    at = span["start"] + span["length"]
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.join(found, "doc_id", "left").withColumn("text", without("text", "_gone")).select(*docs.columns)
