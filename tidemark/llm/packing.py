"""Pack documents into training sequences of a fixed token length, in order and with little padding."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import Encoder

SENTENCE_ENDS = ".!?…。！？"


def choose_cuts(places: list[int], penalties: list[float], length: int, shortest: int = 1) -> list[int]:
    """The cuts among ``places`` that cost least, the first and last place included.

    ``places`` are ascending token positions no further apart than ``length``;
    ``penalties`` says what a cut at each costs. Two neighbouring cuts hold a
    sequence, padded to ``length`` unless it has a power of two of tokens, and
    each padding token costs 1. The best way to a place comes from the cheapest
    place at most ``length`` before it, which a monotone queue has at its front,
    or from one exactly a power of two before it, so the time is linear. Powers
    below ``shortest`` aren't sought, which saves tiny sequences.
    """
    powers = [1 << k for k in range(length.bit_length()) if min(shortest, length) <= 1 << k <= length]
    base = places[0]
    cost, came, at = [0.0] * len(places), [0] * len(places), {base: 0}
    find = at.get
    queue = deque([(float(base), base, 0)])  # (cost + place, place, index), rising in the first
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - length:
            queue.popleft()
        best, _, source = queue[0]
        best += length - here
        for power in powers:
            i = find(here - power)
            if i is not None and cost[i] < best:
                best, source = cost[i], i
        best += penalties[j]
        cost[j], came[j], at[here] = best, source, j
        key = best + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = came[j]
        cuts.append(places[j])
    return cuts[::-1]


def cut_places(
    ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, length: int, sentence_penalty: float, word_penalty: float
) -> tuple[list[int], list[float]]:
    """Where sequences may be cut, and what each cut costs: 0 at ``ends`` of documents, more at ends of sentences.

    Inside stretches longer than half a sequence without either, cuts are
    allowed at every 64th token, at ``word_penalty``.
    """
    stops = np.flatnonzero(sentence_end[np.minimum(ids, len(sentence_end) - 1)]) + 1
    places = np.union1d(np.concatenate([[0], ends]), stops)
    penalty = np.where(np.isin(places, ends), 0.0, sentence_penalty)
    wide = np.flatnonzero(np.diff(places) > length // 2)
    more = [np.arange(places[i] + 64, places[i + 1], 64) if length > 64 else np.arange(places[i] + 1, places[i + 1]) for i in wide]
    if more:
        more = np.concatenate(more)
        places, penalty = np.concatenate([places, more]), np.concatenate([penalty, np.full(len(more), word_penalty)])
        order = np.argsort(places)
        places, penalty = places[order], penalty[order]
    return places.tolist(), penalty.tolist()


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 2048,
    sentence_penalty: float = 1.0,
    word_penalty: float = 16.0,
    window_tokens: int = 1 << 20,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of documents that make up sequences of at most ``length`` tokens.

    A document's tokens are its text's ids by the tokenizer file ``tokenizer``
    and ``end_id``; a null or empty text has the latter alone. Documents keep
    their order in their partition. Over windows of about ``window_tokens``
    tokens, cuts are chosen that minimise padding plus what cutting documents
    costs (see :func:`choose_cuts`). Nothing is shuffled and no token is lost.

    Returns a row for each piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence); with ``with_ids`` also ``ids``, those integers. Rows that repeat a doc_id are
    documents of their own.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        sentence_end = encoder.ids_ending_in(SENTENCE_ENDS)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        names, parts, tokens = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal sequence
            data = b"".join(parts)
            sizes = np.array([len(p) // 4 for p in parts], dtype=np.int64)
            ends = np.cumsum(sizes)
            places, penalties = cut_places(np.frombuffer(data, dtype="<u4"), ends, sentence_end, length, sentence_penalty, word_penalty)
            cuts = np.array(choose_cuts(places, penalties, length, shortest=64), dtype=np.int64)
            borders = np.union1d(cuts, ends)
            starts, stops = borders[:-1], borders[1:]
            doc, seq = np.searchsorted(ends, starts, side="right"), np.searchsorted(cuts, starts, side="right") - 1
            view = memoryview(data)
            pieces = [view[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
            out = pd.DataFrame(
                {
                    "doc_id": pd.array([names[i] for i in doc], dtype="Int64"),
                    "start": starts - (ends - sizes)[doc],
                    "length": stops - starts,
                    "ids_crc32": np.array([zlib.crc32(p) for p in pieces], dtype=np.int64),
                    "doc_tokens": sizes[doc],
                    "sequence_id": sequence + seq,
                    "offset": starts - cuts[seq],
                }
            )
            if with_ids:
                out["ids"] = [bytes(p) for p in pieces]
            sequence += len(cuts) - 1
            return out

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                names.append(None if pd.isna(name) else int(name))
                parts.append(encoder.encode(text) + end)
                tokens += len(parts[-1]) // 4
                if tokens >= window_tokens:
                    yield flush()
                    names, parts, tokens = [], [], 0
        if parts:
            yield flush()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(packed, schema + ", ids binary" * with_ids)
