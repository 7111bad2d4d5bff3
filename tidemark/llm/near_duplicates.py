"""Find near-copies: consistent weighted sampling over TF-IDF shingles, banded and then verified.

A text is a weighted set of runs of five words. Improved consistent weighted
sampling draws signature values that two texts share with the probability of
their weighted Jaccard similarity. Texts that share a band of values are
candidates, and the similarity of each candidate pair is computed in full.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.llm.columns import set_aside
from tidemark.sources.checkpoint import checkpointed

BANDS, ROWS = 14, 4
COUNTERS = 1 << 22  # hashed document frequencies; the table's size does not depend on the corpus
SEGMENT = 1 << 16  # counters that are merged as one row
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20  # of a crowded band that are compared in one task, on average
_WORD = re.compile(r"\w+")
_ODD = [np.uint64(x | 1) for x in np.random.default_rng(7).integers(1 << 40, 1 << 63, 64 + BANDS * ROWS, dtype=np.uint64).tolist()]


class Shingler(dict):
    """Hashed runs of ``width`` words; a cache from words to hashes, emptied at ``limit`` words."""

    def __init__(self, width: int = 5, limit: int = 1_000_000):
        self.width, self.limit = width, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def __call__(self, text: str | None) -> np.ndarray:
        """The hash of each run of words, in order; a text of fewer words is one run, one without words has none."""
        words = _WORD.findall((text or "").lower())
        hashes = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        width = min(self.width, len(words))
        if not width:
            return hashes
        runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for i in range(width):
            runs = (runs ^ (runs >> np.uint64(29))) * _ODD[0] + hashes[i : i + len(runs)] * _ODD[1 + i]
        return runs ^ (runs >> np.uint64(32))


def document_frequencies(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """(counters, documents): in how many documents the shingles of each hash class occur, over the whole corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, counts, n = Shingler(width), np.zeros(COUNTERS, dtype=np.uint32), 0
        for batch in batches:
            for text in batch["text"]:
                places = np.unique(shingles(text)) % np.uint64(COUNTERS)
                np.add.at(counts, places.astype(np.int64), 1)
                n += 1
        for start in range(0, COUNTERS if n else 0, SEGMENT):
            part = counts[start : start + SEGMENT]
            yield pd.DataFrame({"start": [start], "counts": [zlib.compress(part.tobytes(), 1)], "docs": [n if not start else 0]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        docs: dict[int, int] = {}
        for batch in batches:
            for start, counts, n in batch.itertuples(index=False):
                sums[start] = sums.get(start, 0) + np.frombuffer(zlib.decompress(counts), dtype=np.uint32).astype(np.uint64)
                docs[start] = docs.get(start, 0) + n
        for start, total in sums.items():
            yield pd.DataFrame({"start": [start], "counts": [zlib.compress(total.astype(np.float32).tobytes(), 1)], "docs": [docs[start]]})

    schema = "start long, counts binary, docs long"
    parts = docs.select("text").mapInPandas(count, schema).repartition("start").mapInPandas(add, schema).toPandas()
    table = np.zeros(COUNTERS, dtype=np.float32)
    for start, counts, _ in parts.itertuples(index=False):
        table[start : start + SEGMENT] = np.frombuffer(zlib.decompress(counts), dtype=np.float32)
    return table, int(parts["docs"].sum())


def idf_table(counters: np.ndarray, documents: int) -> np.ndarray:
    """The weight of each hash class: from 1 for shingles of every document to 2 for those of a single one.

    Other shingles of a class add about the median count, which is taken off.
    The narrow range keeps the members of a large group of copies alike: their
    common text is frequent, but never counts for less than half of an edit.
    """
    usual, weights = np.median(counters), np.empty(len(counters), dtype=np.float32)
    for start in range(0, len(counters), SEGMENT):  # by segments, as the driver holds the whole table
        frequency = np.clip(counters[start : start + SEGMENT] - usual, 1, max(documents, 1))
        weights[start : start + SEGMENT] = 2 - np.log(frequency) / np.log(max(documents, 2))
    return weights


def weighted(runs: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, and their TF-IDF weights."""
    values, counts = np.unique(runs, return_counts=True)
    return values, counts * idf[(values % np.uint64(len(idf))).astype(np.int64)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard: the sum of the smaller weights over the sum of the larger ones.

    Where the share of common shingles is higher than that, it counts instead:
    weights can make a near-copy more alike, never less.
    """
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(max(both / (a[1].sum() + b[1].sum() - both), len(i) / (len(a[0]) + len(b[0]) - len(i))))


def alike(sets: list, others: list, threshold: float) -> Iterator[np.ndarray]:
    """For each of ``sets``, the places of all ``others`` whose :func:`similarity` to it is at least ``threshold``."""
    sizes = np.array([len(values) for values, _ in others])
    totals = np.array([weights.sum() for _, weights in others])
    values, weights = (np.concatenate([other[c] for other in others]) for c in (0, 1))
    order = np.argsort(values, kind="stable")
    values, weights, owners = values[order], weights[order], np.repeat(np.arange(len(others)), sizes)[order]
    for own, weight in sets:
        first = np.searchsorted(values, own)
        n = np.searchsorted(values, own, "right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(owners[at], np.minimum(weights[at], np.repeat(weight, n)), len(others))
        common = np.bincount(owners[at], minlength=len(others))
        share = np.maximum(both / (totals + weight.sum() - both), common / (sizes + len(own) - common))
        yield np.flatnonzero(share >= threshold)


def _part(bits: np.ndarray, shift: int) -> np.ndarray:
    """24 bits of each hash as a number between 0 and 1, without either end."""
    part = ((bits >> np.uint64(shift)) & np.uint64(0xFFFFFF)).astype(np.int32).astype(np.float32)
    part += np.float32(0.5)
    part *= np.float32(2**-24)
    return np.minimum(part, np.float32(1 - 2**-24), out=part)


def signatures(values: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The samples of several weighted sets laid end to end, one row each.

    A sample is the least ln a over the set, which tells both the shingle and
    the step of its weight that was drawn. The draws r and c, which follow
    Gamma(2, 1), and the uniform beta come from all bits of a shingle's hash, so
    different shingles have different samples however long the texts are.
    """
    logs, out = np.log(weights).astype(np.float32), np.empty((len(starts), BANDS * ROWS), dtype=np.float32)
    for k in range(BANDS * ROWS):
        one = values * _ODD[8 + k]
        one = (one ^ (one >> np.uint64(32))) * _ODD[7]
        two = (one ^ (one >> np.uint64(29))) * _ODD[6]
        r = -np.log(_part(one, 40) * _part(one, 16))
        beta = _part(two ^ (two >> np.uint64(37)), 0)
        step = np.floor(logs / r + beta)
        c = -np.log(_part(two, 40) * _part(two, 16))
        out[:, k] = np.minimum.reduceat(np.log(c) - r * (step - beta + 1), starts)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key for each band, and one for each pair of neighbouring bands, which tells apart the texts of a crowded band."""
    bits = samples.view(np.uint32).astype(np.uint64).reshape(len(samples), BANDS, ROWS)
    keys = np.zeros((len(samples), BANDS), dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ (keys >> np.uint64(31)) ^ bits[:, :, i]) * _ODD[2 + i]
    keys = keys * _ODD[7] + np.arange(BANDS, dtype=np.uint64)
    pairs = (keys ^ (np.roll(keys, 1, axis=1) >> np.uint64(7))) * _ODD[6]
    return np.hstack([keys, pairs]).view(np.int64)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``links``, a row for each row of ``docs``.

    Texts whose weighted Jaccard similarity over runs of ``width`` words is at
    least ``threshold`` are linked, and linked texts are of one class, named by
    its smallest doc_id. Texts with the same words in the same order are one text
    from the start. In each band all texts are compared with the first one, and
    those that are not of its class then with all others of the band. Only pairs
    that are of one class already are left out, so the number of pairs grows with
    the documents even where thousands are alike. ``links`` counts the links
    that were verified to form the class, not all near-copies of a text.

    Texts without words (null, empty, only marks) are copies of each other.
    Repeated rows are in the same class, and a null doc_id gives way to others
    in naming it.
    """
    return _classes(docs.select("doc_id", "text"), threshold, width).select("doc_id", "class_id", "class_size", "links")


def _classes(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    idf = context.broadcast(idf_table(*document_frequencies(docs, width)))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                runs = [shingles(text) for text in part["text"]]
                sets = [weighted(r, idf.value) for r in runs]
                prints = np.array([xxhash.xxh3_64_intdigest(r.tobytes()) for r in runs], dtype=np.uint64).view(np.int64)
                keys: list = [[] for _ in runs]
                filled = [i for i, s in enumerate(sets) if len(s[0])]
                if filled:
                    sizes = [len(sets[i][0]) for i in filled]
                    values, weights = (np.concatenate([sets[i][c] for i in filled]) for c in (0, 1))
                    for i, row in zip(filled, band_keys(signatures(values, weights, np.cumsum([0, *sizes[:-1]])))):
                        keys[i] = row
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "_row": part["_row"], "print": prints, "size": [len(r) for r in runs], "keys": keys})

    signed = checkpointed(docs.mapInPandas(sign, "doc_id long, _row long, print long, size long, keys array<long>"))
    # One text stands for all with the same words.
    firsts = checkpointed(
        signed.groupBy("print").agg(F.min("_row").alias("_first"), F.first("size").alias("size"), F.min_by("keys", "_row").alias("keys"))
    )
    keyed = firsts.select(F.col("_first").alias("_row"), "size", F.posexplode("keys").alias("band", "key"))
    leaders = checkpointed(keyed.groupBy("key").agg(F.min("_row").alias("_leader"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = checkpointed(keyed.join(leaders, "key").where("_row != _leader"))
    pairs = met.select("_row", "_leader").distinct()

    @F.pandas_udf("double")
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingles = Shingler(width)
        for left, right in batches:
            out, last, other = [], None, None
            for a, b in zip(left, right):
                if b != last:
                    last, other = b, weighted(shingles(b), idf.value)
                out.append(similarity(weighted(shingles(a), idf.value), other))
            yield pd.Series(out, dtype=float)

    texts = docs.select("_row", "text").join(pairs.select("_row").union(pairs.select("_leader")).distinct(), "_row", "left_semi")
    texts = checkpointed(texts.dropDuplicates(["_row"]))
    links = checkpointed(
        pairs.join(texts, "_row")
        .join(texts.select(F.col("_row").alias("_leader"), F.col("text").alias("_other")), "_leader")
        .select("_row", "_leader", compared("text", "_other").alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .select("_row", "_leader")
    )
    groups = checkpointed(connected_components(links))
    more = _links_across(met.where((F.col("n") > 2) & (F.col("band") < BANDS)), groups, texts, idf, threshold, width)
    if not more.isEmpty():
        links = links.unionAll(more.select("_row", "_leader"))
        joined = connected_components(more.select("_class", "_other_class")).withColumnRenamed("component", "_joined")
        groups = _classed(more.select(F.explode(F.array("_class", "_other_class")).alias("node")).unionAll(groups.select("node")).distinct(), groups)
        groups = groups.join(joined.withColumnRenamed("node", "_class"), "_class", "left").select("node", F.coalesce("_joined", "_class").alias("component"))
    degrees = links.select("_row").unionAll(links.select("_leader")).groupBy("_row").agg(F.count(F.lit(1)).alias("links"))
    known = (
        firsts.select("print", F.col("_first").alias("node"))
        .join(groups, "node", "left")
        .join(degrees.withColumnRenamed("_row", "node"), "node", "left")
        .select("print", F.coalesce("component", "node").alias("_class"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    members = checkpointed(signed.select("doc_id", "_row", "print").join(known, "print").drop("print"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    classes = checkpointed(
        members.groupBy("_class").agg(
            F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"), F.min_by("_row", order).alias("_keeper")
        )
    )
    idf.destroy()  # all that needed it is stored
    return members.join(classes, "_class")


def _classed(rows: DataFrame, groups: DataFrame, node: str = "node", name: str = "_class") -> DataFrame:
    """``rows`` with the class of the text that ``node`` names; a text without links is its own."""
    found = rows.join(groups.withColumnRenamed("node", node), node, "left")
    return found.withColumn(name, F.coalesce("component", node)).drop("component")


def _links_across(met: DataFrame, groups: DataFrame, texts: DataFrame, idf: Broadcast, threshold: float, width: int) -> DataFrame:
    """Links between classes that meet in a band but not through its first text.

    ``met`` has a row for each text and band, without the first texts. Those
    outside the first text's class are compared with all others of the band, in
    blocks, so a crowded band is the work of many tasks. Of the links between
    two classes that a block finds, one is returned.
    """
    crowd = checkpointed(
        _classed(_classed(met, groups, "_row"), groups, "_leader", "_main").select("key", "_row", "size", "_class", (F.col("_class") != F.col("_main")).alias("out"))
    )
    blocks = lambda rows: F.ceil(F.greatest(F.sum(rows) / BLOCK_TEXTS, F.sum(rows * F.col("size")) / BLOCK_SHINGLES))
    bands = crowd.groupBy("key").agg(blocks(F.col("out").cast("long")).alias("_lefts"), blocks(F.lit(1)).alias("_rights"), F.count(F.lit(1)).alias("n"))
    crowd = crowd.join(bands.where("_lefts > 0 and n > 1"), "key")
    own = lambda n: F.pmod(F.xxhash64("_row"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = crowd.where("out").select("key", "_row", "_class", "out", F.lit(True).alias("_is_left"), own("_lefts").alias("_i"), each("_rights").alias("_j"))
    right = crowd.select("key", "_row", "_class", "out", F.lit(False).alias("_is_left"), each("_lefts").alias("_i"), own("_rights").alias("_j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        shingles, root, found = Shingler(width), {}, []

        def top(c: int) -> int:
            while c in root:
                c = root[c]
            return c

        lefts, rights = block[block["_is_left"]], block[~block["_is_left"]]
        if len(lefts) and len(rights):
            sets = {row: weighted(shingles(text), idf.value) for row, text in block.drop_duplicates("_row")[["_row", "text"]].itertuples(index=False)}
            rows, classes = rights["_row"].tolist(), rights["_class"].tolist()
            hits = alike([sets[r] for r in lefts["_row"]], [sets[r] for r in rows], threshold)
            for row, own, places in zip(lefts["_row"], lefts["_class"], hits):
                for i in places.tolist():
                    a, b = top(own), top(classes[i])
                    if a != b:
                        root[max(a, b)] = min(a, b)
                        found.append((row, rows[i], own, classes[i]))
        return pd.DataFrame(found, columns=["_row", "_leader", "_class", "_other_class"], dtype="int64")

    sides = left.unionAll(right).join(texts, "_row")
    return checkpointed(
        sides.groupBy("key", "_i", "_j").applyInPandas(compare, "_row long, _leader long, _class long, _other_class long").distinct()
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with one document of each class of near-copies: the one with the smallest doc_id, once."""
    classes = _classes(docs.select("doc_id", "text"), threshold, width)
    stay = classes.where("_row = _keeper").select("_row").distinct()
    docs, restored = set_aside(docs, ["doc_id", "text"])
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(stay, "_row", "left_semi")
    return restored(rows.dropDuplicates(["_row"]))
