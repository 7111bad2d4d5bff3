"""Score documents for toxicity with a support vector machine on a subsequence string kernel.

The kernel compares words by the letters they share in order, with gaps, so an
insult keeps its likeness when characters are put into it, when look-alike
digits replace letters, or when it is inflected. Letters that stand apart are
read as one word too. Landmark words (the Nyström method) turn the kernel into a
short feature vector for each distinct word.
"""

from __future__ import annotations

import pickle
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = 32  # 0: none, 1 to 26: letters, 27: other letters, 28: digits, 29 and 30: the start and the end of a word
CODE_OF = np.zeros(129, dtype=np.int32)
CODE_OF[97:123], CODE_OF[48:58], CODE_OF[[128, ord("^"), ord("`")]] = range(1, 27), 28, (27, 29, 30)
LOOKALIKES = str.maketrans("013457@$€|", "oieastasei")
DECAY = 0.5  # weight of each skipped character
#: Offsets of the second and third letter of a subsequence from its first.
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
_MARKS = re.compile(r"[\W_]+")
_SPELLED = re.compile(r"(?<!\S)(?:\S\s{1,3}){2,40}\S(?!\S)")
#: A landmark counts as an insult beyond doubt from this share of the toxic texts on, if it stands in so few others.
SURE, ELSEWHERE = 0.05, 0.1
LIKENESS = 0.55  # to such an insult, which a disguised one has at least


def fold(word: str) -> str:
    """A word as the kernel reads it: letters without accents or marks between them, look-alikes replaced."""
    if not (word.isascii() and word.isalpha()):
        if not word.isdecimal():
            word = word.translate(LOOKALIKES)
        if not word.isascii():
            word = unicodedata.normalize("NFKD", word)
        word = _MARKS.sub("", "".join(c for c in word if not unicodedata.combining(c)))
    return word.lower()


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character codes of all words, each between marks and followed by zeros, and where each begins."""
    pad = "\0" * 6
    raw = np.frombuffer("".join("^" + w + "`" + pad for w in words).encode("utf-32-le"), dtype="<u4")
    codes = CODE_OF[np.minimum(raw, 128)]
    starts = np.concatenate([[0], np.cumsum([len(w) + 8 for w in words])[:-1]])
    return codes, starts


def _sums(words: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the weighted sum of ``table``'s rows over its subsequences of three letters, and its number of them."""
    codes, starts = _codes(words)
    n, padded = len(codes), np.concatenate([codes, np.zeros(6, dtype=np.int32)])
    total, part, norm = np.zeros((n, table.shape[1]), dtype=np.float32), np.empty((n, table.shape[1]), dtype=np.float32), np.zeros(n, dtype=np.float32)
    for i, j in GAPS:
        second, third = padded[i : i + n], padded[j : j + n]
        real = (codes > 0) & (second > 0) & (third > 0)
        weight = np.float32(DECAY ** (j - 2))
        # Row 0 of the table is empty: no subsequence begins with "none".
        np.take(table, np.where(real, (codes * CODES + second) * CODES + third, 0), axis=0, out=part, mode="clip")
        part *= weight
        total += part
        norm += weight * weight * real
    return np.add.reduceat(total, starts), np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1e-9))


def _profile(words: list[str]) -> np.ndarray:
    """The table whose column k holds the normalised subsequence weights of word k."""
    table = np.zeros((CODES**3, len(words)), dtype=np.float32)
    for k, word in enumerate(words):
        codes = np.concatenate([_codes([word])[0], np.zeros(6, dtype=np.int32)])
        for i, j in GAPS:
            a, b, c = codes[:-6], codes[i : len(codes) - 6 + i], codes[j : len(codes) - 6 + j]
            real = (a > 0) & (b > 0) & (c > 0)
            np.add.at(table[:, k], ((a * CODES + b) * CODES + c)[real], np.float32(DECAY ** (j - 2)))
    return table / np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-9)


@dataclass
class Model:
    """Scores words, and documents by their most toxic sentence, which is one that holds their most toxic word."""

    table: np.ndarray  # subsequences x landmarks
    weights: np.ndarray  # of each landmark's kernel value
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    sharpness: float = 4.0
    #: By landmark: the likeness from which on a word counts as that insult in disguise, and the margin it then has.
    limits: np.ndarray | None = None
    own: np.ndarray | None = None

    def likeness(self, words: list[str]) -> np.ndarray:
        """The normalised string kernel, from 0 to 1, of words and landmarks."""
        sums, norms = _sums(words, self.table)
        return np.minimum(sums / norms[:, None], 1)

    def kernel(self, words: list[str]) -> np.ndarray:
        return np.exp(self.sharpness * (self.likeness(words) - 1))

    def margins(self, words: list[str], block: int = 128) -> np.ndarray:
        parts = []
        for i in range(0, len(words), block):
            alike = self.likeness(words[i : i + block])
            part = np.exp(self.sharpness * (alike - 1)) @ self.weights + self.bias
            if self.limits is not None:
                part = np.maximum(part, np.where(alike >= self.limits, self.own, -np.inf).max(axis=1))
            parts.append(part)
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 20.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last value is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    loss = lambda w: w @ ridge @ w / 2 + c * (weight * np.maximum(0, 1 - y * (x @ w)) ** 2).sum() / 2
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a, t, b = x[inside], y[inside], weight[inside]
        grad = ridge @ w - c * (a * (b * (t - a @ w))[:, None]).sum(axis=0)
        step = np.linalg.solve(ridge + c * (a * b[:, None]).T @ a, grad)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-4:
            size /= 2
        w = w - size * step
        if np.abs(step).max() * size < 1e-6:
            break
    return w[:-1], float(w[-1])


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, and those spelled out with spaces between their letters."""
    words = set((text or "").split())
    if sum(len(w) == 1 for w in words) > 2:
        words.update("".join(run.split()) for run in _SPELLED.findall(text))
    return words


def fit(texts: list[str | None], labels: list[int], landmarks: int = 96, max_words: int = 60_000, rounds: int = 4) -> Model:
    """Learn from whole texts with labels 1 (toxic) and 0.

    A toxic text has at least one toxic sentence, and that has at least one
    insult; which, is learned: each round takes the likeliest word of each toxic
    text as an example of insults, and the likeliest words of the others as
    examples of what isn't.
    """
    labels = np.asarray(labels)
    bags = [sorted({fold(w) for w in words_of(t)} - {""}) for t in texts]
    if {bool(y) for bag, y in zip(bags, labels) if bag} != {True, False}:
        share = float(labels.mean()) if len(labels) else 0.0
        return Model(_profile(["a"]), np.zeros(1), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    seen = pd.Series([w for bag in bags for w in bag]).value_counts()
    toxic = pd.Series([w for bag, y in zip(bags, labels) if y for w in bag]).value_counts().reindex(seen.index).fillna(0)
    share = labels.mean()
    # How far a word's number of toxic texts is above what chance would give, in standard deviations.
    excess = (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    telling = excess.sort_values(ascending=False, kind="stable")
    chosen = list(dict.fromkeys([*telling.index[: landmarks * 3 // 4], *seen.index[: landmarks // 4]]))
    model = Model(_profile(chosen), np.zeros(len(chosen)), 0.0)
    square = model.kernel(chosen)
    values, vectors = np.linalg.eigh((square + square.T) / 2 + 1e-4 * np.eye(len(chosen)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-4))  # kernel values to Nyström features

    # The words that may decide: the most telling, and a share of all others.
    rest = sorted(telling.index[max_words // 2 :], key=lambda w: zlib.crc32(w.encode()))
    vocabulary = [*telling.index[: max_words // 2], *rest[: max_words // 2]]
    place = {w: i for i, w in enumerate(vocabulary)}
    features = np.vstack([model.kernel(vocabulary[i : i + 128]) @ whiten for i in range(0, len(vocabulary), 128)]).astype(np.float32)
    score = telling.reindex(vocabulary).to_numpy()
    known = [np.array([place[w] for w in bag if w in place], dtype=np.int64) for bag in bags]
    for _ in range(rounds):
        insults = [k[np.argmax(score[k])] for k, y in zip(known, labels) if y and len(k)]
        others = [i for k, y in zip(known, labels) if not y and len(k) for i in k[np.argsort(-score[k])[:6]]]
        good, n_good = np.unique(others, return_counts=True)
        bad, n_bad = np.unique(insults, return_counts=True)
        x = features[np.concatenate([bad, good])]
        y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
        weight = np.concatenate([n_bad / n_bad.sum(), n_good / n_good.sum()]) * min(len(insults), len(others))
        w, model.bias = _svm(x, y, weight)
        score = features @ w + model.bias
    model.weights = whiten @ w
    # No clean word of the sample is as like an insult as a disguised one has to be.
    sure = (toxic[chosen] >= max(3, SURE * labels.sum())) & (seen[chosen] - toxic[chosen] <= ELSEWHERE * seen[chosen])
    clean = seen.index[toxic < seen].tolist()
    nearest = np.max([model.likeness(clean[i : i + 128]).max(axis=0) for i in range(0, len(clean), 128)], axis=0, initial=0)
    if sure.any():
        model.own = np.full(len(chosen), model.margins(chosen)[sure].max())
        model.limits = np.where(sure, np.maximum(nearest + 0.02, LIKENESS), 2.0).astype(np.float32)
    best = np.array([score[k].max() if len(k) else model.bias - 1 for k in known])
    model.slope, model.shift = _calibrate(best, labels)
    return model


def _calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - labels) + 0.1 * (w - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), grad)
        w = w - np.clip(step, -1, 1)
    return float(max(w[0], 0.1)), float(w[1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> Model:
    """Fit a model on about ``per_label`` labelled documents of each label, drawn by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are left out, and a
    document labelled both ways is toxic). One task fits the model, and
    ``per_label`` bounds the texts it holds. An empty sample gives a model that
    finds nothing toxic.
    """
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("_toxic")).where(F.col("_toxic").isin(0, 1))
    sizes = {r["_toxic"]: r["n"] for r in labels.groupBy("_toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = [(F.col("_toxic") == y) & (place < per_label / n) for y, n in sizes.items()]
    if not drawn:
        return fit([], [])
    drawn = labels.where(drawn[0] if len(drawn) == 1 else drawn[0] | drawn[1])
    # Its ids are few, so Spark sends them to the texts instead of shuffling these.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        return pd.DataFrame({"model": [pickle.dumps(vars(fit(rows["text"].tolist(), rows["_toxic"].tolist())))]})

    found = sample.groupBy().applyInPandas(fitted, "model binary").collect()
    return Model(**pickle.loads(found[0]["model"])) if found else fit([], [])


def score(docs: DataFrame, model: Model, cache_words: int = 500_000) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is toxic.

    Only the text counts. A null or empty text gets the score of a text without
    any telling word. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, margin = shared.value, {}
        for batch in batches:
            out = []
            for start in range(0, len(batch), 256):
                bags = [words_of(text) for text in batch.iloc[start : start + 256]]
                if len(margin) > cache_words:
                    margin.clear()
                new = sorted(set().union(*bags) - margin.keys())
                folded = [fold(w) for w in new]
                distinct = sorted(set(folded) - {""})
                known = dict(zip(distinct, model.margins(distinct).tolist()))
                margin.update((w, known.get(f, model.bias - 1)) for w, f in zip(new, folded))
                out += [max(map(margin.__getitem__, bag), default=model.bias - 1) for bag in bags]
            yield pd.Series(model.probability(np.array(out, dtype=float)))

    return docs.withColumn("score", scored("text"))
