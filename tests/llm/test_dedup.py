"""Dedup operators against brute force, on texts made up for the tests."""

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from tidemark.llm.exact_duplicates import build_hash, build_index, exact_duplicates, slots
from tidemark.llm.near_duplicates import (
    BANDS,
    COUNTERS,
    Shingler,
    band_keys,
    document_frequencies,
    drop_near_duplicates,
    idf_table,
    near_duplicates,
    signatures,
    weighted,
)
from tidemark.llm.repeated_lines import drop_repeated_lines, line_key
from tidemark.llm.shared_passages import drop_shared_passages, shared_passages


def _words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), dtype=np.uint8)
    sizes, bits = build_hash(digests)
    assert sorted(slots(digests, sizes, bits)) == list(range(5000))


def test_exact_duplicates(spark, table, odd):
    rows = odd + [(i, f"text {i % 7}", "s") for i in range(100, 400)]
    want, groups = Counter(), defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    for i, t, _ in rows:
        known = [x for x in groups[t or ""] if x is not None]
        best = max(known) if known else None
        want[i, best, len(groups[t or ""]), i == best, hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(table(rows)).collect())) == want
    assert exact_duplicates(table([])).count() == 0


def test_exact_duplicates_against_a_history(table):
    history = build_index(table([(1, "old", "s"), (2, "old", "s"), (3, "other", "s")]))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table([(9, "old", "s"), (10, "new", "s"), (11, "new", "s")]), history).collect()}
    assert got == {9: (2, 3, False), 10: (11, 2, False), 11: (11, 2, True)}


def test_repeated_lines(table, odd):
    rng = random.Random(4)
    shared = [" Cookie NOTICE", "cookie notice\r", "Menu", ""]
    rows = odd + [(100 + i, "\n".join(rng.choice([*shared, f"line {rng.randint(0, 200)}"]) for _ in range(rng.randint(1, 9))), "s") for i in range(80)]
    counts = Counter(k for _, t, _ in rows for k in {line_key(x) for x in (t or "").encode().split(b"\n")})
    want = Counter()
    for i, t, _ in rows:
        lines = (t or "").encode().split(b"\n")
        kept = [x for x in lines if not line_key(x) or counts[line_key(x)] < 10]
        want[i, b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)] += 1
    got = drop_repeated_lines(table(rows), min_docs=10)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert got.columns[:7] == table([]).columns
    assert drop_repeated_lines(table([])).count() == 0


def test_repeated_lines_keep_the_first(table):
    rows = [(i, f"own {i}\nshared\nshared", "s") for i in (3, 1, 2)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(rows), min_docs=2, keep_first=True).collect()}
    assert got == {1: "own 1\nshared", 2: "own 2", 3: "own 3"}


def test_near_duplicates(table, odd):
    rng, rows, want = random.Random(8), [], {}
    for group in range(12):
        words = _words(rng, 200)
        for copy in range(1 if group < 4 else 5):
            edited = list(words)
            if copy:
                edited[rng.randrange(200)] = f"edit{copy}"
            rows.append((1000 + 10 * group + copy, " ".join(edited), "s"))
            want[rows[-1][0]] = 1000 + 10 * group
    found = near_duplicates(table(odd + rows)).collect()
    assert len(found) == len(odd) + len(rows)
    got = {r.doc_id: r.class_id for r in found}
    assert {i: got[i] for i in want} == want
    assert got[1] == got[2] == got[3] == got[5] == 1 and got[4] == got[6] == 4 and got[8] == 8
    kept = sorted(r.doc_id for r in drop_near_duplicates(table(rows + rows[:3]), 0.8).collect())
    assert kept == sorted(set(want.values()))
    assert near_duplicates(table([])).count() == 0


def test_shared_passages(table, odd):
    rng = random.Random(2)
    passage = " ".join(_words(rng, 70))
    rows = [(i, " ".join(_words(rng, 60 + i)), "s") for i in range(100, 130)]
    rows += [(i, f"{' '.join(_words(rng, i % 9))} {passage} {' '.join(_words(rng, 50))}", "s") for i in range(200, 212)]
    # Phrases of seven words from many texts, one after the other, are no shared passage.
    rows.append((300, " ".join(" ".join(t.split()[7:14]) for _, t, _ in rows[:30]), "s"))
    found = shared_passages(table(odd + rows)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i, 200) for i in range(201, 212)}
    left = {r.doc_id: r.text for r in drop_shared_passages(table(odd + rows)).collect()}
    assert passage in left[200] and all(len(left[i]) < len(dict((a, b) for a, b, _ in rows)[i]) - 250 for i in range(201, 212))
    assert left[1] is None and shared_passages(table([])).count() == 0


def test_unrelated_long_texts_share_no_samples():
    values = np.random.default_rng(5).integers(0, 1 << 63, 1_200_000, dtype=np.uint64)
    samples = signatures(values, np.full(len(values), 2, dtype=np.float32), np.arange(0, len(values), 300_000))
    assert all(len(set(column)) == 4 for column in samples.T)


def test_large_family_of_edited_copies(table):
    rng = random.Random(12)
    template, rows = _words(rng, 150), []
    for i in range(1000):
        words = list(template)
        for place in rng.sample(range(150), rng.randint(1, 4)):
            words[place] = f"edit{i}x{place}"
        rows.append((i, " ".join(words), "s"))
    docs = table(rows)
    idf = idf_table(*document_frequencies(docs, 5))
    sets = [weighted(Shingler(5)(text), idf) for _, text, _ in rows]
    places = {v: k for k, v in enumerate(sorted({v for values, _ in sets for v in values.tolist()}))}
    has, weight = np.zeros((2, 1000, len(places)), dtype=np.float32)
    for i, (values, weights) in enumerate(sets):
        at = [places[v] for v in values.tolist()]
        has[i, at], weight[i, at] = 1, weights
    share = lambda both, own: both / (own[:, None] + own - both)
    linked = np.maximum(share(has @ has.T, has.sum(axis=1)), share(has @ weight.T, weight.sum(axis=1))) >= 0.8
    # Only texts that share a band are compared.
    starts = np.cumsum([0, *[len(values) for values, _ in sets[:-1]]])
    keys = band_keys(signatures(*map(np.concatenate, zip(*sets)), starts))[:, :BANDS]
    linked &= (keys[:, None] == keys[None]).any(axis=2)
    want = np.arange(1000)
    while (lower := np.where(linked, want, 1000).min(axis=1)).tolist() != want.tolist():
        want = lower
    assert 1 < len(set(want.tolist())) < 900
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(1000)] == want.tolist()


def test_weights_take_little_more_memory_than_their_table():
    counters = np.random.default_rng(3).integers(0, 500, COUNTERS).astype(np.float32)
    tracemalloc.start()
    weights = idf_table(counters, 1000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.min() >= 1 and weights.max() <= 2
    assert most < 2.5 * weights.nbytes
