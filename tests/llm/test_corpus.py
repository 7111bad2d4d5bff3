"""Mixing, packing, token files, pseudonyms, toxicity and vector search, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import toxicity
from tidemark.llm.mixing import mix, mix_report, permute
from tidemark.llm.nearest import top_k
from tidemark.llm.packing import choose_cuts, pack
from tidemark.llm.pseudonyms import luhn, permute as permute_number, pseudonymize, replace
from tidemark.llm.token_files import Boundaries, read_token_files, write_token_files
from tidemark.llm.tokens import Encoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_pieces_equals_whole_texts(tokenizer, name):
    rng, encoder = random.Random(1), Encoder(tokenizer(name))
    parts = [" ", "\n", "a", "B", ".", ",", "'s", "9", "é", "é", "  ", "\t", " ", "\x1c", "İ", "Σ", "ς", "中", "!", "<|endoftext|>", "\0", "word"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_mix_meets_targets(table, odd):
    rng = random.Random(3)
    rows = odd + [(i, "w " * rng.randint(0, 3000), rng.choice(["a", "b", "b", "b", None])) for i in range(100, 300)]
    found = mix_report(table(rows), block=256, per_shard=16).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    source = defaultdict(set)
    for i, t, s in rows:
        source[i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))].add(s)
    taken, target = Counter(), {}
    for r in found:
        (s,) = source[r.doc_id, r["size"]]
        taken[s] += r.taken
        target[s] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in found)) < 1
    mixed = mix(table(rows), block=256, per_shard=16)
    assert mixed.columns == table([]).columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == +taken
    assert mix_report(table([])).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permute(np.arange(size), size, 5)) == list(range(size))
        assert sorted(permute_number(i, size, b"k", "x") for i in range(size)) == list(range(size))


def _cost(cuts, penalty, length):
    sizes = np.diff(cuts)
    return sum(0 if n & (n - 1) == 0 else length - n for n in sizes.tolist()) + sum(penalty[c] for c in cuts[1:])


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(60):
        places = [0, *sorted(rng.sample(range(1, 40), 9))]
        places = [p for i, p in enumerate(places) if i == 0 or p - places[i - 1] <= 16]
        if any(b - a > 16 for a, b in zip(places, places[1:])):
            continue
        penalty = {p: rng.choice([0.0, 1.0, 3.0]) for p in places}
        ways = []
        for mask in range(1 << max(0, len(places) - 2)):
            cuts = [places[0], *[p for i, p in enumerate(places[1:-1]) if mask >> i & 1], places[-1]]
            if max(np.diff(cuts), default=0) <= 16:
                ways.append(_cost(cuts, penalty, 16))
        assert _cost(choose_cuts(places, [penalty[p] for p in places], 16), penalty, 16) == min(ways)


def test_packing_keeps_every_token(table, odd, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    pieces = pack(table(odd), path, end_id=1, length=256, with_ids=True).collect()
    encoder = Encoder(path)
    want = Counter((i, encoder.whole(t or "") + b"\x01\0\0\0") for i, t, _ in odd)
    parts = defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.ids_crc32 == zlib.crc32(p.ids)
        parts[p.doc_id, p.doc_tokens].append(p)
    for (doc_id, tokens), own in parts.items():
        copies = sum(p.length for p in own) // tokens
        ids = b"".join(bytes(p.ids) for p in sorted(own, key=lambda p: p.start)) if copies == 1 else bytes(own[0].ids)
        assert want[doc_id, ids] == copies
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 256


def test_boundaries_are_found():
    for n, top in [(1, 1), (5, 5), (1000, 10**6), (700, 700), (300, 10**9)]:
        values = np.sort(np.random.default_rng(n).integers(1, top + 1, n))
        assert (Boundaries.encode(values).select(np.arange(n)) == values).all()


def test_token_files_round_trip(spark, table, odd, workdir, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    write_token_files(table(odd), f"{workdir}/files", path, end_id=2, block_ids=50)
    rows = read_token_files(spark, f"{workdir}/files", with_ids=True).orderBy("start").collect()
    encoder, start = Encoder(path), 0
    assert [r.doc_id for r in rows] == sorted((i for i, _, _ in odd), key=lambda i: (i is not None, i))
    for r in rows:
        assert (r.start, r.ids_crc32, len(r.ids)) == (start, zlib.crc32(r.ids), 4 * r.n_tokens)
        start += r.n_tokens
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((i, encoder.whole(t or "") + b"\x02\0\0\0") for i, t, _ in odd)


def test_pseudonyms(table, odd):
    # Made-up personal data.
    text = "mail a.b9@mail.example.com, card 4111 1111 1111 1111 or 4111111111111111, +1 (017) 555-7713, 10.2.3.4, born 2024-02-29."
    new, found = replace(text, b"key")
    assert found == 6 and re.sub(r"\d", "0", new)[:5] == "mail " and not any(x in new for x in ("a.b9", "1111 1111", "555-7713", "10.2.3.4", "2024-02-29"))
    spaced, plain = re.search(r"card ([\d ]{19}) or (\d{16})", new).groups()
    assert spaced.replace(" ", "") == plain and luhn(plain)
    clean = "In 2024 we sold 1234567 units at 3.14159265358979 each, 99/99/2020, 300.1.1.1."
    assert replace(clean, b"key") == (clean, 0)
    got = pseudonymize(table(odd), b"key")
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter((i, t) for i, t, _ in odd)


def test_toxicity_tolerates_gaps(table, odd):
    # Made-up sentences; "zorgluk" and "mibbef" stand for insults.
    rng = random.Random(6)
    plain = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    sentence = lambda *more: " ".join(rng.sample([*rng.sample(plain, 30), *more], 30 + len(more))) + "."
    texts = [sentence(rng.choice(["zorgluk", "mibbef"])) if i % 3 == 0 else sentence() for i in range(300)]
    model = toxicity.fit(texts, [int(i % 3 == 0) for i in range(300)])
    rows = [(i, sentence(w), "s") for i, w in enumerate(["zorgluk", "zor-gluk", "z0rgluk", "zorxgluk", "mibbefs", "MIBBEF!"] * 5, 1000)]
    rows += [(i, sentence(), "s") for i in range(2000, 2060)]
    got = {r.doc_id: r.score for r in toxicity.score(table(rows + odd), model).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i < 2000) for i, _, _ in rows]
    assert np.mean(right) >= 0.95
    assert 0 <= toxicity.fit([], []).probability(np.zeros(1))[0] <= 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.integers(-3, 4, (300, 6)) / 3)]
    rows += [(400, None), (420, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (440, [float("nan")] * 6), (460, [float("inf")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in rows[:300]}
    want = []
    for q in range(0, 300, 20):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, top_k(frame, F.col("vec_id") % 20 == 0).collect())) == want
    assert top_k(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
