"""Identity clusters against a plain-Python union-find over the same rules."""

import re
import unicodedata

import pytest

from tidemark.functions.categories import ALLOWED
from tidemark.plans import jobs
from tidemark.sources.tables import read_source

COUNTRIES = {v.lower(): v for v in ALLOWED["customers"]["country"]}


def _email(e):
    if e is None:
        return None
    e = e.strip(" ").lower()
    return e if re.fullmatch(r"[^@]+@[^@]+", e) else None


def _name(n):
    if n is None:
        return None
    n = " ".join(p for p in unicodedata.normalize("NFC", n).strip(" ").split(" ") if p).casefold()
    return n or None


def _country(c):
    return None if c is None else COUNTRIES.get(c.strip(" ").lower())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, scale):
    sf = f"{data_dir}/{scale}"
    latest = {}
    for r in read_source(spark, sf, "customers").collect():
        cur = latest.get(r.customer_id)
        if cur is None or r.landed_at > cur.landed_at:
            latest[r.customer_id] = r
    parent = {i: i for i in latest}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for cid, r in latest.items():
        e, n, c = _email(r.email), _name(r.customer_name), _country(r.country)
        if e:
            groups.setdefault(("e", e), []).append(cid)
        if n and c:
            groups.setdefault(("n", c, n), []).append(cid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    clusters = {}
    for cid in latest:
        clusters.setdefault(find(cid), []).append(cid)
    want = {cid: (min(ms), len(ms)) for ms in clusters.values() for cid in ms}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, sf).collect()}
    assert got == want
