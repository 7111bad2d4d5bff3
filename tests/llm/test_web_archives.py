"""Conversion of ARC archives that the tests write, byte for byte."""

import gzip
import os

import pytest

from tidemark.llm.web_archives import convert_arc, read_arc, read_warc, sha1_base32

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
HEAD = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"


def _arc(path, version, docs):
    """An ARC file with one gzip member for each record, from (url, date, type, block) documents."""
    about = str(version).encode() + b" 0 Test\n" + (V1 if version == 1 else V2) + b"\n"
    more = b"" if version == 1 else b"200 - - 0 x.arc "
    line = lambda url, date, kind, block: b"%s 192.0.2.7 %s %s %s%d\n" % (url, date, kind, more, len(block)) + block + b"\n"
    with open(path, "wb") as out:
        for doc in [(b"filedesc://x.arc", b"20010101000000", b"text/plain", about), *docs]:
            out.write(gzip.compress(line(*doc)))


@pytest.fixture()
def archives(spark, tmp_path):
    os.mkdir(tmp_path / "arc")
    def convert(least_bytes=0):
        root = f"file:{tmp_path}"
        return convert_arc(spark, f"{root}/arc", f"{root}/warc", f"{root}/scratch", least_bytes)
    return tmp_path / "arc", convert


#: Payloads that look like record borders, aren't UTF-8, are empty, or repeat.
PAYLOADS = [b"plain", b"", b"a\r\n\r\nWARC/1.0\r\n\r\nb\n\nhttp://x 1 2 3 4\n", "Grüße".encode("latin-1") + b"\0\xff", b"plain", b"\n\r\n", b"x" * 3_000_000, b""]


def test_both_versions_keep_every_byte(spark, archives):
    folder, convert = archives
    docs = [(b"http://h/a b?%d" % i, b"2001020304%02d%02d" % (i, i), b"text/html", HEAD + p) for i, p in enumerate(PAYLOADS)]
    _arc(folder / "one.arc.gz", 1, docs[:4])
    _arc(folder / "two.arc.gz", 2, docs[4:] + [(b"dns:h", b"20010101000000", b"text/dns", b"h. 1 IN A 192.0.2.7")])
    got = {r.url: r for r in read_warc(spark, convert(), with_payload=True).collect()}
    assert len(got) == len(PAYLOADS) + 1 and got["dns:h"].record_type == "resource"
    for i, payload in enumerate(PAYLOADS):
        r, first = got[f"http://h/a b?{i}"], PAYLOADS.index(payload)
        assert r.payload_digest == sha1_base32(payload) and r.date == f"2001-02-03T04:{i:02}:{i:02}Z" and r.head.encode() == HEAD
        if first == i:
            assert (r.record_type, bytes(r.payload), r.payload_bytes, r.refers_to) == ("response", payload, len(payload), None)
        else:
            assert (r.record_type, r.payload, r.refers_to) == ("revisit", None, got[f"http://h/a b?{first}"].record_id)


def test_small_payloads_stay_whole(spark, archives):
    folder, convert = archives
    _arc(folder / "one.arc.gz", 1, [(b"http://h/%d" % i, b"20010203040500", b"text/html", HEAD + b"same") for i in range(3)])
    assert [r.record_type for r in read_warc(spark, convert(5)).collect()] == ["response"] * 3


def test_files_follow_the_warc_form(spark, archives):
    folder, convert = archives
    _arc(folder / "one.arc.gz", 1, [(b"http://h/", b"20010203040506", b"text/html", HEAD + b"hi")])
    convert()
    [name] = [n for n in os.listdir(folder.parent / "warc") if n.endswith(".gz")]
    data = gzip.decompress((folder.parent / "warc" / name).read_bytes())
    assert data.startswith(b"WARC/1.0\r\nWARC-Type: warcinfo\r\n") and data.endswith(HEAD + b"hi\r\n\r\n")
    assert b"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:" in data and b"Content-Length: %d\r\n\r\n" % len(HEAD + b"hi") in data


def test_broken_and_empty_archives(spark, archives):
    folder, convert = archives
    _arc(folder / "empty.arc.gz", 1, [])
    assert read_warc(spark, convert()).collect() == []
    (folder / "cut.arc.gz").write_bytes(gzip.compress(b"http://h/ 192.0.2.7 20010203040506 text/html 100\nshort"))
    with pytest.raises(Exception, match="ends within a record"):
        read_arc(spark, f"file:{folder}").collect()
