"""Conversion of small hand-made ARC files to WARC and back."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from chartprep.llm import arc

V1 = b"1 0 Org\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc_file(version: bytes, records: list[tuple[str, str, bytes]]) -> bytes:
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(version) + version + b"\n"
    for url, date, body in records:
        extra = b" 200 - - 0 x.arc" if version == V2 else b""
        out += f"{url} 192.0.2.7 {date} text/html".encode() + extra + b" %d\n" % len(body) + body + b"\n"
    return out


def test_archives_round_trip(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    large, tricky = b"\xff\x00" * 800, b"WARC/1.0\r\n\r\n\r\nhttp://x 1.2.3.4 5 t 6\n\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(arc_file(V1, [("http://a/x y", "20010203040506", http + large), ("dns:a", "20010203040507", b"plain"), ("http://a/2", "20010203040508", http)]))
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(arc_file(V2, [("http://b/", "20020203040506", http + large), ("http://c/", "20010203040509", http + large), ("http://d/", "20010203040510", http + tricky)])))
    (tmp_path / "arc/empty.arc").write_bytes(b"")
    arc.convert_arcs(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.url: r for r in arc.read_warcs(spark, str(tmp_path / "warc")).collect()}
    assert {u: r.type for u, r in got.items()} == {"http://a/x y": "revisit", "dns:a": "resource", "http://a/2": "response", "http://b/": "response", "http://c/": "revisit", "http://d/": "response"}
    assert bytes(got["http://b/"].payload) == large and bytes(got["http://d/"].payload) == tricky and bytes(got["http://a/2"].payload) == b""
    assert got["http://a/x y"].refers_to == got["http://c/"].refers_to == got["http://b/"].id
    assert got["http://c/"].payload is None and bytes(got["http://c/"].head) == http
    assert got["http://c/"].payload_digest == hashlib.sha1(large).hexdigest()
    assert got["http://a/x y"].date == "2001-02-03T04:05:06Z"
    assert len({r.id for r in got.values()}) == 6


@pytest.mark.parametrize("data", [b"no header\n", b"http://a 1.1.1.1 20010101 text/html 50\nshort"])
def test_damaged_archives_raise(data):
    with pytest.raises(ValueError):
        list(arc.arc_captures(data))
