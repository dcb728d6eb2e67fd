"""Near-copies of vectors against all pairs, and records derived from made-up web responses."""

from __future__ import annotations

import gzip
import time

import numpy as np
import pytest

from playmart.llm import embedding_dedup, warc


@pytest.mark.parametrize("tile", [2048, 20])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(12, 16))
    vectors = [(c + rnd.normal(0, 0.04, 16)).tolist() for c in centres for _ in range(12)] + [centres[0].tolist()] * 5
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    labels = [i % 2 if i % 9 else None for i in range(len(vectors))]
    df = spark.createDataFrame([(i, v, k, 1) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int, links int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(df).collect()}
    usable = [i for i, v in enumerate(vectors[:149]) if labels[i] is not None]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    near = {i: [j for j in usable if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98] for i in usable}
    group = {i: i for i in range(len(vectors))}
    for _ in usable:
        group |= {i: min([group[i], *(group[j] for j in near[i])]) for i in usable}
    assert {i: r.n_links for i, r in got.items()} == {i: len(near.get(i, ())) for i in range(len(vectors))}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert embedding_dedup.near_vectors(df.where("vec_id < 0")).count() == 0


def response(http: bytes, kind: str = "response", name: str = "<urn:uuid:1>") -> bytes:
    """A made-up archive record."""
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: http://example.com/\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n"


def test_all_members_of_a_compressed_body_are_read():
    headers = {"Content-Encoding": "gzip"}
    members = gzip.compress(b"one, ") + gzip.compress(b"two, ") + gzip.compress(b"three")
    assert warc.payload(headers, members) == b"one, two, three"
    assert warc.payload(headers, members + b"\0\0") == b"one, two, three"
    assert warc.payload(headers, b"plain") == b"plain"


def test_derived_records_refer_to_their_response(spark):
    page = "<html><title>A &amp; B</title><script>var t='</p>';</script><p title='a>b'>Grüße <b>an</b> alle</p><!-- x --><p>Ende".encode("latin-1")
    packed = gzip.compress(page)
    chunked = b"%x\r\n" % len(packed) + packed + b"\r\n0\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked
    records = [response(http), response(b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89", name="<urn:uuid:2>"), response(b"", "request"), None, b"", b"junk"]
    rows = warc.derivatives(spark.createDataFrame([(r, "x") for r in records], "record binary, text string")).collect()
    assert sorted((r.source_id, r.record_type) for r in rows) == [("<urn:uuid:1>", "conversion"), ("<urn:uuid:1>", "metadata"), ("<urn:uuid:2>", "metadata")]
    text = next(r for r in rows if r.record_type == "conversion")
    assert text.text == "A & B\nGrüße an alle\nEnde"
    first, headers, block = warc.split_headers(bytes(text.record))
    assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and headers["WARC-Target-URI"] == "http://example.com/"
    assert block[: int(headers["Content-Length"])].decode() == text.text
    assert headers["WARC-Block-Digest"] == warc.digest(text.text.encode()) and headers["WARC-Payload-Digest"] == warc.digest(chunked)
    about = next(r for r in rows if r.record_type == "metadata" and r.source_id == "<urn:uuid:1>")
    assert headers["WARC-Concurrent-To"] == about.record_id and b"title: A & B" in bytes(about.record)


@pytest.mark.parametrize("part", ["<b ", "<title ", "<title>", "<b '", "<!-- ", "<a href=\"x' ", "</script", "\"<p'"])
def test_damaged_pages_take_one_pass(part):
    page = "<p>start</p>" + part * (1_000_000 // len(part))
    started = time.monotonic()
    assert warc.plain_text(page)[0].startswith("start")
    assert time.monotonic() - started < 10


def test_quotes_in_tags_and_repeated_headers():
    assert warc.plain_text("<p title='a>b'>one</p><i>t</i>wo < 3 <p x=\"1>three") == ("one\ntwo < 3\nthree", None)
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nContent-Type: text/html\r\n\r\n<title>T</title>"
    about = bytes(next(r["record"] for r in warc.derive(response(http)) if r["record_type"] == "metadata")).decode()
    assert "http-header-set-cookie: a=1\r\nhttp-header-set-cookie: b=2\r\n" in about and "title: T\r\n" in about
