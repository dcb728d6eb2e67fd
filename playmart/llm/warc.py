"""Metadata and plain-text records derived from archived web responses.

Input and output are WARC records as bytes, one to a row, so a result can be
written to an archive as it is. Every ``response`` gives a ``metadata`` record,
and a ``conversion`` record with its plain text if the payload is text. Both
refer to the response, keep its address, date and payload digest, and carry a
digest of their own block; the metadata also keeps the HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import bounded

#: Headers of the response that hold for what is derived from it, too.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Payload-Digest", "WARC-Identified-Payload-Type")
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|$)", re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"<(/?[a-zA-Z][a-zA-Z0-9]*|[!?])")
TAG_PART = re.compile(r"""[>"']""")
#: Elements that don't interrupt a line of text.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time u var wbr".split())
FIELDS = "source_id string, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, block_digest string, text string, record binary"


def header_fields(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and headers, repeated ones included."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()]


def split_headers(raw: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (the last of a repeated name) and what follows the blank line."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    first, fields = header_fields(head)
    return first, dict(fields), rest


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def header(headers: dict[str, str], name: str, default: str = "") -> str:
    """A header by name in any case."""
    return next((v for k, v in headers.items() if k.lower() == name.lower()), default)


def unchunked(body: bytes) -> bytes:
    """The body of a response sent in chunks; a damaged one ends where it breaks off."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def inflated(body: bytes) -> bytes:
    """All members of a compressed body, up to a damaged one; a body that is not compressed stays."""
    parts, rest = [], body
    while rest:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data.lstrip(b"\0")
    return b"".join(parts) if parts else body


def payload(headers: dict[str, str], body: bytes) -> bytes:
    """The payload without transfer and content encoding, as far as it can be undone."""
    if "chunked" in header(headers, "Transfer-Encoding").lower():
        body = unchunked(body)
    if header(headers, "Content-Encoding").lower() in ("gzip", "x-gzip", "deflate"):
        return inflated(body)
    return body


def tags(page: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and name (with the slash of a closing tag) of each tag, found in one pass over the page.

    A quoted value may hold ``>``; a quote that is never closed is an ordinary
    character. What is left open at the end of the page is no tag.
    """
    at, last = 0, {quote: page.rfind(quote) for quote in "\"'"}
    while opened := TAG.search(page, at):
        at = opened.end()
        while (part := TAG_PART.search(page, at)) and part[0] != ">":
            at = part.end() if last[part[0]] < part.end() else page.index(part[0], part.end()) + 1
        if not part:
            return
        at = part.end()
        yield opened.start(), at, opened[1].lower()


def plain_text(page: str) -> tuple[str, str | None]:
    """The visible text of an HTML page, one block to a line, and the page's title."""
    shown = HIDDEN.sub(" ", page)
    pieces, at, title, titled = [], 0, None, None
    for start, end, name in tags(shown):
        pieces += [shown[at:start], "" if name.lstrip("/") in INLINE else "\n"]
        if name == "title" and titled is None:
            titled = end
        elif name == "/title" and titled is not None and title is None:
            title = " ".join(html.unescape(shown[titled:start]).split())
        at = end
    lines = (" ".join(line.split()) for line in html.unescape("".join([*pieces, shown[at:]])).split("\n"))
    return "\n".join(line for line in lines if line), title


def written(kind: str, record_id: str, headers: dict[str, str], content_type: str, block: bytes) -> bytes:
    """One WARC record."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", *[f"{k}: {v}" for k, v in headers.items()]]
    lines += [f"WARC-Block-Digest: {digest(block)}", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive(record: bytes) -> list[dict]:
    """The records derived from one; none if it is no response or has no id."""
    version, named, block = split_headers(record)
    source = header(named, "WARC-Record-ID")
    if not version.startswith("WARC/") or header(named, "WARC-Type") != "response" or not source:
        return []
    length = header(named, "Content-Length")
    block = block[: int(length)] if length.isdigit() else block
    status, sent, body = split_headers(block)
    content = payload(sent, body)
    kept = {name: value for name in KEPT if (value := header(named, name))}
    kept.setdefault("WARC-Payload-Digest", digest(body))
    new_id = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"

    media, _, parameters = header(sent, "Content-Type", "application/octet-stream").partition(";")
    media, charset = media.strip().lower(), re.search(r"charset=[\"']?([\w.:-]+)", parameters, re.IGNORECASE)
    text = None
    if media.startswith("text/") or media in ("application/xhtml+xml", "application/xml", "application/json"):
        try:
            text = content.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = content.decode("utf-8", "replace")
    plain, title = plain_text(text) if text and "html" in media else (text, None)
    _, all_sent = header_fields(block.partition(b"\r\n\r\n")[0])
    about = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in all_sent), ("payload-bytes", str(len(content)))]
    if title is not None:
        about.append(("title", title))

    found = []

    def add(kind: str, beside: str, content_type: str, block: bytes, text: str | None) -> None:
        headers = {"WARC-Refers-To": source, **({"WARC-Concurrent-To": new_id(beside)} if beside else {}), **kept}
        found.append({
            "source_id": source, "record_type": kind, "record_id": new_id(kind), "refers_to": source,
            "target_uri": kept.get("WARC-Target-URI"), "payload_digest": kept["WARC-Payload-Digest"], "block_digest": digest(block),
            "text": text, "record": written(kind, new_id(kind), headers, content_type, block),
        })

    fields = "".join(f"{k}: {v}\r\n" for k, v in about).encode()
    add("metadata", "conversion" if text is not None else "", "application/warc-fields", fields, None)
    if text is not None:
        add("conversion", "metadata", "text/plain; charset=utf-8", plain.encode("utf-8", "replace"), plain)
    return found


def derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of all responses among ``records``.

    Returns a row per derived record: ids, address and digests, ``text`` (of
    conversions) and ``record``, its bytes. NULL and damaged records and other
    types give none. Ids follow from the response's id, so a rerun gives the
    same ones and repeated responses repeat theirs.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in FIELDS.split(", ")]
        kinds = pa.schema([(name, pa.binary() if name == "record" else pa.string()) for name in names])
        for batch in bounded(batches, "record"):
            yield pa.RecordBatch.from_pylist([d for r in batch.column("record").to_pylist() if r for d in derive(r)], schema=kinds)

    return records.select(F.col(record_col).alias("record")).mapInArrow(convert, FIELDS)
