"""Derived WARC records: metadata and plain-text conversions of archived responses.

Every response record yields two records that name it in ``WARC-Refers-To``: a ``metadata`` record
with fields about its HTTP exchange and its links, and a ``conversion`` record with the page's
text.  Text and links are read from the decoded payload, whose digest and length are those of the
stored one.  Both keep the source's target and date and carry digests of their own blocks.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python

RECORD = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, headers map<string,string>, block_digest string, block binary"
)
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>|<head\b.*?</head\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|footer|header|body|html)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC digest fields write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in order, and payload of an archived HTTP response."""
    head, found, payload = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon]
    return status, fields, payload


def _unchunked(data: bytes) -> bytes:
    """The chunks' content; ``data`` itself if it does not start with a chunk's size."""
    out, at = [], 0
    while size := _CHUNK.match(data, at):
        length = int(size[1], 16)
        if not length:
            break
        at = size.end() + length
        if not out and not b"\r\n".startswith(data[at : at + 2]):
            return data
        out.append(data[size.end() : at])
        at += 2
    return b"".join(out) if out or size else data


def _inflated(data: bytes, window: int) -> bytes:
    """All members of a zlib stream, as far as they can be read."""
    out = []
    while data:
        member = zlib.decompressobj(window)
        rest = b""
        for at in range(0, len(data), 4096):
            try:
                out.append(member.decompress(data[at : at + 4096]))
            except zlib.error:
                return b"".join(out)
            if member.eof:
                rest = member.unused_data + data[at + 4096 :]
                break
        data = rest
    return b"".join(out)


def _decompressed(data: bytes, codec: str) -> bytes:
    """A stream of one of Arrow's codecs, as far as it can be read."""
    out = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(data), codec) as stream:
            while part := stream.read(1 << 16):
                out.append(part)
    except OSError:
        pass
    return b"".join(out)


def decoded_payload(fields: list[tuple[str, str]], payload: bytes) -> bytes:
    """``payload`` without the transfer and content encodings that the header fields name.

    Archives may store a payload decoded and keep its header, so data that is not in a named
    encoding stays as it is.  Of a truncated or damaged payload, the readable start is decoded.
    """
    for header in ("transfer-encoding", "content-encoding"):
        named = ",".join(v for n, v in fields if n.lower() == header).lower().split(",")
        for coding in reversed([c.strip() for c in named]):
            if coding == "chunked":
                payload = _unchunked(payload)
            elif coding in ("gzip", "x-gzip") and payload.startswith(b"\x1f\x8b"):
                payload = _inflated(payload, 31)
            elif coding == "deflate":
                # Some servers leave out the zlib header.
                payload = _inflated(payload, 15) or _inflated(payload, -15) or payload
            elif coding in ("br", "zstd"):
                payload = _decompressed(payload, {"br": "brotli"}.get(coding, coding)) or payload
    return payload


def page_text(payload: bytes, content_type: str) -> str:
    """All visible text, one line per block element; the payload itself if it is not HTML."""
    named = _CHARSET.search(content_type)
    try:
        text = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    if "html" not in content_type.lower():
        return text
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", text)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response."""
    status, fields, payload = split_response(block or b"")
    content_type = next((v for n, v in fields if n.lower() == "content-type"), "")
    source = digest(payload)
    content = decoded_payload(fields, payload)
    page = content.decode("utf-8", "replace")
    links = [html.unescape(m[1] or m[2] or m[3] or "") for m in _LINK.finditer(page)]
    about = [("http-status", status)] * bool(status)
    about += [(f"http-header-{n.lower()}", v) for n, v in fields]
    about += [("source-payload-digest", source), ("source-payload-length", str(len(payload)))]
    about += [("outlink", link) for link in links if link]
    metadata = "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in about).encode()
    out = []
    for kind, mime, body in (
        ("metadata", "application/warc-fields", metadata),
        ("conversion", "text/plain; charset=utf-8", page_text(content, content_type).encode()),
    ):
        # A name-based identifier stays the same when a lost task runs again.
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind} {source}')}>"
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(body),
            "Content-Type": mime,
            "Content-Length": str(len(body)),
        }
        out.append(
            {
                "record_id": own,
                "warc_type": kind,
                "refers_to": record_id,
                "target_uri": uri,
                "warc_date": date,
                "content_type": mime,
                "headers": [(k, v) for k, v in headers.items() if v is not None],
                "block_digest": headers["WARC-Block-Digest"],
                "block": body,
            }
        )
    return out


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response among ``records``.

    ``records`` has ``warc_type, record_id, target_uri, warc_date, block``; the result has the
    columns of ``RECORD``.  Records of other types and of none yield nothing.  A null block
    counts as empty and gives an empty conversion; null header values are left out of ``headers``.
    Repeated records yield repeated results with equal ids.  Other columns are ignored; an empty
    table gives an empty result.
    """
    ship_package(records.sparkSession)
    given = records.filter(F.lower("warc_type") == "response").select(
        "record_id", "target_uri", "warc_date", "block"
    )
    types = {
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
    names = [c.split()[0] for c in RECORD.replace("map<string,string>", "map").split(", ")]

    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                made = [x for r in rows for x in derive(r["record_id"], r["target_uri"], r["warc_date"], r["block"])]
                yield pa.RecordBatch.from_pydict(
                    {n: pa.array([m[n] for m in made], types.get(n, pa.string())) for n in names}
                )

    return spread_for_python(given).mapInArrow(build, RECORD)
