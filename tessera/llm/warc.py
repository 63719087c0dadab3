"""Derive linked metadata and plain-text records from crawled pages, in the WARC format.

Each response gets a ``conversion`` record with its text and a ``metadata`` record about it. Both name the
response in WARC-Refers-To and keep its address, date and payload digest. Record identifiers follow from
the page and its content, so a repeated run or task writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import write_file

NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # of identifiers made from addresses
EPOCH = "1970-01-01T00:00:00Z"
HEADERS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))

#: What can stand in a head. Without an end tag, a head ends before anything else.
_IN_HEAD = r"""(?:\s++|<!--.*?-->|<(script|style|template|noscript|title)\b[^>]*+>(?:.*?</\2\s*>|.*?(?=<body\b))
    |</?(?:base|basefont|bgsound|link|meta|noframes)\b[^>]*+>)*+"""
_HEAD_END = re.compile(r"</head\s*>", re.I)
#: What a reader doesn't see, for pages without and with an end tag of a head.
_UNSEEN = [re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<head\b[^>]*+>(?:{_IN_HEAD}(?=<body\b){closed}|{_IN_HEAD.replace("2", "3")})""", re.I | re.S | re.X) for closed in ("", r"|.*?</head\s*>")]
_TITLE = re.compile(r"<title\b[^>]*+>(.*?)(?:</title\s*>|\Z)", re.I | re.S)
_LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|hr|dt|dd)\b[^>]*+>", re.I)
_TAG = re.compile(r"</?[A-Za-z!?][^>]*+>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[\s]*")


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page, one line per block."""
    text = _TAG.sub("", _BLOCK.sub("\n", _UNSEEN[_HEAD_END.search(page) is not None].sub(" ", page).replace("\n", " ")))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    """Labelled SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def record_id(kind: str, page_id, address: str, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind} {page_id} {address} {payload_digest}')}>"


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as it stands in a WARC file."""
    lines = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _derived(page_id, address: str, page: str, date: str, source_headers: str) -> Iterator[tuple[str, dict, bytes]]:
    payload = digest(page.encode())
    response = record_id("response", page_id, address, payload)
    conversion = record_id("conversion", page_id, address, payload)
    title, language = _TITLE.search(page), _LANGUAGE.search(page)
    fields = {
        "title": _one_line(html.unescape(title[1]).strip()) if title else "",
        "language": language[1].lower() if language else "",
        "conversion": conversion,
        "source-payload-digest": payload,
        "source-length": str(len(page.encode())),
    }
    about = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    about += "".join(f"outlink: {_one_line(html.unescape(next(filter(None, m.groups()), '')))}\r\n" for m in _LINK.finditer(page))
    about += "".join(f"source-header: {line}\r\n" for line in source_headers.splitlines() if line.strip())
    blocks = (("metadata", record_id("metadata", page_id, address, payload), "application/warc-fields", about.encode()),
              ("conversion", conversion, "text/plain; charset=utf-8", plain_text(page).encode()))
    for kind, own, content, block in blocks:
        headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": address, "WARC-Refers-To": response,
                   "WARC-Block-Digest": digest(block), "Content-Type": content, "Content-Length": str(len(block))}
        yield kind, {name: value for name, value in headers.items() if value}, block


def derive_records(pages: DataFrame) -> DataFrame:
    """Two records per row of ``pages`` (page_id, url, html): page_id, warc_type, record_id, refers_to, headers, block.

    ``fetched_at`` (timestamp) and ``http_headers`` (text) are used where ``pages`` has them; otherwise the
    records carry the epoch as their date, as the time isn't known, and no source headers. A null page is
    empty, a null address leaves out WARC-Target-URI. Repeated rows get repeated records; other columns are
    ignored.
    """
    date = F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "fetched_at" in pages.columns else F.lit(None).cast("string")
    told = F.col("http_headers") if "http_headers" in pages.columns else F.lit(None).cast("string")
    kind = dict(pages.dtypes)["page_id"]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                rows = [(i, *made) for i, row in enumerate(part.to_pylist()) for made in _derived(
                    row["page_id"], row["url"] or "", row["html"] or "", row["date"] or EPOCH, row["told"] or "")]
                yield pa.RecordBatch.from_arrays([
                    part.column("page_id").take(pa.array([i for i, *_ in rows])),
                    pa.array([k for _, k, _, _ in rows]),
                    pa.array([h["WARC-Record-ID"] for _, _, h, _ in rows]),
                    pa.array([h["WARC-Refers-To"] for _, _, h, _ in rows]),
                    pa.array([[{"name": n, "value": v} for n, v in h.items()] for _, _, h, _ in rows], HEADERS),
                    pa.array([b.decode() for *_, b in rows]),
                ], names=["page_id", "warc_type", "record_id", "refers_to", "headers", "block"])

    return pages.select("page_id", "url", "html", date.alias("date"), told.alias("told")).mapInArrow(
        derive, f"page_id {kind}, warc_type string, record_id string, refers_to string, headers array<struct<name: string, value: string>>, block string")


def write_records(records: DataFrame, folder: str) -> DataFrame:
    """Write ``derive_records`` to ``folder``, one .warc.gz per partition with a gzip member per record: file, records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"derived-{TaskContext.get().partitionId():06}.warc.gz", 0

        def fill(out) -> None:
            nonlocal count
            for batch in batches:
                for headers, block in zip(batch.column("headers").to_pylist(), batch.column("block").to_pylist(), strict=True):
                    out.write(gzip.compress(record({h["name"]: h["value"] for h in headers}, block.encode()), mtime=0))
                    count += 1

        write_file(folder, name, fill)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    files = records.select("headers", "block").mapInArrow(write, "file string, records bigint").collect()
    return records.sparkSession.createDataFrame(files, "file string, records bigint")
