"""Derived WARC records: metadata and plain text of captured web pages.

Every response record gives a metadata record, which lists the source's HTTP headers
and digest, and a conversion record with the page's text. Both refer to the response
by its id, keep its address and date, and have ids that follow from it, so a rerun
writes the same records. Records are independent of each other: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<(?:(!--)|(script|style|noscript|template)\b)", re.I)
_UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")} | {"!--": re.compile("-->")}
_BREAK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|blockquote|pre)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_CHARSET = re.compile(rb"charset=[\"']?([\w.:-]+)", re.I)

_FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "headers", "content"]
_RECORDS = pa.list_(pa.struct([(f, pa.string()) for f in _FIELDS]))


def _without_unseen(markup: str) -> str:
    """``markup`` with a blank for each comment, script and style; those that never end stay."""
    parts, kept_from, at, endless = [], 0, 0, set()
    while begin := _UNSEEN.search(markup, at):
        name, at = (begin[1] or begin[2]).lower(), begin.end()
        end = None if name in endless else _UNSEEN_END[name].search(markup, at)
        if end:
            parts.append(markup[kept_from : begin.start()])
            kept_from = at = end.end()
        else:
            endless.add(name)  # nor do later ones of this kind
    return " ".join([*parts, markup[kept_from:]])


def _replaced(tags: re.Pattern, by: str, markup: str) -> str:
    last = markup.rfind(">") + 1  # no tag ends beyond, so none is looked for there
    return tags.sub(by, markup[:last]) + markup[last:]


def page_text(markup: str) -> str:
    """The readable text of an HTML page, one line a block."""
    text = _replaced(_TAG, "", _replaced(_BREAK, "\n", _without_unseen(markup)))
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _head(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, named fields and the rest of a block with a header."""
    parts = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    first, *lines = re.split(r"\r?\n", parts[0].decode("utf-8", "replace"))
    fields = [(name.strip(), value.strip()) for name, sign, value in (x.partition(":") for x in lines) if sign]
    return first, fields, parts[1] if len(parts) > 1 else b""


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks; of a broken one what comes before the fault, or all if nothing does."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]{1,8})[^\r\n]*\r?\n").match(body, at):
        n = int(size[1], 16)
        if not n:
            break
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n
        at += len(re.compile(rb"\r?\n|").match(body, at)[0])
    return b"".join(parts) if parts or size else body


def _unpacked(body: bytes, http: dict[str, str]) -> bytes:
    """The body without its transfer and content codings; one that can't be undone leaves it as it is."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    codings = [c.strip() for c in http.get("content-encoding", "").lower().split(",")]
    for coding in reversed(codings):
        # gzip or zlib with a header, then deflate without one
        for bits in {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}.get(coding, ()):
            try:
                body = zlib.decompressobj(bits).decompress(body)
                break
            except zlib.error:
                continue
    return body


def _record(kind: str, content_type: str, source: dict[str, str], content: str) -> dict[str, str | None]:
    refers_to = source.get("warc-record-id")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to} {source.get("warc-target-uri")}')}>"
    data = content.encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": "sha1:" + b32encode(hashlib.sha1(data).digest()).decode(),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    headers = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return dict(zip(_FIELDS, (kind, record_id, refers_to, source.get("warc-target-uri"), headers, content)))


def derive(record: bytes | None) -> list[dict[str, str | None]]:
    """The metadata and conversion records of one response record; none for records of other types."""
    if not record:
        return []
    _, fields, block = _head(record)
    source = {name.lower(): value for name, value in fields}
    if source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = block[: int(length)] if length.isdigit() else block
    status, http, body = _head(block)
    digest = source.get("warc-payload-digest") or "sha1:" + b32encode(hashlib.sha1(body).digest()).decode()
    described = [("http-status", status), ("source-payload-digest", digest)]
    described += [("source-block-digest", source["warc-block-digest"])] if "warc-block-digest" in source else []
    described += [(f"http-header-{name.lower()}", value) for name, value in http]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in described)

    by_name = {name.lower(): value for name, value in http}
    body = _unpacked(body, by_name)
    named = _CHARSET.search(by_name.get("content-type", "").encode()) or _CHARSET.search(body[:2048])
    try:
        markup = body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        markup = body.decode("utf-8", "replace")
    return [
        _record("metadata", "application/warc-fields", source, metadata),
        _record("conversion", "text/plain; charset=utf-8", source, page_text(markup)),
    ]


def derived_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Two rows for each response in ``record_col`` (whole WARC records as bytes).

    Columns: ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``headers`` and
    ``content``; ``warc_text`` joins the last two to a record. Null records and those of
    other types give no rows. A response without a blank line is all header and has
    empty text. Missing source fields are left out; repeated records are converted each.
    """

    @F.arrow_udf("array<struct<warc_type:string, record_id:string, refers_to:string, target_uri:string, headers:string, content:string>>")
    def convert(column: pa.Array) -> pa.Array:
        return pa.array([derive(x.as_py()) for x in column], _RECORDS)

    return records.select(F.explode(convert.asNondeterministic()(F.col(record_col))).alias("r")).select("r.*")


def warc_text(headers: Column, content: Column) -> Column:
    """A whole record; records written one after another are a WARC file."""
    return F.concat(headers, F.lit("\r\n"), content, F.lit("\r\n\r\n"))
