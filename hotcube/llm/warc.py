"""Metadata and plain-text records derived from archived web responses.

From each WARC response record come two more: a ``metadata`` record with all headers of the
record and of the response and what the page says about itself, and a ``conversion`` record with
the page's text, read after transfer and content codings are undone.  Both name the
response they refer to, its address and its date, and keep the digest of its payload.  The
records are complete WARC/1.1 records; ``write_warc`` stores them as WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is no text, and those that end a line.
_HIDDEN = re.compile(r"<!--|<(script|style|template|noscript)\b", re.I)
_HIDDEN_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript")} | {None: re.compile("-->")}
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section"
    r"|table|td|th|title|tr|ul)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)
_ANCHOR = re.compile(r"<a\b[^>]*", re.I)
_TARGET = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

DERIVED = (
    "record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, text string, record string, problem string"
)
_FIELDS = [column.split()[0] for column in DERIVED.split(", ")]


def _without_hidden(page: str) -> str:
    """The page without comments, scripts and the like; those that never end are kept.

    Each end is looked for in what follows, and never again once there is none, so damaged pages take no longer.
    """
    parts, kept, at, endless = [], 0, 0, set()
    while begin := _HIDDEN.search(page, at):
        name, at = begin[1] and begin[1].lower(), begin.end()
        end = None if name in endless else _HIDDEN_ENDS[name].search(page, at)
        if end:
            parts.append(page[kept : begin.start()])
            kept = at = end.end()
        else:
            endless.add(name)
    return " ".join([*parts, page[kept:]])


def _title(page: str) -> str | None:
    begin = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = begin and _TITLE_END.search(page, begin.end())
    return page[begin.end() : end.start()] if end else None


def _links(page: str) -> list[str]:
    targets = (_TARGET.search(anchor[0]) for anchor in _ANCHOR.finditer(page))
    return [target[1] for target in targets if target]


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line per block, without empty lines."""
    page = _without_hidden(page)
    for tags, instead in ((_BREAKS, "\n"), (_TAG, "")):
        last = page.rfind(">") + 1  # no tag ends after it
        page = tags.sub(instead, page[:last]) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _headers(head: str) -> tuple[str, list[tuple[str, str]]]:
    """The first line, and all headers after it in order, with their names in lower case."""
    first, *lines = re.split(r"\r\n?|\n", re.sub(r"\r?\n[ \t]+", " ", head))
    pairs = (line.partition(":") for line in lines if line.strip())
    return first, [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def _unchunked(data: bytes) -> tuple[bytes, str | None]:
    parts, at = [], 0
    while size := _CHUNK.match(data, at):
        start, at = size.end(), size.end() + int(size[1], 16)
        if at == start:
            return b"".join(parts), None
        parts.append(data[start:at])
        at += 2 if data[at : at + 2] == b"\r\n" else 1
    return (b"".join(parts), "chunks end early") if parts else (data, "no chunks" if data else None)


def _inflated(data: bytes, coding: str) -> tuple[bytes, str | None]:
    if coding == "gzip" and data[:2] != b"\x1f\x8b":
        return data, "no gzip data"
    # What is called deflate comes with or without the header of zlib.
    zlib_header = len(data) > 1 and data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
    window, parts = 31 if coding == "gzip" else 15 if zlib_header else -15, []
    while data:
        member = zlib.decompressobj(window)
        try:
            # In pieces, so that what comes before a fault is kept.
            for at in range(0, len(data), 4096):
                parts.append(member.decompress(data[at : at + 4096]))
                if member.eof:
                    break
        except zlib.error:
            return b"".join(parts), f"faulty {coding} data"
        if not member.eof:
            return b"".join(parts), f"{coding} data ends early"
        data = member.unused_data + data[at + 4096 :]
        if coding != "gzip" or data[:2] != b"\x1f\x8b":
            break
    return b"".join(parts), None


def _decompressed(data: bytes, coding: str) -> tuple[bytes, str | None]:
    parts = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(data), coding) as stream:
            while part := stream.read(65536):
                parts.append(part)
    except OSError:
        return b"".join(parts), f"faulty {coding} data"
    return b"".join(parts), None


def _plain_payload(payload: bytes, http: list[tuple[str, str]]) -> tuple[bytes, str | None]:
    """The payload without its transfer and content codings, and what went wrong.

    Archives often keep a payload whose coding was undone already under its old headers; it is
    taken as it is.  Of a damaged one the part before the damage is returned.
    """
    codings = [
        coding.strip().lower().removeprefix("x-")
        for header in ("content-encoding", "transfer-encoding")
        for name, value in http if name == header
        for coding in value.split(",")
    ]
    problems = []
    for coding in reversed(codings if payload else []):
        if coding in ("", "identity"):
            continue
        if coding == "chunked":
            payload, problem = _unchunked(payload)
        elif coding in ("gzip", "deflate"):
            payload, problem = _inflated(payload, coding)
        elif coding in ("br", "zstd"):
            payload, problem = _decompressed(payload, {"br": "brotli"}.get(coding, coding))
        else:
            payload, problem = b"", f"unknown coding {coding}"
        if problem:
            problems.append(problem)
    return payload, "; ".join(problems) or None


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, source: dict[str, str], digest: str, content_type: str, text: str) -> dict[str, str]:
    refers_to = source["warc-record-id"]
    # The same response always gives the same identifiers, also when a task runs twice.
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {refers_to}')}>"
    block = text.encode("utf-8", "replace")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return {
        "record_type": kind, "record_id": record_id, "refers_to": refers_to,
        "target_uri": source.get("warc-target-uri"), "warc_date": source.get("warc-date"), "source_digest": digest,
        "block_digest": headers["WARC-Block-Digest"], "text": block.decode(),
        "record": f"WARC/1.1\r\n{head}\r\n{block.decode()}\r\n\r\n",
    }


def derived_records(record: bytes | None) -> list[dict[str, str]]:
    """The metadata and the conversion record of a response record.

    A missing or empty record, one that is no response, or one without an identifier gives a
    single row that only names the problem.  Where a coding of the payload cannot be undone, both
    records name the problem, and the text is that of the readable part.
    """
    head, _, rest = (record or b"").partition(b"\r\n\r\n")
    version, warc = _headers(head.decode("utf-8", "replace"))
    source = dict(warc)
    if not version.startswith("WARC/"):
        return [{"problem": "no WARC record"}]
    if source.get("warc-type") != "response":
        return [{"problem": "no response"}]
    if not source.get("warc-record-id"):
        return [{"problem": "no identifier"}]
    length = source.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    http_head, _, payload = block.partition(b"\r\n\r\n")
    status, http = _headers(http_head.decode("latin-1"))
    digest = source.get("warc-payload-digest") or _digest(payload)
    payload, problem = _plain_payload(payload, http)
    declared = _CHARSET.search(dict(http).get("content-type", "")) or _CHARSET.search(payload[:2048].decode("latin-1"))
    try:
        page = payload.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    title = _title(page)
    text = page_text(page)
    fields = [
        ("payloadDigest", digest),
        ("fetchStatus", status or None),
        *((f"source-{name}", value) for name, value in warc),
        *((f"http-{name}", value) for name, value in http),
        ("title", page_text(title).replace("\n", " ") or None if title else None),
        ("textLength", str(len(text))),
        *(("outlink", html.unescape(link)) for link in dict.fromkeys(_links(page))),
    ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return [
        _record("metadata", source, digest, "application/warc-fields", lines) | {"problem": problem},
        _record("conversion", source, digest, "text/plain; charset=utf-8", text) | {"problem": problem},
    ]


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """All columns of ``responses`` but the record, with those of each record derived from it.

    ``text`` is the derived record's block and ``record`` the whole of it.  Input columns named
    like a derived one are replaced.  See ``derived_records`` for records that cannot be read;
    every input row gives at least one row.
    """
    kept = [c for c in responses.columns if c != record and c not in _FIELDS]

    @F.arrow_udf(f"array<struct<{DERIVED.replace(' string', ':string')}>>")
    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row = pa.struct([(name, pa.string()) for name in _FIELDS])
        for batch in batches:
            yield pa.array([derived_records(value.as_py()) for value in batch], pa.list_(row))

    derived = responses.select(*kept, F.explode(derive(F.col(record).cast("binary"))).alias("derived"))
    return derived.select(*kept, "derived.*")


def write_warc(derived: DataFrame, path: str) -> None:
    """Writes the records as a new folder of WARC files, one per partition."""
    # The text writer ends each value with a line feed, which is a record's last character.
    records = derived.filter("record IS NOT NULL").select(F.expr("left(record, length(record) - 1)"))
    records.write.option("lineSep", "\n").text(path)
