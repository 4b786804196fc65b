"""Derive metadata records (WAT) and plain-text records (WET) from the responses in a web archive."""

from __future__ import annotations

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from strayflow.llm.markup import Page, parse_attributes, parse_page
from strayflow.llm.texts import TextBuffer
from strayflow.llm.warc import (
    Headers,
    MalformedRecord,
    WarcRecord,
    digest,
    header,
    matches_digest,
    split_message,
)

MAX_DECOMPRESSED_BYTES = 256 << 20
_COLUMN_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*_COLUMN_FIELDS, "source_payload_digest", "problem"], pa.string()
        ),
        "record": pa.binary(),
    }
)
_STATUS_LINE = re.compile(r"(HTTP/\S+) +([0-9]{3})\b *(.*)")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# HTML requires a page to declare its encoding within this many bytes.
_DECLARATION_BYTES = 1024


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record per response in ``record``, plus a ``conversion`` record for HTML or plain text.

    Both reference the response's id and copy its target URI and date. The metadata record is JSON containing all WARC
    and HTTP headers in order, the declared and computed digests, and the page's title, meta tags and links. The
    conversion record contains all visible text, one block per line. Ids are derived deterministically from the source
    id, so task retries and duplicate responses produce identical records. Each row contains the serialized ``record``
    and its main fields. No shuffle is required.

    Other record types are skipped. A null or unparseable record produces one row with only ``problem`` set. A record
    with a digest mismatch or an undecodable body produces whatever can still be derived, and also sets ``problem``.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, _ in TextBuffer.of(batch["record"]).chunks():
                derived_rows = [
                    row
                    for content in batch["record"][row_slice].to_pylist()
                    for row in _build_derived_rows(content or b"")
                ]
                yield pa.RecordBatch.from_pylist(derived_rows, _SCHEMA)

    return records.select("record").mapInArrow(derive, from_arrow_schema(_SCHEMA))


def _build_derived_rows(content: bytes) -> list[dict]:
    try:
        source = WarcRecord.parse(content)
    except MalformedRecord as exc:
        return [{"problem": str(exc)}]
    if source["WARC-Type"] != "response":
        return []
    if not source["WARC-Record-ID"]:
        return [{"problem": "no_record_id"}]

    status_line, http_headers, body = split_message(source.block)
    status = _STATUS_LINE.match(status_line)
    if not status:
        http_headers = [("Content-Type", source["Content-Type"] or "")]
        body = source.block
    payload = (
        _decode_chunked_body(body)
        if "chunked" in (header(http_headers, "Transfer-Encoding") or "").lower()
        else body
    )
    # Crawlers differ on whether the payload digest includes the chunked transfer framing.
    declared_digest = source["WARC-Payload-Digest"]
    digest_checks = {
        "Block-Digest-Valid": matches_digest(source["WARC-Block-Digest"], source.block),
        "Payload-Digest-Valid": matches_digest(declared_digest, payload)
        or matches_digest(declared_digest, body),
    }
    problem = "digest_mismatch" if False in digest_checks.values() else None
    try:
        text, page = _extract_text(payload, http_headers)
    except MalformedRecord as exc:
        text, page, problem = None, None, str(exc)

    payload_metadata = {
        "Entity-Length": len(payload),
        "Entity-Digest": digest(payload),
        **digest_checks,
    }
    if status:
        payload_metadata["Response-Message"] = {
            "Version": status[1],
            "Status": int(status[2]),
            "Reason": status[3],
        }
        payload_metadata["Headers"] = http_headers
    if page:
        payload_metadata["HTML-Metadata"] = _extract_page_metadata(page)
    envelope = {
        "Envelope": {
            "WARC-Header-Metadata": source.headers,
            "Payload-Metadata": payload_metadata,
        }
    }

    conversions = (
        []
        if text is None
        else [_linked(source, "conversion", "text/plain; charset=utf-8", text)]
    )
    conversion_id = conversions[0]["WARC-Record-ID"] if conversions else None
    metadata = _linked(
        source,
        "metadata",
        "application/json",
        json.dumps(envelope, ensure_ascii=False),
        conversion_id,
    )
    common_fields = {
        "source_payload_digest": payload_metadata["Entity-Digest"],
        "problem": problem,
    }
    return [_row(record) | common_fields for record in (metadata, *conversions)]


def _row(record: WarcRecord) -> dict:
    fields = dict(record.headers)
    return {column: fields.get(name) for column, name in _COLUMN_FIELDS.items()} | {
        "record": bytes(record)
    }


def _linked(
    source: WarcRecord,
    record_type: str,
    content_type: str,
    content: str,
    concurrent_id: str | None = None,
) -> WarcRecord:
    source_id = source["WARC-Record-ID"]
    target_uri = source["WARC-Target-URI"]
    date = source["WARC-Date"]
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": concurrent_id,
        "WARC-Truncated": (
            source["WARC-Truncated"] if record_type == "conversion" else None
        ),
        "Content-Type": content_type,
    }
    return WarcRecord.build(fields, content.encode("utf-8", "replace"))


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a possibly truncated chunked body.

    Some crawlers dechunk the body but keep the header, so a body without chunk framing is returned unchanged.
    """
    chunks, pos = [], 0
    while (size_match := _CHUNK_SIZE.match(body, pos)) and (
        size := int(size_match[1], 16)
    ):
        pos = size_match.end() + size
        chunks.append(body[size_match.end() : pos])
    return b"".join(chunks) if chunks or size_match else body


def _extract_text(payload: bytes, headers: Headers) -> tuple[str | None, Page | None]:
    content_type = header(headers, "Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/html", "application/xhtml+xml", "text/plain"):
        return None, None
    text = _decode_text(
        _decompress(payload, (header(headers, "Content-Encoding") or "").lower()),
        content_type,
    )
    if media_type == "text/plain":
        return text, None
    if not media_type and not text.lstrip().startswith("<"):
        return None, None
    page = parse_page(text)
    return "\n".join(block.text for block in page.blocks), page


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord("unknown_encoding")
    auto_header_wbits = zlib.MAX_WBITS | 32
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_header_wbits, raw_deflate_wbits):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                payload, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECOMPRESSED_BYTES:
            raise MalformedRecord("compression_bomb")
        return decompressed
    raise MalformedRecord("undecodable_body")


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode text using, in order of precedence, the BOM, the HTTP charset, the page's declared charset, or UTF-8."""
    bom_encodings = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if content.startswith(bom)
    ]
    declared_encodings = _CHARSET.findall(content_type) or _CHARSET.findall(
        content[:_DECLARATION_BYTES].decode("latin-1")
    )
    for encoding in bom_encodings + declared_encodings:
        try:
            return content.decode(encoding, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode("utf-8", "replace")


def _extract_page_metadata(page: Page) -> dict:
    references = [(tag, parse_attributes(raw)) for tag, raw in page.references]
    links = [
        {"path": f"{tag.upper()}@/{name}", "url": attributes[name]}
        for tag, attributes in references
        for name in ("href", "src")
        if name in attributes
    ]
    meta_tags = [attributes for tag, attributes in references if tag == "meta"]
    return {"Title": page.title, "Metas": meta_tags, "Links": links}
