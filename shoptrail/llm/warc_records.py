"""Serialize and parse WARC 1.1 records: responses, and revisits that reference a response with the same payload."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import uuid
from typing import Any
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to_record string, refers_to long"
)

# Profile URI that the WARC standard defines for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def format_record(
    page: dict[str, Any], payload: bytes, original: dict | None, date: str
) -> tuple[str, bytes]:
    """Return the record id and serialized record for ``page``: a revisit if ``original`` is given, else a response."""
    digest = _payload_digest(payload)
    record_id = _record_id(page, digest)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return record_id, b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes, offset: int) -> tuple[dict[str, Any], int]:
    """Parse the record at ``offset`` and return it as a row of ``RECORD_SCHEMA``, with the next record's offset.

    Raises ``ValueError`` if no record starts there, or if the payload does not match its digest.
    """
    version, fields, block_start = _parse_headers(data, offset)
    if version != _VERSION:
        raise ValueError(f"no WARC record starts at offset {offset}")
    block_end = block_start + int(fields["Content-Length"])
    _, http_fields, payload_start = _parse_headers(data, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        data[payload_start:block_end] if fields["WARC-Type"] == "response" else None
    )
    if payload is not None and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    record = {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
    }
    return record, block_end + len(_BLANK_LINE)


def _parse_headers(data: bytes, start: int) -> tuple[str, dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    first_line, *lines = data[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )


def _record_id(page: dict[str, Any], digest: str) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([page['page_id'], page['url'], digest]))}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
