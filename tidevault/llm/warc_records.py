"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import gzip
import hashlib
import uuid
from collections.abc import Mapping
from string import punctuation
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3


def build_warcinfo_record(date: str, identity: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"warcinfo {identity}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tidevault\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Mapping, payload: bytes, digest: str, original: Mapping | None
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if ``original`` is given.

    ``page`` and ``original`` must contain ``page_id``, ``url``, ``date`` and ``identity``.
    """
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page["identity"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["identity"]),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_record(member: bytes) -> dict:
    """Parse a gzipped page record. Raise ``ValueError`` on a response payload digest mismatch."""
    fields, body = _split_header(gzip.decompress(member))
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _serialize_record(fields: Mapping, block: bytes) -> bytes:
    header = _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0)


def _serialize_header(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(identity: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url or "about:blank", safe=punctuation)
