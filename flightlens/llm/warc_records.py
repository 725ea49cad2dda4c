"""Format and parse WARC 1.1 (ISO 28500) records for web pages: responses and identical-payload revisits."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

UNKNOWN_URL = "urn:unknown"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


class Capture(NamedTuple):
    """The fields that identify a page's record. ``identity`` is a hash of the whole row."""

    page_id: int | None
    identity: str
    url: str | None

    def record_id(self, duplicate_index: int = 0) -> str:
        """Return a deterministic record id. ``duplicate_index`` distinguishes identical rows."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.identity}/{duplicate_index}').urn}>"

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that are unsafe in a header line."""
        return quote(self.url or UNKNOWN_URL, safe=_URL_PUNCTUATION)


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload, only the size and digest of the original payload."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str | None
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def format_record(
    page: Capture,
    duplicate_index: int,
    date: str,
    payload_bytes: int,
    payload_sha1: bytes,
    content: bytes | Capture,
) -> bytes:
    """Serialize a response record if ``content`` is the payload, or a revisit if it is the original ``Capture``."""
    block = _HTTP_HEADER_TEMPLATE % payload_bytes
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": page.record_id(duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Page-ID": page.page_id,
    }
    if isinstance(content, bytes):
        block += content
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": content.record_id(),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": content.target(),
            "WARC-Refers-To-Page-ID": content.page_id,
        }
    headers |= {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(payload_sha1).decode()}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from an uncompressed archive, raising on a truncated record or digest mismatch."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().strip(), b""))
        block = stream.read(int(headers["content-length"]))
        if len(block) != int(headers["content-length"]):
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off")
        _verify_digest(block, headers, "warc-block-digest")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "response":
        payload_fields = (
            len(payload),
            _verify_digest(payload, headers, "warc-payload-digest"),
            payload,
        )
    else:
        size = _parse_optional_int(
            _parse_headers(http_headers.splitlines()).get("content-length")
        )
        payload_fields = (
            size,
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            None,
        )
    return Record(
        _parse_optional_int(headers.get("warc-page-id")),
        headers.get("warc-target-uri"),
        headers["warc-type"],
        headers.get("warc-record-id"),
        _parse_optional_int(headers.get("warc-refers-to-page-id")),
        headers.get("warc-refers-to"),
        *payload_fields,
    )


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _verify_digest(content: bytes, headers: dict[str, str], header_name: str) -> str:
    """Return the content's SHA-1 digest, raising if the given header declares a different SHA-1."""
    digest = _digest(content)
    expected = headers.get(header_name, "")
    if expected.startswith("sha1:") and expected != f"sha1:{digest}":
        raise ValueError(
            f"Record {headers.get('warc-record-id')} does not match its {header_name}"
        )
    return digest
