"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension fields, which other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


class Capture(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded to prevent header injection."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, payload_digest: str) -> str:
        return _record_id(f"{self.page_id} {self.uri} {payload_digest}")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: cupel\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a response record or, given an ``original``, a revisit with only the HTTP headers."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    raw_headers = b"HTTP/1.1 200 OK\r\n" + _serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    if not original:
        return _serialize_record(fields, raw_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original.page_id,
    }
    return _serialize_record(fields | revisit_fields, raw_headers)


def read_pages(compressed: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records, verifying their digests."""
    with gzip.open(compressed) as file:
        while version := file.readline():
            if version != VERSION:
                raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
            fields = _read_fields(file)
            block = file.read(int(fields["Content-Length"]))
            is_complete = file.read(len(RECORD_END)) == RECORD_END
            if (
                not is_complete
                or fields["WARC-Block-Digest"] != f"sha256:{sha256(block)}"
            ):
                raise ValueError(
                    f"Record {fields['WARC-Record-ID']} does not match its digest"
                )
            if fields["WARC-Type"] in ("response", "revisit"):
                yield _page(fields, block)


def _page(fields: Mapping[str, str], block: bytes) -> dict:
    raw_headers, _, payload = block.partition(RECORD_END)
    http_headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and sha256(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields[PAGE_ID]) if PAGE_ID in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": None if is_response else int(fields[REFERS_TO_PAGE_ID]),
        "payload": payload if is_response else None,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha256:{sha256(block)}",
        "Content-Length": len(block),
    }
    return gzip.compress(
        VERSION + _serialize_fields(headers) + block + RECORD_END, 6, mtime=0
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_fields(fields: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join([*lines, "\r\n"]).encode()


def _read_fields(file: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := file.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(": ")
        fields[name] = value
    return fields
