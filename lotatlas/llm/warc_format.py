"""Encode and decode WARC 1.1 (ISO 28500) records. Each is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 31
_READ_BYTES = 1 << 15
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode `url` for use in a header. A missing URL becomes `about:blank`."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def url_key(uri: str) -> str:
    """Return a SURT-style sort key that groups URIs by site: `http://www.a.org/B?y&x` becomes `org,a)/b?x&y`."""
    uri = target_uri(uri).lower()
    if not (match := _URL_PATTERN.fullmatch(uri)):
        return uri
    host, port, path, query = match.groups("")
    authority = ",".join(reversed(host.split("."))) + (
        "" if port in ("", "80", "443") else f":{port}"
    )
    return f"{authority}){path or '/'}" + (
        query and "?" + "&".join(sorted(query.split("&")))
    )


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def encode_capture(
    headers: Mapping[str, str], payload: bytes, is_revisit: bool
) -> bytes:
    """Encode an HTML page as a gzipped record. A revisit keeps the HTTP headers and digest but omits the payload."""
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    revisit_profile = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    }
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **headers,
        **(revisit_profile if is_revisit else {}),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE, 1, _GZIP_WBITS
    )


def decode_records(
    archive: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (offset, compressed length, headers, content block) per record. Raise on a corrupt or truncated archive."""
    offset, buffer = 0, archive.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        compressed_length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(
                    f"The archive ends within the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            compressed_length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or archive.read(_READ_BYTES)
        headers, body = split_headers(b"".join(chunks))
        content_length = int(headers["content-length"])
        if body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"The gzip member at offset {offset} is not one WARC record."
            )
        yield offset, compressed_length, headers, body[:content_length]
        offset += compressed_length
