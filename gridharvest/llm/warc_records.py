"""Read and write WARC 1.1 records. Each record is a separate gzip member, which allows random access by offset."""

import zlib
from collections.abc import Iterable, Iterator
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_HTTP_CONTENT_TYPE = "application/http"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def record_id(page_id: int, digest: str) -> str:
    """Return a deterministic ID for a page and payload, so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def serialize_record(
    page_id: int,
    url: str | None,
    digest: str,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a gzipped response record, or a revisit record with only the HTTP header if `refers_to` is set."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _HEADER_TERMINATOR
    )
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-Number": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(refers_to, digest),
        }
    fields |= {
        "Content-Type": f"{_HTTP_CONTENT_TYPE}; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        level=1,
        wbits=_GZIP_WBITS,
    )


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields (with lowercase names) and payload. Raises if the gzip member is corrupt."""
    header, _, remainder = zlib.decompress(member, _GZIP_WBITS).partition(
        _HEADER_TERMINATOR
    )
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or remainder[int(fields.get("content-length", 0)) :] != _HEADER_TERMINATOR
    ):
        raise ValueError(f"Not one whole WARC record: {header[:200]!r}")
    block = remainder.removesuffix(_HEADER_TERMINATOR)
    return fields, (
        block.partition(_HEADER_TERMINATOR)[2]
        if fields.get("content-type", "").startswith(_HTTP_CONTENT_TYPE)
        else block
    )


def iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the gzip members of an archive that is streamed in chunks of any size."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = []
    for chunk in chunks:
        while chunk:
            decompressor.decompress(chunk)
            buffer.append(chunk[: len(chunk) - len(decompressor.unused_data)])
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield b"".join(buffer)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                buffer = []
    if buffer:
        raise ValueError("The archive ends within a record.")
