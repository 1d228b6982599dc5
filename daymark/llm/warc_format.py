"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record: headers by lowercase name, content block, and gzip member byte range."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the block as an HTTP response and return its header fields and payload."""
        header, _, payload = self.block.partition(_DOUBLE_CRLF)
        return _parse_header_fields(header), payload


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return b32encode(sha1(payload).digest()).decode()


def build_http_header(content_length: int) -> bytes:
    """Build an HTTP 200 response header for an HTML payload of the given length."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    return _serialize_header("HTTP/1.1 200 OK", fields)


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting fields whose value is ``None``."""
    header = _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + _DOUBLE_CRLF, _COMPRESSION_LEVEL, _GZIP_WBITS)


def iter_records(file: BinaryIO, offset: int = 0) -> Iterator[Record]:
    """Stream an archive's records from ``offset``, keeping one in memory at a time."""
    file.seek(offset)
    buffer = b""
    while buffer := buffer or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := file.read(_CHUNK_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        length -= len(buffer)

        header, _, body = b"".join(parts).partition(_DOUBLE_CRLF)
        fields = _parse_header_fields(header)
        if (
            not header.startswith(b"WARC/")
            or body[int(fields["content-length"]) :] != _DOUBLE_CRLF
        ):
            raise ValueError(f"the member at byte {offset} is not one WARC record")
        yield Record(fields, body[: -len(_DOUBLE_CRLF)], offset, length)
        offset += length


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}
