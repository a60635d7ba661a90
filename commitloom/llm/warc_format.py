"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 31
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 1 << 20
FEED_BYTES = 1 << 13
MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


class WarcRecord(NamedTuple):
    """A WARC record and its byte offset in the archive. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest_header(header: str) -> tuple[str, bytes]:
    """Parse a base32 or hexadecimal digest header into its algorithm and digest bytes."""
    algorithm, _, value = header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith("="):
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def gzip_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member with its length and block digest, omitting null headers."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join((header_bytes, BLANK_LINE, block, BLANK_LINE)), wbits=GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of an archive, keeping one in memory at a time.

    A record with invalid compression, framing or digests is yielded with ``error`` set, and
    reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(file)
    while reader.has_more():
        offset = reader.begin()
        try:
            headers, block = _read_headers_and_block(reader)
            yield WarcRecord(offset, headers, _extract_verified_payload(headers, block))
        except (ValueError, zlib.error) as error:
            yield WarcRecord(offset, {}, None, str(error))
            reader.skip_to_member(offset + 1)


class _GzipMemberReader:
    """Sequential reader for gzip members that decompresses only the bytes requested."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._unread = memoryview(b"")
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def has_more(self) -> bool:
        self._unread = self._unread or memoryview(self._file.read(READ_BYTES))
        return bool(self._unread)

    def begin(self) -> int:
        """Start reading the next member and return its byte offset."""
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        return self._file.tell() - len(self._unread)

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            if not self.has_more():
                raise CorruptRecordError("the archive ends inside a record")
            compressed = self._unread[:FEED_BYTES]
            chunks.append(inflater.decompress(compressed, min(size, READ_BYTES)))
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._unread = self._unread[len(compressed) - len(unconsumed) :]
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_to_member(self, offset: int) -> None:
        """Seek to the first gzip header at or after ``offset``, or to EOF if there is none."""
        self._file.seek(offset)
        buffer = b""
        while GZIP_MAGIC not in buffer and (chunk := self._file.read(FEED_BYTES)):
            buffer = buffer[-len(GZIP_MAGIC) :] + chunk
        _, magic, rest = buffer.partition(GZIP_MAGIC)
        self._unread = memoryview(magic + rest)


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the current member's headers and block. Only Content-Length delimits the block."""
    buffer = reader.read(FEED_BYTES)
    if not buffer.startswith(b"WARC/"):
        raise CorruptRecordError("the member is not a WARC record")
    while BLANK_LINE not in buffer:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise CorruptRecordError("the headers do not end")
        buffer += chunk
    header_bytes, _, body = buffer.partition(BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}

    if not headers.get("content-length", "").isdecimal():
        raise CorruptRecordError("the record has no Content-Length")
    length = int(headers["content-length"])
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise CorruptRecordError("the block does not end at its Content-Length")
    return headers, body[:length]


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes | None:
    """Verify digests and return the block without HTTP headers, or None for a revisit record."""
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if header_name in headers:
        algorithm, expected_digest = parse_digest_header(headers[header_name])
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise CorruptRecordError(f"the content does not match its {header_name}")
