"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as gzip members."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping

# read(offset, size) returns up to `size` bytes starting at `offset`.
RangeReader = Callable[[int, int], bytes]

RECORD_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_TERMINATOR = b"\r\n\r\n"
_HEADER_LINES_RE = re.compile(
    rb"WARC/\d+\.\d+\r\n(?:(?:[^\r\n:]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_HEADER_FOLD_RE = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_READ_CHUNK_BYTES = 4096


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` that are None. Values must not contain line breaks."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, level=1, wbits=31) if compress else record


def _read_plain_header(read: RangeReader, offset: int) -> tuple[bytes, int] | None:
    """Return the header and end offset of the uncompressed record at ``offset``, or None if it is malformed."""
    read_size = _READ_CHUNK_BYTES
    while header_match := _HEADER_LINES_RE.match(buffer := read(offset, read_size)):
        if buffer.startswith(b"\r\n", header_match.end()):
            header = buffer[: header_match.end() + 2]
            if not (length_match := _CONTENT_LENGTH_RE.search(header)):
                return None
            block_end = offset + len(header) + int(length_match[1])
            return (
                (header, block_end + len(_RECORD_TERMINATOR))
                if read(block_end, len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
                else None
            )
        if len(buffer) < read_size or b"\n" in buffer[header_match.end() :]:
            return None
        read_size *= 8
    return None


def _inflate_gzip_member(read: RangeReader, offset: int) -> tuple[bytes, int] | None:
    """Decompress the gzip member at ``offset`` and return its content and end offset.

    Return None if the member is corrupt, is truncated or does not start like a WARC record.
    """
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    read_size = _READ_CHUNK_BYTES
    while not decompressor.eof:
        chunk = read(offset, read_size)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not RECORD_MAGIC.startswith(content[: len(RECORD_MAGIC)]):
            return None
        offset = offset + len(chunk)
        read_size = min(4 * read_size, 1 << 20)
    return bytes(content), offset - len(decompressor.unused_data)


def next_record_offset(read: RangeReader, offset: int, compressed: bool) -> int | None:
    """Return the offset of the next record, or None if no valid record starts at ``offset``."""
    result = (_inflate_gzip_member if compressed else _read_plain_header)(read, offset)
    return result and result[1]


def _parse_record(header: bytes, block: bytes) -> tuple[dict[str, str], bytes]:
    lines = _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:-2
    ]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, block
    http_header_end = _HTTP_HEADER_END_RE.search(block)
    return fields, block[http_header_end.end() :] if http_header_end else b""


def read_records(
    read: RangeReader, offset: int, stop: int, compressed: bool
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield the offset, header fields and payload of each record that starts in ``[offset, stop)``."""
    while offset < stop:
        result = (_inflate_gzip_member if compressed else _read_plain_header)(
            read, offset
        )
        if not result:
            raise ValueError(f"no whole WARC record at byte {offset}")
        content, end = result
        if compressed:
            member_records = read_records(
                lambda start, size: content[start : start + size],
                0,
                len(content),
                False,
            )
            yield from (
                (offset, fields, payload) for _, fields, payload in member_records
            )
        else:
            start = offset + len(content)
            yield offset, *_parse_record(
                content, read(start, end - len(_RECORD_TERMINATOR) - start)
            )
        offset = end
