"""Serialization and parsing of a single WARC record (ISO 28500), uncompressed or as its own gzip member."""

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

# read(size, offset) returns up to ``size`` bytes starting at ``offset``.
Reader = Callable[[int, int], bytes]

_DOUBLE_CRLF = b"\r\n\r\n"
_HEADER_REGEX = re.compile(
    rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_PARTIAL_HEADER_REGEX = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*[^\r\n]*\r?"
)
_INFLATE_CHUNK_BYTES = 1 << 13
_GZIP_WBITS = 31


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: its header fields with lower-case names, its content block, and the next record's offset."""

    fields: Mapping[str, str]
    block: bytes | None
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block, without HTTP headers if it is an HTTP message. Transfer encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def format_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting fields whose value is ``None``. Values must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + _DOUBLE_CRLF
    )
    if not compress:
        return header + block + _DOUBLE_CRLF
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(header + block + _DOUBLE_CRLF) + compressor.flush()


def parse_record(read: Reader, offset: int, with_block: bool) -> WarcRecord | None:
    """Parse the record at ``offset``, or return ``None`` if no complete, well-formed record starts there."""
    parse = (
        _parse_gzip_member
        if read(len(GZIP_MAGIC), offset) == GZIP_MAGIC
        else _parse_plain_record
    )
    return parse(read, offset, with_block)


def _parse_plain_record(
    read: Reader, offset: int, with_block: bool
) -> WarcRecord | None:
    size = _INFLATE_CHUNK_BYTES
    while len(data := read(size, offset)) == size and _PARTIAL_HEADER_REGEX.fullmatch(
        data
    ):
        size *= 4
    header = _parse_header(data)
    if header is None:
        return None
    fields, start, end = header
    if read(len(_DOUBLE_CRLF), offset + end) != _DOUBLE_CRLF:
        return None
    return WarcRecord(
        fields,
        read(end - start, offset + start) if with_block else None,
        offset + end + len(_DOUBLE_CRLF),
    )


def _parse_gzip_member(
    read: Reader, offset: int, with_block: bool
) -> WarcRecord | None:
    """Parse a gzipped record. Without ``with_block``, buffer little more than the header, whatever the record size."""
    chunks, size, successor = [], 0, None
    should_buffer = True
    next_check_size = _INFLATE_CHUNK_BYTES
    for chunk, successor in _inflate(read, offset):
        size += len(chunk)
        if should_buffer:
            chunks.append(chunk)
            if not with_block and size >= next_check_size:
                should_buffer = bool(_PARTIAL_HEADER_REGEX.fullmatch(b"".join(chunks)))
                next_check_size = 4 * size
    data = b"".join(chunks)
    header = _parse_header(data)
    if successor is None or header is None:
        return None
    fields, start, end = header
    if end + len(_DOUBLE_CRLF) != size:
        return None
    return WarcRecord(fields, data[start:end] if with_block else None, successor)


def _inflate(read: Reader, offset: int) -> Iterator[tuple[bytes, int | None]]:
    """Yield a gzip member's decompressed chunks. The last is paired with its end offset, unless it is corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof and (compressed := read(_INFLATE_CHUNK_BYTES, offset)):
        offset += len(compressed)
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            return
        yield chunk, (
            offset - len(decompressor.unused_data) if decompressor.eof else None
        )


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return the header fields and the content block's start and end offsets, or ``None`` if the header is invalid."""
    header = _HEADER_REGEX.match(data)
    if header is None:
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return None
    return fields, header.end(), header.end() + int(content_length)
