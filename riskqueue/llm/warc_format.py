"""Read and write WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINES = (b"\r\n", b"\n")
_MAX_LINE_BYTES = 1 << 20
_SKIP_BYTES = 1 << 16
_READ_BYTES = 1 << 10

# Gzip header with the "sl" extra field, which holds the member's compressed and uncompressed sizes.
_SIZED_HEADER = struct.Struct("<4s6s6sII")
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_GZIP_MTIME_XFL_OS = b"\x00\x00\x00\x00\x00\xff"
_GZIP_SIZES_EXTRA_FIELD = b"\x0c\x00sl\x08\x00"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


class WarcRecord:
    """A WARC record with parsed headers (keyed by lowercase name) and a lazily read block."""

    def __init__(self, stream: BinaryIO, offset: int) -> None:
        self.offset = offset
        self.headers = _fields(iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError(
                f"The record at byte {offset} has no valid Content-Length"
            )
        self._stream, self._unread = stream, int(length)

    def read_http_head(self) -> tuple[int | None, dict[str, str] | None]:
        """Read the HTTP status and headers, or return (None, None) for a non-HTTP block."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, None
        protocol, status, *_ = *self._line().split(), b"", b""
        is_status_line = (
            protocol.startswith(b"HTTP/") and len(status) == 3 and status.isdigit()
        )
        return int(status) if is_status_line else None, _fields(iter(self._line, b""))

    def read_rest(self) -> bytes:
        """Read the remainder of the block."""
        return self._take(self._unread)

    def skip_rest(self) -> None:
        """Skip the remainder of the block without loading it into memory."""
        if self._unread and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._take(min(self._unread, _SKIP_BYTES))

    def _line(self) -> bytes:
        line = self._stream.readline(min(self._unread, _MAX_LINE_BYTES))
        self._unread -= len(line)
        return line

    def _take(self, size: int) -> bytes:
        content = self._stream.read(size)
        if len(content) < size:
            raise CorruptArchiveError(f"The record at byte {self.offset} is cut short")
        self._unread -= size
        return content


def read_records(
    file: BinaryIO, start: int, end: int, compressed: bool
) -> Iterator[WarcRecord]:
    """Yield the records that start in the byte range [`start`, `end`).

    Each record is valid only until the iterator advances. Unread blocks are skipped, although a
    gzip member with no size field still has to be decompressed to find where it ends.
    """
    file.seek(start)
    while (offset := file.tell()) < end:
        if compressed:
            yield from _read_member_records(file, offset)
        elif record := _read_next_record(file, offset):
            yield record
            record.skip_rest()


def encode_record(headers: Mapping[str, str], block: bytes, compressed: bool) -> bytes:
    """Serialize a complete record, adding the `Content-Length` header."""
    warc_header = encode_headers(
        "WARC/1.1", {**headers, "Content-Length": str(len(block))}
    )
    record = b"".join((warc_header, block, b"\r\n\r\n"))
    if not compressed:
        return record
    body = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    sizes = (_SIZED_HEADER.size + len(body) + len(trailer), len(record))
    gzip_header = _SIZED_HEADER.pack(
        _GZIP_WITH_EXTRA, _GZIP_MTIME_XFL_OS, _GZIP_SIZES_EXTRA_FIELD, *sizes
    )
    return gzip_header + body + trailer


def encode_headers(first_line: str, fields: Mapping[str, str]) -> bytes:
    """Serialize a header section, escaping line breaks to prevent header injection."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, unfolding continuations and comma-joining duplicates."""
    fields, name = {}, None
    for line in lines:
        if line in _BLANK_LINES:
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name is not None:
            fields[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_next_record(stream: BinaryIO, offset: int) -> WarcRecord | None:
    """Read the record starting at the next line, or return None if that line is blank."""
    line = stream.readline(_MAX_LINE_BYTES)
    if line in _BLANK_LINES:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"No record begins at byte {offset}")
    return WarcRecord(stream, offset)


def _read_member_records(file: BinaryIO, offset: int) -> Iterator[WarcRecord]:
    header = file.read(_SIZED_HEADER.size).ljust(_SIZED_HEADER.size)
    magic, _, extra_field, member_size, _ = _SIZED_HEADER.unpack(header)
    has_size = (magic, extra_field) == (
        _GZIP_WITH_EXTRA,
        _GZIP_SIZES_EXTRA_FIELD,
    ) and member_size > _SIZED_HEADER.size
    file.seek(offset)
    stream = io.BufferedReader(_GzipMemberReader(file), _READ_BYTES)
    while stream.peek(1):
        if record := _read_next_record(stream, offset):
            yield record
            if has_size:
                file.seek(offset + member_size - 1)
                if not file.read(1):
                    raise CorruptArchiveError(
                        f"The record at byte {offset} is cut short"
                    )
                return
            record.skip_rest()


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member, leaving the file positioned just past it at EOF."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        read_size = max(len(buffer), _READ_BYTES)
        while not content and not self._inflater.eof:
            compressed_chunk = self._inflater.unconsumed_tail or self._file.read(
                read_size
            )
            try:
                content = self._inflater.decompress(compressed_chunk, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"A gzip member is damaged: {error}"
                ) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed_chunk and not content:
                raise CorruptArchiveError("A gzip member is cut short")
        buffer[: len(content)] = content
        return len(content)
