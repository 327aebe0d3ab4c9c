"""Low-level WARC (ISO 28500) encoding and parsing, with one gzip member per record."""

import io
import re
import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

# Gzip header with the "sl" extra field, which stores the member's compressed and uncompressed
# sizes so that readers can skip it.
_MEMBER_HEADER_FORMAT = "<4s6s6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_GZIP_MTIME_XFL_OS = b"\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_READ_BYTES = 4_096
_HEADER_BYTES = 1_024
_GZIP_MAGIC = _GZIP_WITH_EXTRA[:3]
# Deflate writes incompressible data verbatim, in stored blocks smaller than this.
_COPIED_BLOCK_BYTES = 1 << 16


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated or contains data other than WARC records."""


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length and percent-encoding header control characters."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers)]
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    header = "\r\n".join([*escaped, f"Content-Length: {len(block)}", "", ""])
    return b"".join((header.encode(), block, RECORD_END))


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores the member's length."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    length = _MEMBER_HEADER_BYTES + len(deflated) + len(trailer)
    fields = (_GZIP_WITH_EXTRA, _GZIP_MTIME_XFL_OS, _SKIP_FIELD, length, len(record))
    return b"".join((struct.pack(_MEMBER_HEADER_FORMAT, *fields), deflated, trailer))


def open_archive(file: BinaryIO, start: int, stop: int) -> io.BufferedReader:
    """Open the records of one byte-range split as a decompressed, forward-seekable stream.

    Contiguous splits covering a file read each record exactly once. Gzipped files are split at
    members that start with a record. Uncompressed and single-member files are not splittable,
    so the first split reads them in full.
    """
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    size = file.seek(0, io.SEEK_END)
    if not is_gzip:
        file.seek(size if start else 0)
        return file
    split_start = _find_split_boundary(file, start, stop) if start else 0
    split_end = (
        _find_split_boundary(file, stop, size) if split_start < stop else split_start
    )
    file.seek(split_start)
    return io.BufferedReader(_Inflater(file, split_end), _HEADER_BYTES)


def read_record_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers keyed by lowercase name, or None at EOF.

    Leaves the stream at the start of the record's content block.
    """
    while (line := stream.readline(_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    headers = read_fields(stream) if line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError(
            f"no record with a Content-Length starts at {line[:40]!r}"
        )
    return headers


def read_fields(stream: BinaryIO, end: float = float("inf")) -> dict[str, str]:
    """Parse `Name: value` lines up to a blank line or offset `end`, joining repeated fields."""
    fields: dict[str, str] = {}
    name = None
    remaining = min(end - stream.tell(), 2**31)
    while (raw := stream.readline(remaining)).strip(b"\r\n"):
        remaining -= len(raw)
        line = raw.decode(errors="replace")
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, raising if the stream is truncated."""
    data = stream.read(length)
    if len(data) < length:
        raise MalformedArchiveError("the file ends inside a record")
    return data


def skip_record(stream: io.BufferedReader, end: int) -> None:
    """Seek past the record whose block ends at offset `end`, raising if it is truncated."""
    if not isinstance(stream.raw, _Inflater):
        # Uncompressed files allow seeking past EOF, so read the last byte to detect truncation.
        stream.seek(end - 1)
        read_exactly(stream, 1)
    stream.seek(end + len(RECORD_END))


def _find_split_boundary(file: BinaryIO, start: int, stop: int) -> int:
    """Return the offset of the first record boundary in the range, or `stop` if there is none."""
    for chunk_start in range(start, stop, _COPIED_BLOCK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(
            min(_COPIED_BLOCK_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_record_boundary(file, chunk_start + match.start()):
                return chunk_start + match.start()
    return stop


def _is_record_boundary(file: BinaryIO, offset: int) -> bool:
    """Check whether a top-level gzipped WARC record starts at `offset`.

    A payload may itself be an archive. Its nested members are rejected because decompression
    fails at the end of the enclosing stored block.
    """
    file.seek(offset)
    inflater = _Inflater(file, offset + _COPIED_BLOCK_BYTES)
    try:
        is_record = inflater.read(len(b"WARC/")) == b"WARC/"
        while is_record and inflater.read(_COPIED_BLOCK_BYTES):
            pass
    except MalformedArchiveError:
        return False
    return is_record


class _Inflater(io.RawIOBase):
    """Stream that lazily decompresses the gzip members starting before offset `stop`."""

    def __init__(self, file: BinaryIO, stop: int):
        self._file = file
        self._stop = stop
        self._member = None
        self._position = 0
        # The current member's (uncompressed, compressed) end offsets, if its header has sizes.
        self._ends = (None, None)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        while self._position < target:
            if target == self._ends[0]:
                self._file.seek(self._ends[1])
                self._member, self._position = None, target
            elif not self._inflate(min(target - self._position, 1 << 20)):
                raise MalformedArchiveError("the file ends inside a record")
        return self._position

    def _inflate(self, max_bytes: int) -> bytes:
        while self._member or self._start_member():
            deflated = self._member.unconsumed_tail or self._file.read(_READ_BYTES)
            try:
                data = self._member.decompress(deflated, max_bytes)
            except zlib.error as error:
                raise MalformedArchiveError(
                    f"a gzip member is damaged: {error}"
                ) from error
            if self._member.eof:
                self._file.seek(-len(self._member.unused_data), io.SEEK_CUR)
                self._member = None
            elif not deflated and not data:
                raise MalformedArchiveError("the file ends inside a gzip member")
            if data:
                self._position += len(data)
                return data
        return b""

    def _start_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        if not header or start >= self._stop:
            return False
        self._file.seek(start)
        self._member, self._ends = zlib.decompressobj(16 + zlib.MAX_WBITS), (None, None)
        header = header.ljust(_MEMBER_HEADER_BYTES)
        magic, _, field, member_size, inflated_size = struct.unpack(
            _MEMBER_HEADER_FORMAT, header
        )
        if (magic, field) == (_GZIP_WITH_EXTRA, _SKIP_FIELD):
            self._ends = (self._position + inflated_size, start + member_size)
        return True
