"""Parse and serialize WARC records (ISO 28500). Headers are parsed first, and content blocks are read lazily."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

# A gzip header as written by crawlers: its only extra field, "sl", holds the compressed and uncompressed member size.
_SIZED_HEADER_FORMAT = "<4s6x6sII"
_HEADER_BYTES = struct.calcsize(_SIZED_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SIZE_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_WBITS = 31
_INFLATE_STEP = 512
# Read limit for the version line, since a non-WARC file may contain no line breaks.
_VERSION_BYTES = 256
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


@dataclass
class Record:
    """A record's headers, keyed by lower-case name, with ``stream`` positioned at the start of its content block."""

    headers: dict[str, str]
    stream: BinaryIO
    unread: int

    def block(self) -> bytes:
        block, expected, self.unread = self.stream.read(self.unread), self.unread, 0
        if len(block) < expected:
            raise ValueError("a record is cut off")
        return block


def format_record(headers: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in the others."""
    lines = (f"{name}: {value}" for name, value in headers if value is not None)
    head = "".join(
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", line) + "\r\n"
        for line in lines
    )
    return (
        f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its size, so readers can skip it without decompressing."""
    body = zlib.compress(record, level)[2:-4] + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _SIZED_HEADER_FORMAT,
            _GZIP_WITH_EXTRA,
            _SIZE_FIELD,
            _HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def scan_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file from ``start``, which must be a record boundary, to ``end``."""
    while start < end:
        file.seek(start)
        header = file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
        magic, extra_field, size, _ = struct.unpack(_SIZED_HEADER_FORMAT, header)
        file.seek(start)
        if (magic, extra_field) == (_GZIP_WITH_EXTRA, _SIZE_FIELD) and size:
            member = io.BufferedReader(_GzipMemberReader(file), _INFLATE_STEP)
            if record := _read_next_record(member):
                yield record
                if not record.unread:
                    # Read to the end of the member to verify its checksum.
                    member.read()
            start += size
        elif magic[:2] == _GZIP_WITH_EXTRA[:2]:
            yield from _scan_sequential(
                gzip.GzipFile(fileobj=file, mode="rb"), float("inf")
            )
            return
        else:
            yield from _scan_sequential(file, end)
            return


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and body, decoding any chunked transfer encoding."""
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        chunks = []
        offset = 0
        size_pattern = re.compile(rb"([0-9a-fA-F]+)(;[^\r]*)?\r\n")
        while match := size_pattern.match(body, offset):
            offset = match.end() + int(match[1], 16) + 2
            chunks.append(body[match.end() : offset - 2])
        # Some crawlers decode the body but keep the Transfer-Encoding header.
        body = b"".join(chunks) if chunks else body
    return head.decode(errors="replace"), body


def _scan_sequential(stream: BinaryIO, end: float) -> Iterator[Record]:
    while record := _read_next_record(stream, end - stream.tell()):
        yield record
        stream.seek(record.unread, io.SEEK_CUR)


def _read_next_record(
    stream: BinaryIO, remaining_bytes: float = float("inf")
) -> Record | None:
    """Return the next record if it starts within ``remaining_bytes``, otherwise None. Headers may have any length."""
    while (line := stream.readline(_VERSION_BYTES)).isspace():
        remaining_bytes -= len(line)
    if not line or remaining_bytes <= 0:
        return None
    if not (line.startswith(b"WARC/") and line.endswith(b"\n")):
        raise ValueError(f"expected the start of a record, not {line[:20]!r}")
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return Record(headers, stream, int(headers["content-length"]))


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed and not self._inflater.eof:
                raise ValueError("a record is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
