"""Parse and serialize the records of a single WARC file (ISO 28500), plain or gzip-compressed.

Each record is yielded as soon as its headers are parsed. Its content block is read lazily, or skipped with a seek if
not requested. Gzip members do not store their compressed length, so this module writes it to an extra field that
other tools ignore. In gzip files written by other tools, skipped blocks are decompressed and discarded.
"""

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from stayline.errors import ValidationError

GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with no mtime or filename. Its only extra field, "WL", holds the 8-byte size of the rest of the member.
SIZED_GZIP_HEADER = (
    GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"WL\x08\x00"
)

MAX_HEADER_BYTES = 2**26
CHUNK_BYTES = 2**16
RECORD_END = b"\r\n\r\n"
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


class Record:
    """A WARC record with headers keyed by lowercase name. Its block is readable only until the next record is read."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise ValidationError("A WARC record has no valid Content-Length")
        self.headers = headers
        self.length = int(headers["content-length"])
        self._stream, self._unread = stream, self.length

    def block(self) -> bytes:
        """Read and return the record's content block."""
        content, self._unread = self._stream.read(self.length), 0
        if len(content) < self.length:
            raise ValidationError("A WARC record is cut short")
        return content

    def pass_over(self) -> None:
        """Advance the stream past this record, skipping any unread content."""
        self._stream.seek(self._unread, io.SEEK_CUR)
        if not self._stream.readline(len(RECORD_END)):
            raise ValidationError("A WARC record is cut short")


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of a file in order. If a header is repeated, its first value is used."""
    while (prefix := file.read(len(SIZED_GZIP_HEADER) + 8)).startswith(
        SIZED_GZIP_HEADER
    ):
        end = file.tell() + int.from_bytes(prefix[-8:], "little")
        member = io.BufferedReader(_GzipMemberReader(prefix, file, end), 1024)
        yield Record(_read_headers(member) or {}, member)
        file.seek(end - 1)
        if not file.read(1):
            raise ValidationError("A WARC record is cut short")
    file.seek(-len(prefix), io.SEEK_CUR)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(GZIP_MAGIC)
        else file
    )
    while (headers := _read_headers(stream)) is not None:
        record = Record(headers, stream)
        yield record
        record.pass_over()


def serialize_record(
    headers: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting headers that are None and percent-encoding control characters in the rest."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    escaped = [
        CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *escaped, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )
    if not compress:
        return record
    body = zlib.compress(record, 3, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return SIZED_GZIP_HEADER + len(body).to_bytes(8, "little") + body


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head and raw, undecoded body."""
    match = END_OF_HEADERS.search(block)
    return (block[: match.start()], block[match.end() :]) if match else (block, b"")


def format_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in the WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at the end of the stream."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValidationError("A WARC record does not start with its version")
    fields, remaining_bytes = [], MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise ValidationError(
                "The headers of a WARC record are cut short or too long"
            )
        remaining_bytes -= len(line)
        fields.append(
            fields.pop() + b" " + line.strip()
            if fields and line[:1] in b" \t"
            else line.strip()
        )
    parsed_fields = (
        field.decode(errors="replace").partition(":") for field in reversed(fields)
    )
    return {name.lower(): value.strip(" \t") for name, _, value in parsed_fields}


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses one gzip member. The checksum is verified when the end is reached."""

    def __init__(self, gzip_header: bytes, file: BinaryIO, end: int):
        self._file, self._end = file, end
        self._state = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._state.decompress(gzip_header)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(
                min(CHUNK_BYTES, self._end - self._file.tell())
            )
            if content := self._state.decompress(compressed, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                break
        return 0
