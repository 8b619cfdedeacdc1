"""Serialise and parse WARC 1.1 records, recovering the valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_FIELD_PATTERN = re.compile(
    rb"([\w!#$%&'*+.^`|~-]++):((?:[^\x00-\x08\x0a-\x1f]++|\r\n[ \t])*+)\r\n"
)
_LINE_FOLD_PATTERN = re.compile(rb"\r\n[ \t]+")
# The end of a URL can match a version line. Each match is another recovery point from which the
# rest of the header is reparsed, so a header with more matches than URL fields counts as corrupt.
_MAX_VERSION_MARKERS = 4
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated WARC record. If compressed, its offset and length refer to its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and adding the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def gzip_member(data: bytes, level: int = 4) -> bytes:
    """Compress ``data`` into one gzip member, omitting the timestamp for deterministic output."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def parse_archive(
    archive: bytes, compressed: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield records and corrupt ranges in order. Gzip members and plain records may be mixed.

    After a validation error, parsing resumes at the next gzip header or version line that passes
    all checks. The search starts one byte into the corrupt record, as its length cannot be trusted.
    """
    start_pattern = _RECORD_START_PATTERN if compressed else _VERSION_LINE
    position, first_error = 0, None
    while position < len(archive):
        is_gzip = compressed and archive.startswith(_GZIP_MAGIC, position)
        try:
            entries, end = (_read_gzip_member if is_gzip else _read_record)(
                archive, position
            )
        except _CorruptRecordError as exc:
            first_error = first_error or (position, str(exc))
            candidate = start_pattern.search(archive, position + 1)
            position = candidate.start() if candidate else len(archive)
            continue
        if first_error:
            yield CorruptRange(
                first_error[0], position - first_error[0], first_error[1]
            )
        yield from entries
        position, first_error = end, None
    if first_error:
        yield CorruptRange(first_error[0], position - first_error[0], first_error[1])


def _read_gzip_member(
    archive: bytes, start: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    decompressor, parts, end = zlib.decompressobj(_GZIP_WBITS), [], start
    while not decompressor.eof:
        chunk = archive[end : end + _DECOMPRESS_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        end += len(chunk) - len(decompressor.unused_data)
    entries = parse_archive(b"".join(parts), compressed=False)
    return (entry._replace(offset=start, length=end - start) for entry in entries), end


def _read_record(archive: bytes, start: int) -> tuple[list[Record], int]:
    version_match = _VERSION_LINE.match(archive, start)
    if not version_match:
        raise _CorruptRecordError("no version line")
    headers, block_start = _read_header_fields(archive, version_match.end())
    block_end = block_start + int(headers["content-length"])
    if not archive.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("no record end after the stated length")
    block = archive[block_start:block_end]
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest mismatch")
    end = block_end + len(_BLANK_LINE)
    return [Record(start, end - start, headers, block)], end


def _read_header_fields(archive: bytes, position: int) -> tuple[dict[str, str], int]:
    """Return the header fields keyed by lowercase name, and the offset where the header ends.

    Repeated fields are joined with commas. Parsing stops at the first malformed line, which keeps
    the scan through corrupt data linear.
    """
    fields, marker_count = {}, 0
    while not archive.startswith(b"\r\n", position):
        field_match = _HEADER_FIELD_PATTERN.match(archive, position)
        if not field_match:
            raise _CorruptRecordError("malformed header")
        name, position = field_match[1].decode().lower(), field_match.end()
        value = (
            _LINE_FOLD_PATTERN.sub(b" ", field_match[2])
            .decode(errors="replace")
            .strip(" \t")
        )
        marker_count += bool(_VERSION_LINE.search(field_match[0]))
        if (
            name in fields
            and name in _REQUIRED_FIELDS
            or marker_count > _MAX_VERSION_MARKERS
        ):
            raise _CorruptRecordError("header runs into the next one")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed length")
    return fields, position + 2


def _digest_matches(digest_header: str, data: bytes) -> bool:
    """Check ``data`` against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32.rstrip("="))
