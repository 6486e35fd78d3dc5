"""Encode individual WARC (ISO 28500) records and scan for them in possibly corrupt files.

A `.warc.gz` file has one gzip member per record, and a `.warc` file stores records uncompressed.
Files are read in chunks, so neither a large record nor a long corrupt range is ever fully loaded
into memory.
"""

import base64
import gzip
import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**13
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(warc-record-id|warc-target-uri|warc-block-digest|content-length):([^\r]*)",
    re.I,
)
# Matches a control character, or a line that is neither a field nor a continuation line.
_INVALID_HEADER_PATTERN = re.compile(rb"[\x00-\x08\x0e-\x1f]|\r\n[^:\r \t][^:\r]*+\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Segment(NamedTuple):
    """A byte range containing either a stored record or an unreadable gap between records.

    `is_verified` is whether the block matches the header's digest, or None if there is no digest.
    """

    offset: int
    length: int
    digest: str
    is_record: bool
    record_id: str | None = None
    url: str | None = None
    is_verified: bool | None = None


class _RecordParser:
    """Incremental record parser. Buffers a header of any length and only hashes the block."""

    def __init__(self) -> None:
        self.header = bytearray()
        self.fields: dict[str, str] | None = None
        self.block_length: int | None = None
        self._block_digest = None
        self._unhashed = 0

    def take(self, chunk: bytes) -> bool:
        """Consume a chunk and return whether the input so far could still be a valid record."""
        if self.fields is None:
            search_start = max(0, len(self.header) - len(_BLANK_LINE))
            self.header += chunk
            if (end := self.header.find(_BLANK_LINE, search_start)) >= 0:
                chunk = self.header[end + len(_BLANK_LINE) :]
                del self.header[end:]
                self._begin_block()
            has_valid_prefix = _WARC_MAGIC.startswith(self.header[: len(_WARC_MAGIC)])
            if not has_valid_prefix or _INVALID_HEADER_PATTERN.search(
                self.header, search_start
            ):
                return False
        if self._block_digest and self._unhashed > 0:
            self._block_digest.update(chunk[: self._unhashed])
            self._unhashed -= len(chunk)
        return True

    def as_segment(self, offset: int, length: int, digest: str) -> Segment | None:
        if self.fields is None or not self.header.startswith(_WARC_MAGIC):
            return None
        identifiers = self.fields.get("warc-record-id"), self.fields.get(
            "warc-target-uri"
        )
        return Segment(offset, length, digest, True, *identifiers, self._is_verified())

    def _begin_block(self) -> None:
        matches = _HEADER_FIELD_PATTERN.findall(self.header)
        self.fields = {
            n.decode().lower(): v.decode(errors="replace").strip() for n, v in matches
        }
        if re.fullmatch("[0-9]{1,18}", self.fields.get("content-length", "")):
            self.block_length = self._unhashed = int(self.fields["content-length"])
            algorithm = (
                self.fields.get("warc-block-digest", "").partition(":")[0].lower()
            )
            self._block_digest = (
                hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None
            )

    def _is_verified(self) -> bool | None:
        if self._block_digest is None:
            return None
        digest = self._block_digest.digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower()
        return (
            self.fields["warc-block-digest"].partition(":")[2].rstrip("=").lower()
            in encodings
        )


def encode_record(
    page_id: int | None,
    url: str | None,
    html: bytes,
    captured_at: datetime,
    location: str = "",
) -> bytes:
    """Encode a page as a `resource` record whose id depends only on the page and `location`."""
    digest = hashlib.sha256(html).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{location} {page_id} {url} {digest}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + html + _BLANK_LINE


def compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=3, mtime=0)


def iter_segments(
    file: BinaryIO, size: int, compressed: bool, start: int, end: int, gap_bytes: int
) -> Iterator[Segment]:
    """Yield the records that start in `[start, end)` and the unreadable gaps around them.

    A gap starts after one of these records or at a multiple of `gap_bytes` in the range, and ends
    at the next record or multiple. Splits that cover a file therefore include every byte in a
    segment with a SHA-256 digest. A multiple may fall inside a record from an earlier split, which
    cannot be detected here; the caller must drop the gap that starts there.
    """
    magic, read_record = (
        (_GZIP_MAGIC, _read_gzip_record)
        if compressed
        else (_WARC_MAGIC, _read_plain_record)
    )

    def find_first_record(position: int, limit: int) -> Segment | None:
        candidates = (
            read_record(file, offset, size)
            for offset in _find_magic_offsets(file, magic, position, limit)
        )
        return next(filter(None, candidates), None)

    position = start + -start % gap_bytes
    if record := find_first_record(start, min(position, end)):
        position = record.offset
    while position < (size if position % gap_bytes else end):
        limit = min(size, (position // gap_bytes + 1) * gap_bytes)
        record = read_record(file, position, size) or find_first_record(
            position + 1, limit
        )
        gap_end = record.offset if record else limit
        if gap_end > position:
            yield Segment(
                position,
                gap_end - position,
                _hash_range(file, position, gap_end),
                False,
            )
        if gap_end >= end:
            return
        if record:
            yield record
        position = gap_end + record.length if record else limit


def _read_gzip_record(file: BinaryIO, offset: int, size: int) -> Segment | None:
    """Read the gzipped record at `offset`, or return None if it is truncated or corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    parser = _RecordParser()
    digest, length = hashlib.sha256(), 0
    for chunk in _iter_chunks(file, offset, size):
        try:
            if not parser.take(decompressor.decompress(chunk)):
                return None
        except zlib.error:
            return None
        consumed = len(chunk) - len(decompressor.unused_data)
        digest.update(chunk[:consumed])
        length += consumed
        if decompressor.eof:
            return parser.as_segment(offset, length, digest.hexdigest())
    return None


def _read_plain_record(file: BinaryIO, offset: int, size: int) -> Segment | None:
    """Read the uncompressed record at `offset`, or return None if its header or length is invalid."""
    header_parser = _RecordParser()
    for chunk in _iter_chunks(file, offset, size):
        if not header_parser.take(chunk):
            return None
        if header_parser.fields is not None:
            break
    if header_parser.block_length is None:
        return None
    end = (
        offset
        + len(header_parser.header)
        + header_parser.block_length
        + 2 * len(_BLANK_LINE)
    )
    if (
        end > size
        or b"".join(_iter_chunks(file, end - len(_BLANK_LINE), end)) != _BLANK_LINE
    ):
        return None
    parser, digest = _RecordParser(), hashlib.sha256()
    for chunk in _iter_chunks(file, offset, end):
        parser.take(chunk)
        digest.update(chunk)
    return parser.as_segment(offset, end - offset, digest.hexdigest())


def _hash_range(file: BinaryIO, start: int, end: int) -> str:
    digest = hashlib.sha256()
    for chunk in _iter_chunks(file, start, end):
        digest.update(chunk)
    return digest.hexdigest()


def _iter_chunks(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    file.seek(start)
    for position in range(start, end, _CHUNK_BYTES):
        yield file.read(min(_CHUNK_BYTES, end - position))


def _find_magic_offsets(
    file: BinaryIO, magic: bytes, start: int, end: int
) -> Iterator[int]:
    for position in range(start, end, _CHUNK_BYTES):
        file.seek(position)
        chunk = file.read(min(_CHUNK_BYTES, end - position) + len(magic) - 1)
        yield from (
            position + match.start() for match in re.finditer(re.escape(magic), chunk)
        )
