"""WARC 1.1 records and their Zstandard container format: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a compressed frame, any skippable frame, and the skippable frame that stores the dictionary.
_FRAME = 0xFD2FB528
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY = 0x184D2A5D
_MAX_DICTIONARY_BYTES = 16 << 20
_TRAINED_DICTIONARY_BYTES = 64 << 10

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


class WarcRecord(NamedTuple):
    """A parsed record: the WARC and HTTP header fields, keyed by lower-case name, and the payload."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields and adding the block's ``Content-Length``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def _split_header(content: bytes, strict: bool) -> tuple[str, dict[str, str], bytes]:
    """Return the start line, header fields and body. Values of a repeated field are joined with commas."""
    header, separator, body = content.partition(_BLANK_LINE)
    if strict and not separator:
        raise ArchiveError("the header does not end")
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and name:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise ArchiveError("a header line is not a named field")
    return start_line, fields, body


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise ArchiveError(f"{field_name} does not match")


def parse_record(content: bytes) -> WarcRecord:
    """Parse ``content`` as exactly one well-formed record, validating its declared length and digests."""
    version, fields, body = _split_header(content, strict=True)
    if version not in _VERSIONS:
        raise ArchiveError("the version line is unknown")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise ArchiveError("the record does not end with a blank line")
    if (fields["content-length"].lstrip("0") or "0") != str(len(block)):
        raise ArchiveError(
            f"content-length does not match the block of {len(block)} bytes"
        )
    _verify_digest(fields, "warc-block-digest", block)

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        _, http_fields, payload = _split_header(block, strict=False)
    # Truncated, segmented and transfer-encoded records don't store the exact bytes that the payload digest covers.
    skip_digest = {
        "warc-truncated",
        "warc-segment-number",
    } & fields.keys() or "transfer-encoding" in http_fields
    if fields["warc-type"] != "revisit" and not skip_digest:
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, http_fields, payload)


def create_archive_compressor(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the leading dictionary frame and a compressor that uses it."""
    # Repeat and truncate the samples: training needs a few dozen, and gains little from the tail of a long one.
    samples = [sample[: 16 << 10] for sample in samples] * (1 + 32 // len(samples))
    dict_size = min(_TRAINED_DICTIONARY_BYTES, max(sum(map(len, samples)) // 16, 1024))
    dictionary = zstandard.train_dictionary(dict_size, samples, k=256, d=8, level=level)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        _DICTIONARY.to_bytes(4, "little")
        + len(compressed_dict).to_bytes(4, "little")
        + compressed_dict
    )
    return frame, zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise ArchiveError("the archive is cut off")
    return content


def _read_uint_le(stream: BinaryIO, size: int) -> int:
    return int.from_bytes(_read_exact(stream, size), "little")


def _skip_bytes(stream: BinaryIO, size: int) -> None:
    if size:
        stream.seek(size - 1, 1)
        _read_exact(stream, 1)


def decompress(
    stream: BinaryIO,
    length: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> bytes:
    """Decompress the ``length``-byte frame at the current stream position, failing if it exceeds ``max_bytes``."""
    try:
        if (
            length > max_bytes
            or zstandard.frame_content_size(frame := _read_exact(stream, length))
            > max_bytes
        ):
            raise ArchiveError(f"a frame holds more than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise ArchiveError(f"a frame cannot be decoded: {error}") from error


def create_archive_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor, loading the dictionary from the leading skippable frame if there is one."""
    stream.seek(0)
    if int.from_bytes(stream.read(4), "little") != _DICTIONARY:
        return zstandard.ZstdDecompressor()
    if (length := _read_uint_le(stream, 4)) > _MAX_DICTIONARY_BYTES:
        raise ArchiveError("the dictionary is too large")
    dictionary = _read_exact(stream, length)
    if int.from_bytes(dictionary[:4], "little") == _FRAME:
        stream.seek(8)
        dictionary = decompress(
            stream, length, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the dictionary cannot be loaded: {error}") from error


def iter_frames(stream: BinaryIO, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each compressed frame in a byte range, parsing only headers (RFC 8878)."""
    while start < stop:
        stream.seek(start)
        magic = _read_uint_le(stream, 4)
        if magic in _SKIPPABLE:
            _skip_bytes(stream, _read_uint_le(stream, 4))
        elif magic == _FRAME:
            flags = _read_uint_le(stream, 1)
            single_segment = flags >> 5 & 1
            _skip_bytes(
                stream,
                1
                - single_segment
                + (0, 1, 2, 4)[flags & 3]
                + (single_segment, 2, 4, 8)[flags >> 6],
            )
            block_header = 0
            while not block_header & 1:
                block_header = _read_uint_le(stream, 3)
                is_rle_block = block_header >> 1 & 3 == 1
                _skip_bytes(stream, 1 if is_rle_block else block_header >> 3)
            _skip_bytes(stream, flags & 4)
        else:
            raise ArchiveError("no frame starts here")
        offset, start = start, stream.tell()
        if magic == _FRAME:
            yield offset, start - offset
