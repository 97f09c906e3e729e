from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from struct import pack, unpack_from

import pytest
import zstandard
from pyspark.errors import PythonException

from highground.llm import queries, warc
from tests.formats import write_files
from tests.llm.corpus import generate_text, read_sample_rows, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(block: bytes, *extra_fields: str) -> bytes:
    """Build a WARC record manually so the reader is tested independently of the writer."""
    fields = [
        "WARC/1.0",
        "warc-type: resource",
        "WARC-Record-ID: <urn:test:1>",
        "WARC-Date: 2024-01-01T00:00:00Z",
    ]
    header = "\r\n".join([*fields, *extra_fields, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack("<II", magic, len(content)) + content


def test_reads_third_party_archives_across_multiple_splits(spark, tmp_path):
    blocks = [generate_text(n, 60).encode() for n in range(200)] + [
        b"",
        b"\0" * 400_000,
        pack("<I", 0xFD2FB528) + b"\r\n" * 2,
    ]
    records = [
        make_warc_record(block, "X-Note: folded\r\n over two lines") for block in blocks
    ]
    dictionary = zstandard.train_dictionary(4_096, records)
    frames = b"".join(
        map(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            ).compress,
            records,
        )
    )
    unsized_frames = map(
        zstandard.ZstdCompressor(write_content_size=False).compress, records
    )
    archives = {
        "raw.warc.zst": make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + frames,
        "a folder/packed.warc.zst": make_skippable_frame(
            0x184D2A5D, zstandard.compress(dictionary.as_bytes())
        )
        + frames,
        "plain.warc.zst": make_skippable_frame(0x184D2A50, b"extension").join(
            unsized_frames
        ),
    }
    write_files(tmp_path, archives | {"empty.warc.zst": b"", "notes.txt": "no archive"})
    rows = (
        warc.read_records(spark, str(tmp_path), bytes_per_task=5_000)
        .orderBy("offset")
        .collect()
    )
    assert len(rows) == 3 * len(blocks)
    assert {row.fields["x-note"] for row in rows} == {"folded over two lines"}
    for name in archives:
        assert [row.payload for row in rows if row.path.endswith(name)] == blocks


def test_reports_corrupt_records_and_continues_unless_strict(spark, tmp_path):
    # These records and frames are intentionally corrupted.
    valid_record = make_warc_record(b"sound")
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    corrupt_frames = {
        "version line": compress(valid_record.replace(b"WARC/1.0", b"WARC/9.9")),
        "lacks warc-date": compress(valid_record.replace(b"WARC-Date", b"WARC-Time")),
        "not a named field": compress(make_warc_record(b"x", "no colon")),
        "header does not end": compress(valid_record[:30]),
        "block of 4 bytes": compress(valid_record.replace(b"sound", b"soun")),
        "content-length does not match": compress(valid_record + valid_record),
        "blank line": compress(valid_record[:-1]),
        "warc-block-digest": compress(
            make_warc_record(b"x", f"WARC-Block-Digest: sha1:{sha1(b'y')}")
        ),
        "warc-payload-digest": compress(
            make_warc_record(b"x", f"WARC-Payload-Digest: sha1:{sha1(b'y')}")
        ),
        "cannot be decoded": compress(valid_record)[:-4] + b"\0\0\0\0",
        "more than 1000 bytes": compress(make_warc_record(b"x" * 1_000)),
    }
    valid_frame = compress(valid_record)
    recoverable = {
        f"{error}.warc.zst": valid_frame + corrupt_frame + valid_frame
        for error, corrupt_frame in corrupt_frames.items()
    }
    unrecoverable = {
        "cut off.warc.zst": valid_frame + valid_frame[:-9],
        "no frame starts.warc.zst": valid_frame + gzip.compress(valid_record),
    }
    input_dir = write_files(tmp_path, recoverable | unrecoverable)
    all_rows = (
        warc.read_records(spark, input_dir, strict=False, max_record_bytes=1_000)
        .orderBy("offset")
        .collect()
    )
    for name in recoverable | unrecoverable:
        rows = [row for row in all_rows if row.path.endswith(f"/{name}")]
        assert [row.payload for row in rows] == [b"sound", None] + [b"sound"] * (
            name in recoverable
        )
        assert rows[1].offset == len(valid_frame)
        assert name.removesuffix(".warc.zst") in rows[1].error
    with pytest.raises(
        PythonException, match=f"at byte {len(valid_frame)}: the archive is cut off"
    ):
        warc.read_records(spark, f"{input_dir}/cut off.warc.zst").collect()


def test_written_archives_conform_to_warc_zstd_format(frame, tmp_path):
    pages_df = frame(
        [(2, "http://b.example/", "<p>é</p>"), (1, "http://a.example/", "<p>é</p>")],
        PAGE_SCHEMA,
    ).coalesce(1)
    summary_df = warc.write_pages(
        pages_df, str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC)
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, length = unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    frames = content[8 + length :]
    decompressor = zstandard.ZstdDecompressor(dictionary)
    revisit = decompressor.decompress(frames)
    response = decompressor.stream_reader(
        io.BytesIO(frames), read_across_frames=True
    ).read()[len(revisit) :]

    assert (magic, summary_df.first().records) == (0x184D2A5D, 2)
    assert zstandard.get_frame_parameters(frames).dict_id == dictionary.dict_id() != 0
    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert response.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
    assert response.split(b"\r\n")[2].replace(b"Record-ID", b"Refers-To") in revisit
    assert (
        b"Target-URI: http://a.example/\r\nWARC-Refers-To-Date: 2024-05-06T00:00:00Z"
        in revisit
    )
    assert b"<p>" not in revisit
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, str(tmp_path))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("least", "empty_copy"), [(0, ("revisit", 1)), (1, ("response", None))]
)
def test_handles_edge_case_rows(spark, frame, tmp_path, least, empty_copy):
    long_html = generate_text(1, 600_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "a b\r\nX: é", ""),
        (3, "u", long_html),
        (4, "u", long_html),
        (None, "u", long_html),
    ]
    pages_df = add_conflicting_columns(
        frame([*rows, *[(5, "u", warc_like_html)] * 2], PAGE_SCHEMA)
    )
    warc.write_pages(pages_df, str(tmp_path), min_revisit_bytes=least)
    assert warc.records_to_pages(warc.read_records(spark, str(tmp_path))).orderBy(
        "page_id"
    ).collect() == [
        (
            None,
            "u",
            "response",
            None,
            long_html.encode(),
            len(long_html),
            sha1(long_html.encode()),
        ),
        (1, "about:blank", "response", None, b"", 0, sha1(b"")),
        (2, "a%20b%0D%0AX:%20%C3%A9", *empty_copy, b"", 0, sha1(b"")),
        (
            3,
            "u",
            "response",
            None,
            long_html.encode(),
            len(long_html),
            sha1(long_html.encode()),
        ),
        (4, "u", "revisit", 3, b"", len(long_html), sha1(long_html.encode())),
        *[
            (
                5,
                "u",
                "response",
                None,
                warc_like_html.encode(),
                len(warc_like_html),
                sha1(warc_like_html.encode()),
            )
        ]
        * 2,
    ]


def test_empty_input_produces_no_records(spark, frame, tmp_path):
    assert (
        warc.write_pages(frame([], PAGE_SCHEMA), str(tmp_path / "new")).collect() == []
    )
    assert warc.read_records(spark, str(tmp_path / "new")).collect() == []


def test_query_round_trips_all_pages(spark, tables):
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (row["page_id"], row["html"].encode())
        for row in read_sample_rows(tables, "pages")
    ):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), sha1(payload), *type_and_reference))
    assert sorted(queries.archived_pages(spark, tables).collect()) == expected
