"""Write and read directories of Zstandard-compressed web archives (``.warc.zst``).

Tasks stream files record by record, so an archive can be much larger than task memory. Each record
is compressed as a separate frame, so a large archive can be split across many tasks.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highground.llm import warc_format
from highground.llm.batches import Batches, map_batches, split_batches
from highground.llm.expressions import valid_text
from highground.llm.warc_format import ArchiveError
from highground.operators.joins import lookup_join
from highground.runtime import materialise, materialise_with_metrics
from highground.sources import files, task_files

_RECORDS_SCHEMA = (
    "path string, offset bigint, fields map<string, string>, http_fields map<string, string>, "
    "payload binary, error string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_BATCH_BYTES = 2 << 20

Row = dict[str, Any]


def _record_id(page_id: int | None, payload_digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {payload_digest} {date}')}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _serialize_page(page: Row, date: str) -> bytes:
    payload = page["text"]
    is_revisit = page["original_id"] is not None
    payload_digest = warc_format.digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return warc_format.serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["original_id"], payload_digest, date),
        "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["original_id"],
    }
    return warc_format.serialize_record(fields | revisit_fields, http_header)


def _write_archive(batches: Batches, folder: str, date: str, level: int) -> Batches:
    """Write a partition as a single archive. A retried task overwrites its own file."""
    serialized = (
        [_serialize_page(page, date) for page in batch.to_pylist()]
        for batch in split_batches(batches, _MAX_BATCH_BYTES)
    )
    if not (first_batch := next(serialized, None)):
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    record_count = 0
    with task_files.created(folder, file_name) as stream:
        dictionary_frame, compressor = warc_format.create_archive_compressor(
            first_batch, level
        )
        stream.write(dictionary_frame)
        for records in chain([first_batch], serialized):
            stream.write(b"".join(map(compressor.compress, records)))
            record_count += len(records)
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as archives and return each ``path`` and its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record, and the rest as revisit records that reference it and have no payload.
    Each partition is written as one archive with its own compression dictionary. Raises
    ``FileExistsError`` if ``folder`` is not empty.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URL characters are
    percent-encoded. A page with a null id is always a response and is never referenced. Duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        valid_text("html").cast("binary").alias("text"),
    ).withColumn("content", F.expr("unhex(sha2(text, 256))"))
    originals = materialise(
        pages.where(f"page_id IS NOT NULL AND length(text) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(F.expr("min((page_id, url)) AS original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup_join(
        pages, originals, ["content"], "left", rows_per_lane=20_000
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "IF(page_id > original.page_id, original.page_id, NULL) AS original_id",
        "original.url AS original_url",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    options = {
        "folder": files.qualify_path(spark, folder),
        "date": date,
        "level": level,
    }
    manifest = materialise(
        map_batches(records, _write_archive, "path string, records bigint", **options)
    )
    files.write_bytes(spark, f"{folder}/{files.SUCCESS_MARKER}", b"")
    return manifest


def _open(path: str) -> io.BufferedReader:
    return io.BufferedReader(task_files.open_file(path), 1 << 20)


def _cut_ranges(batches: Batches, bytes_per_task: int) -> Batches:
    """Split each archive into frame-aligned byte ranges of about ``bytes_per_task``, without decompressing."""
    for path, length in chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    ):
        starts = [0]
        with _open(path) as stream:
            try:
                for offset, _ in warc_format.iter_frames(
                    stream, 0, length - bytes_per_task
                ):
                    if offset - starts[-1] >= bytes_per_task:
                        starts.append(offset)
            except ArchiveError:
                # The task that reads the last range will hit the same corruption and report it.
                pass
        yield pa.record_batch(
            {
                "path": [path] * len(starts),
                "start": starts,
                "stop": [*starts[1:], length],
            }
        )


def _read_range(
    path: str, start: int, stop: int, max_record_bytes: int
) -> Iterator[Row]:
    with _open(path) as stream:
        try:
            decompressor = warc_format.create_archive_decompressor(stream)
            for offset, length in warc_format.iter_frames(stream, start, stop):
                start = offset + length
                stream.seek(offset)
                try:
                    record = warc_format.parse_record(
                        warc_format.decompress(
                            stream, length, decompressor, max_record_bytes
                        )
                    )
                    yield {"path": path, "offset": offset, **record._asdict()}
                except ArchiveError as error:
                    yield {"path": path, "offset": offset, "error": str(error)}
        except ArchiveError as error:
            yield {
                "path": path,
                "offset": start,
                "error": f"{error}; {stop - start} bytes were not read",
            }


def _to_record_batches(rows: Iterable[Row], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload", b""))
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_ranges(
    batches: Batches, records: pa.Schema, strict: bool, max_record_bytes: int
) -> Batches:
    def iter_rows() -> Iterator[Row]:
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_range(**byte_range, max_record_bytes=max_record_bytes):
                if strict and "error" in row:
                    raise ArchiveError(
                        f"{row['path']} at byte {row['offset']}: {row['error']}"
                    )
                yield row

    return _to_record_batches(iter_rows(), records)


def read_records(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    bytes_per_task: int = 128 << 20,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read all records from the ``.warc.zst`` files at or under ``path``. The result is empty if there are none.

    Each row has the archive ``path``, the frame ``offset``, the WARC ``fields`` and ``http_fields`` keyed
    by lower-case name, and the ``payload``. Checksums, mandatory fields, lengths and digests are validated.
    If ``strict``, corrupt data fails the job. Otherwise it produces a row with ``error`` set, and reading
    resumes at the next frame if that can be located.
    """
    archives = (
        files.list_files(spark, path)
        .where("endswith(path, '.warc.zst')")
        .select("path", "length")
    )
    ranges, metrics = materialise_with_metrics(
        map_batches(
            archives,
            _cut_ranges,
            "path string, start bigint, stop bigint",
            bytes_per_task=bytes_per_task,
        ),
        ranges="count(*)",
        bytes="coalesce(sum(stop - start), 0)",
    )
    num_tasks = min(
        metrics["ranges"],
        max(
            metrics["bytes"] // bytes_per_task,
            2 * spark.sparkContext.defaultParallelism,
        ),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))
    options = {
        "records": arrow_schema,
        "strict": strict,
        "max_record_bytes": max_record_bytes,
    }
    return map_batches(
        ranges.repartition(max(num_tasks, 1)), _read_ranges, _RECORDS_SCHEMA, **options
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Select the responses and revisits from :func:`read_records`, with the metadata set by :func:`write_pages`.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit record, where
    ``refers_to`` is the ``page_id`` of the response that stores the payload.
    """
    return records.selectExpr(
        "try_cast(fields['warc-page-id'] AS bigint) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-type'] AS record_type",
        "try_cast(fields['warc-refers-to-page-id'] AS bigint) AS refers_to",
        "payload",
        "IF(record_type = 'revisit', try_cast(http_fields['content-length'] AS bigint), length(payload))"
        " AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
    ).where("record_type IN ('response', 'revisit')")
