"""Utilities for paths and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"

# Write options that overwrite all partitions and write a success marker, regardless of cluster defaults.
FULL_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Write options that skip the success marker and, on a local file system, the checksum files.
DATA_FILES_ONLY_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder with a success marker."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/{SUCCESS_MARKER}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under ``path`` is added, removed or rewritten."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{path} {status.getLen()} {status.getModificationTime()}"
    return f"{path} {list_files(spark, path).selectExpr('bit_xor(xxhash64(*))').first()[0]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    """Return the qualified file ``path`` relative to ``root``, or the file name if ``root`` is the file itself."""
    # Strip the root by path depth, which works regardless of how the scheme and host are written.
    bare_path = F.regexp_replace(path, _SCHEME_AND_HOST_PATTERN, "")
    depth = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", qualify_path(spark, root))
        .rstrip("/")
        .count("/")
    )
    root_prefix = F.regexp_substr(bare_path, F.lit(f"^(?:/[^/]+){{{depth}}}/"))
    return F.coalesce(
        F.substr(bare_path, F.length(root_prefix) + 1),
        F.substring_index(bare_path, "/", -1),
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the path, length and modification time of every data file under ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).drop("content")


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = _resolve_filesystem(spark, source)
    _, destination_path = _resolve_filesystem(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def _create_unique_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Any, Any]:
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application ends."""
    path, fs, hadoop_path = _create_unique_folder(spark, parent, prefix)
    fs.deleteOnExit(hadoop_path)
    return path


def create_temp_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder under ``parent`` and return its path and a cleanup callback."""
    path, fs, hadoop_path = _create_unique_folder(spark, parent, prefix)
    return path, lambda: fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
    path, cleanup = create_temp_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        cleanup()


@contextmanager
def _open_atomic_writer(spark: SparkSession, path: str) -> Iterator[Any]:
    """Yield an output stream to a temporary file that is renamed to ``path`` only after a successful write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve_filesystem(spark, qualify_path(spark, path))
    temp_path = hadoop.Path(
        target_path.getParent(), f".{target_path.getName()}.{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        yield stream
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, options
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with _open_atomic_writer(spark, path) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read a small file in full, or only the ``last`` bytes of a large one."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        if last is not None:
            stream.seek(fs.getFileStatus(hadoop_path).getLen() - last)
        return bytes(stream.readAllBytes())


def concatenate(
    spark: SparkSession,
    parts: list[str],
    path: str,
    head: bytes = b"",
    tail: bytes = b"",
    trim: int = 0,
) -> None:
    """Stream ``parts`` into one file between ``head`` and ``tail``, dropping the last ``trim`` bytes of their data."""
    copy_stream = getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
    remaining_bytes = max(sum(size_in_bytes(spark, part) for part in parts) - trim, 0)
    with _open_atomic_writer(spark, path) as output:
        output.write(head)
        for part in parts:
            fs, part_path = _resolve_filesystem(spark, part)
            with closing(fs.open(part_path)) as stream:
                remaining_bytes -= copy_stream(stream, output, 0, remaining_bytes)
        output.write(tail)
