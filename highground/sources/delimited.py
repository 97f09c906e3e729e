"""CSV I/O. Headerless files are parsed against a fixed field list; files with headers are read by column name."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.functions.text import null_if_missing
from highground.operators.joins import union_all
from highground.runtime import apply_arrow_udf, materialise
from highground.sources import files, task_files

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# monotonically_increasing_id() stores the row number in its low 33 bits. Putting the split's file offset
# in the high bits gives IDs that increase in file order.
_LINE_ID_SQL = (
    "shiftleft(shiftright(_metadata.file_block_start, 12), 33)"
    f" + (monotonically_increasing_id() & {2**33 - 1})"
)

# Matches a year, month and optional day in a file path.
_PATH_DATE_PATTERN = (
    r"(?<!\d)((?:19|20)\d\d)[-_/]?(0[1-9]|1[0-2])(?:[-_/]?([0-3]\d))?(?!\d)"
)


def file_name(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    return files.relative_path(
        spark, root, F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    )


def read_lines(
    spark: SparkSession, path: str, published_at: datetime | None = None
) -> DataFrame:
    """Read UTF-8 files as one row per line: ``line_id``, ``file_name``, ``published_at`` and ``line_text``.

    The publication date is parsed from the file path, e.g. ``2025-03/north.csv``, falling back to the
    ``published_at`` argument. The modification time is not used because copying a file changes it.
    """
    year, month, day = (
        f"try_cast(regexp_extract(file_name, r'{_PATH_DATE_PATTERN}', {n}) AS int)"
        for n in (1, 2, 3)
    )
    path_ts = F.expr(
        f"try_make_timestamp_ntz({year}, {month}, coalesce({day}, 1), 0, 0, 0)"
    )
    default_ts = F.lit(published_at and published_at.isoformat()).cast("timestamp_ntz")
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.expr(f"{_LINE_ID_SQL} AS line_id"),
        file_name(spark, path).alias("file_name"),
        F.expr("value AS line_text"),
    )
    return lines_df.select(
        "line_id",
        "file_name",
        F.coalesce(path_ts, default_ts).alias("published_at"),
        "line_text",
    )


def split_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``line_text`` with the named string columns and a ``well_formed`` flag.

    Lines that are empty or have invalid quoting or extra fields are malformed. Short lines are padded with nulls.
    Spark's CSV parser is too permissive for this: it repairs quotes and ignores empty extra fields.
    """
    record_pattern = (
        rf"(?s)^(?=.){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(fields) - 1}}}+\z"
    )
    cells_sql = f"regexp_extract_all(concat(line_text, ','), r'({_FIELD_PATTERN}),', 1)"
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]

    def unquote(cell: str) -> str:
        unescaped = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
        return f"""if(startswith({cell}, '"'), {unescaped}, {cell})"""

    # The stack() generator blocks predicate pushdown, which would re-evaluate the regexes in downstream filters.
    return (
        lines_df.selectExpr(
            *passthrough_cols,
            f"stack(1, if(line_text RLIKE r'{record_pattern}', {cells_sql}, NULL)) AS cells",
        )
        .selectExpr(
            *passthrough_cols,
            *(
                f"{unquote(f'get(cells, {index})')} AS {name}"
                for index, name in enumerate(fields)
            ),
            "cells IS NOT NULL AS well_formed",
        )
        .withColumns({name: null_if_missing(name) for name in fields})
    )


def _headers(paths: pa.Array) -> pa.Array:
    def read_header(uri: str) -> list[str]:
        fs, path = task_files.resolve_uri(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(path), "utf-8-sig", "replace"
        ) as stream:
            return next(filter(None, csv.reader(stream)), [])

    return pa.array(map(read_header, paths.to_pylist()), pa.list_(pa.string()))


def read_columns(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multiline: bool = False,
) -> DataFrame:
    """Read CSV columns by header name and cast them to the given types. Invalid values become null.

    Spark would apply the first file's header to all files, so files are grouped by header and read separately.
    Set ``multiline`` if quoted fields can contain line breaks; this limits parallelism to one task per file.
    """
    header_col = apply_arrow_udf(_headers, "array<string>", "path").alias("header")
    headers_df = materialise(
        files.list_files(spark, path).select("path", header_col)
    ).filter("size(header) > 0")
    distinct_headers = headers_df.groupBy("header").agg(F.min("path")).collect()
    dfs = []
    for header, sample_path in distinct_headers:
        if missing_cols := [name for name in column_types if name not in header]:
            raise ValueError(f"{sample_path} has no column {', '.join(missing_cols)}")
        paths_df = headers_df.filter(F.col("header") == F.lit(header)).select("path")
        paths = (
            path
            if len(distinct_headers) == 1
            else [row.path for row in paths_df.toLocalIterator()]
        )
        schema = ", ".join(f"_c{index} string" for index in range(len(header)))
        raw_df = spark.read.csv(
            paths,
            schema,
            header=True,
            escape='"',
            multiLine=multiline,
            recursiveFileLookup=True,
        )
        typed_cols = {
            name: null_if_missing(f"_c{header.index(name)}").try_cast(data_type)
            for name, data_type in column_types.items()
        }
        dfs.append(raw_df.withColumns(typed_cols).select(*column_types))
    if not dfs:
        raise FileNotFoundError(f"No CSV file with a header under {path}")
    return union_all(dfs)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files with headers. Nulls become empty fields; whitespace is preserved."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
