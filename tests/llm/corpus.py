"""Synthetic documents, plus the edge-case rows and columns that every corpus operator must handle."""

from __future__ import annotations

import random
import re
from importlib.resources import files

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "xa": "ba be bi do du ka ko la le mi mo na ne ri ro sa so ta te wu".split(),
    "xb": "sch ein ung keit ber zu ach lich ver pf tz ent ü ä gen ste".split(),
    "xc": "да но ли ст ов ра ко ни ть ен по вы жу".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "xa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


NULL_TEXT, EMPTY_TEXT, BLANK_TEXT, LONG_TEXT, UNLABELLED, REPEATED = range(9001, 9007)


def make_edge_case_documents(suffix: str = "") -> list[tuple]:
    """Return rows covering nulls in every column, empty and blank texts, a very long text and a duplicate.

    ``suffix`` is appended to every non-blank text.
    """
    return [
        document(NULL_TEXT, None),
        document(EMPTY_TEXT, ""),
        document(BLANK_TEXT, " \t\n"),
        document(LONG_TEXT, generate_text(LONG_TEXT, 200_000) + suffix),
        document(UNLABELLED, generate_text(UNLABELLED, 40) + suffix, None, None),
        *[document(REPEATED, generate_text(REPEATED, 40) + suffix)] * 2,
        document(None, generate_text(0, 40) + suffix),
        (None,) * 5,
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for every column name the operators use internally, plus some that need quoting."""
    modules = [
        *files("highground.llm").glob("*.py"),
        files("highground.operators") / "joins.py",
    ]
    source = "".join(module.read_text(encoding="utf-8") for module in modules)
    column_names = set(re.findall(r'(?:\bAS |alias\("|withColumn\(")([a-z_]+)', source))
    column_names |= set(
        re.findall(
            r"\b([a-z_]+) (?:bigint|int|string|double|binary|boolean|array<)", source
        )
    )
    column_names |= {"count", "place", "turn", "document", "_lane", "a.b", "two words"}
    return df.selectExpr(
        "*",
        *(f"'clash' AS `{name}`" for name in sorted(column_names - set(df.columns))),
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
