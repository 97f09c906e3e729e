"""Normalisation and parsing of manually entered text columns. Invalid values yield null, never an error.

These expressions run on every raw sales record, so each has a fast path for well-formed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in the raw files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

DISTRICT_PATTERN = r"^[A-Z]{1,2}[0-9]{1,2}"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?"


def null_if_missing(column: str) -> Column:
    # Use find_in_set: across many columns, IN lists of tokens generate code that is slow to compile.
    token_lengths = tuple(sorted({len(token) for token in MISSING_TOKENS}))
    is_missing_token = f"find_in_set({column}, '{','.join(MISSING_TOKENS)}') > 0"
    return F.expr(
        f"if(octet_length({column}) IN {token_lengths} AND {is_missing_token}, NULL, {column})"
    )


def _strip_whitespace_sql(column: str) -> str:
    """Return SQL that strips leading and trailing whitespace, including characters that ``trim`` ignores."""
    is_trimmed = (
        f"{column} > '!' AND {column} < '~' AND right({column}, 1) BETWEEN '!' AND '~'"
    )
    return f"if({is_trimmed}, {column}, btrim({column}, '{WHITE_SPACE}'))"


def normalise_code(column: str) -> Column:
    """Trim whitespace and convert to upper case. Internal spaces are preserved."""
    return F.expr(f"upper({_strip_whitespace_sql(column)})")


def title_case(column: str) -> Column:
    """Trim whitespace and capitalise each run of letters, e.g. ``Stoke-On-Trent``, ``King'S Lynn``."""
    letter_runs = rf"regexp_extract_all({_strip_whitespace_sql(column)}, r'\p{{L}}+\P{{L}}*|\P{{L}}+', 0)"
    capitalise_sql = "concat(upper(left({0}, 1)), lower(substr({0}, 2)))".format
    return F.expr(
        rf"""CASE WHEN {column} RLIKE r'^[A-Za-z ]*+\z'
            THEN if(contains({column}, ' '), initcap(trim({column})), {capitalise_sql(column)})
            ELSE array_join(transform({letter_runs}, run -> {capitalise_sql("run")}), '') END"""
    )


def postcode_district(column: str) -> Column:
    """Extract the leading letters and digits of a normalised postcode, e.g. ``SW1`` from ``SW1A 1AA``."""
    return F.expr(f"regexp_substr({column}, r'{DISTRICT_PATTERN}')")


def _cast_if_matching(column: str, pattern: str, data_type: str) -> str:
    trimmed_match = rf"regexp_extract({column}, r'^[{WHITE_SPACE}]*+({pattern})[{WHITE_SPACE}]*+\z')"
    return rf"try_cast(if({column} RLIKE r'^{pattern}\z', {column}, {trimmed_match}) AS {data_type})"


def parse_decimal(column: str) -> Column:
    """Parse a decimal number with an optional sign and exponent into a finite double."""
    as_bigint = f"try_cast({column} AS bigint)"
    as_double = _cast_if_matching(column, DECIMAL_PATTERN, "double")
    return F.expr(f"""CASE WHEN string({as_bigint}) = {column} THEN double({as_bigint})
                 WHEN abs({as_double}) < double('inf') THEN {as_double} END""")


def parse_timestamp(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with an optional time into a ``timestamp_ntz``."""
    return F.expr(_cast_if_matching(column, TIMESTAMP_PATTERN, "timestamp_ntz"))
