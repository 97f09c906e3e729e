"""Secret detection and redaction, implemented as column expressions that require no shuffle.

Regexes match well-known credential formats. Any other long token of key characters is flagged if the
Markov models in :mod:`markov` rate it far more likely to be random than an ordinary identifier.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.llm.expressions import bind, prefix_scan, valid_text
from highground.llm.markov import RandomnessModel


class _SecretPattern(NamedTuple):
    """A regex rule that flags capture ``group`` of ``pattern`` if it has at least ``least`` characters.

    The group must end where the match ends. ``hint`` is a much cheaper prefilter regex, which must
    match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    hint: str | None = None


RANDOM_KIND = "random"

_SECRET_NAME_REGEX = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_REGEX = (
    rf"""(?i)({_SECRET_NAME_REGEX})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_SECRET_PATTERNS = (
    _SecretPattern(
        "assign",
        _ASSIGNMENT_REGEX,
        group=2,
        least=6,
        hint=rf"""[:=](?<=(?i:{_SECRET_NAME_REGEX}|["' ]).)""",
    ),
    _SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    _SecretPattern("hex", "[0-9a-f]{24,}"),
)
PATTERN_KINDS = tuple(rule.kind for rule in _SECRET_PATTERNS)

_PAGE_SIZE = 1024


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value`` and ``end`` offset."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        match_structs = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("value"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _span(value: Column, end: Column, priority: int, kind: str) -> Column:
    start = end - F.length(value)
    return F.struct(
        start.alias("start"),
        F.lit(priority).alias("order"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def _pattern_spans(
    text: Column, priority: int, rule: _SecretPattern, whole_matches: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        return (
            F.regexp_extract(match.value, rule.pattern, rule.group)
            if rule.group
            else match.value
        )

    def to_span(match: Column) -> Column:
        return _span(
            match.value if whole_matches else extract_secret(match),
            match.end,
            priority,
            rule.kind,
        )

    matches = _find_matches(text, rule.pattern)
    if rule.hint:
        matches = F.when(text.rlike(rule.hint), matches).otherwise(F.array())
    return F.transform(
        F.filter(matches, lambda match: F.length(extract_secret(match)) >= rule.least),
        to_span,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in text.

    A token of at least ``min_length`` key characters is flagged as ``random`` if its log-likelihood
    ratio is at least ``min_log_ratio``. An assignment's span covers only its value, which suits
    redaction. With ``whole_matches``, the span starts at the name instead.
    """

    model: RandomnessModel
    min_length: int = 16
    min_log_ratio: float = 8.0
    whole_matches: bool = False

    def _random_spans(self, text: Column) -> Column:
        tokens = _find_matches(
            text,
            f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{max(self.min_length, 2)},}}(?:==?(?![\\w+/]))?",
        )
        flagged = F.filter(
            tokens,
            lambda token: self.model.log_likelihood_ratio(token.value)
            >= self.min_log_ratio,
        )
        return F.transform(
            flagged,
            lambda token: _span(
                token.value, token.end, len(_SECRET_PATTERNS), RANDOM_KIND
            ),
        )

    def _spans(self, text: Column) -> Column:
        def drop_redundant_spans(spans: Column) -> Column:
            return bind(
                _running_max_end(spans),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: (span.kind != RANDOM_KIND)
                    | (span.end > max_ends[i]),
                ),
            )

        rule_spans = [
            _pattern_spans(text, priority, rule, self.whole_matches)
            for priority, rule in enumerate(_SECRET_PATTERNS)
        ]
        spans = bind(
            F.sort_array(F.concat(*rule_spans, self._random_spans(text))),
            drop_redundant_spans,
        )
        return F.transform(
            spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of the secrets in each full text.

        The kinds are ``assign`` (a value assigned to a name such as "password"), ``access`` (a cloud access
        key), ``hex`` and ``random`` (omitted if another span covers it). Spans are sorted by start offset,
        then by kind in that order. Offsets are zero-based code point indices, and ``end`` is exclusive.

        Null or empty texts have no spans. Duplicate rows and rows with a null id are kept, other columns
        are ignored, and empty input gives an empty result.
        """
        return docs.select("doc_id", bind(valid_text(), self._spans).alias("spans"))

    def redact(self, docs: DataFrame, mask: str = "<SECRET>") -> DataFrame:
        """Replace each span found by :meth:`scan`, or each group of overlapping spans, with ``mask``.

        All rows and columns are preserved. Texts without secrets, including nulls, are unchanged. If an
        ``n_chars`` column exists, it is updated for redacted texts.
        """

        def mask_spans(text: Column, spans: Column) -> Column:
            def slice_text(pages: Column, start: Column, end: Column) -> Column:
                # Index by page to avoid rescanning a long text from the beginning for every span.
                first_page, last_page = (
                    (position / _PAGE_SIZE).cast("int") for position in (start, end)
                )
                page_text = F.array_join(
                    F.slice(pages, first_page + 1, last_page - first_page + 1), ""
                )
                return F.substring(page_text, start % _PAGE_SIZE + 1, end - start)

            def rebuild_text(pages: Column, max_ends: Column) -> Column:
                def build_segment(span: Column, i: Column) -> Column:
                    starts_group = span.start >= max_ends[i]
                    return F.when(
                        starts_group,
                        F.concat(
                            slice_text(pages, max_ends[i], span.start), F.lit(mask)
                        ),
                    )

                suffix = slice_text(pages, F.element_at(max_ends, -1), F.length(text))
                return F.concat_ws("", F.transform(spans, build_segment), suffix)

            text_pages = F.regexp_extract_all(
                text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0
            )
            rebuilt = bind(
                text_pages,
                lambda pages: bind(
                    _running_max_end(spans),
                    lambda max_ends: rebuild_text(pages, max_ends),
                ),
            )
            return F.when(F.size(spans) > 0, rebuilt)

        redacted_text = bind(
            valid_text(),
            lambda text: bind(self._spans(text), lambda spans: mask_spans(text, spans)),
        )
        row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
        if "n_chars" in docs.columns:
            length = F.length("changed").cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
        rows = docs.select(F.struct("*").alias("row"), redacted_text.alias("changed"))
        return rows.select(row.alias("row")).select("row.*")
