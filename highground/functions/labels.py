"""Expressions that bin numbers into labels and map labels to ranks and penalties."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from highground.config import Bands


def sql_literal(value: str | float | None) -> str:
    """Format a string, double or null as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D"


def sql_list(values: Iterable[str | float]) -> str:
    return ", ".join(map(sql_literal, values))


def band(column: str, bands: Bands) -> Column:
    """Return the label of the band that contains the column's value."""
    comparison_op = "<=" if bands.edge_in_lower_band else "<"
    cases = " ".join(
        f"WHEN {column} {comparison_op} {sql_literal(edge)} THEN {sql_literal(label)}"
        for edge, label in zip(bands.edges, bands.labels[:-1], strict=True)
    )
    return F.expr(
        f"CASE WHEN {column} IS NULL OR isnan({column}) THEN {sql_literal(bands.missing)} "
        f"{cases} ELSE {sql_literal(bands.labels[-1])} END"
    )


def map_labels(
    column: str, mapping: Mapping[str, float], default: float = 0.0
) -> Column:
    """Map each label to its numeric value, using ``default`` for null and unmapped labels."""
    cases = " ".join(
        f"WHEN {sql_literal(k)} THEN {sql_literal(v)}" for k, v in mapping.items()
    )
    return F.expr(f"CASE {column} {cases} ELSE {sql_literal(default)} END")


def label_rank(column: str, order: Sequence[str]) -> Column:
    """Return the label's index in ``order``. Unlisted labels rank last."""
    return map_labels(
        column, {label: rank for rank, label in enumerate(order)}, len(order)
    )


def first_label(column: str, order: Sequence[str]) -> Column:
    """Aggregate to the non-null label ranked first in ``order``, or the smallest label if none is listed."""
    sort_key = F.when(F.isnotnull(column), F.struct(label_rank(column, order), column))
    return F.min_by(column, sort_key)
