"""The summaries that jobs write to the log."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.ranking import category_shares

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 40


def log_table(title: str, rows: DataFrame, limit: int = MAX_LOGGED_ROWS) -> None:
    """Log the first rows, and say so if there are more. Nothing is computed for a log that would drop it."""
    if log.isEnabledFor(logging.INFO):
        table = pd.DataFrame(rows.take(limit + 1), columns=rows.columns, dtype=object)
        more = (
            f"\n(only the first {limit} rows are shown)" if len(table) > limit else ""
        )
        log.info("%s\n%s%s", title, table[:limit].to_string(index=False), more)


def log_label_distribution(title: str, rows: DataFrame, label: str) -> None:
    """Log the count and percentage of each label, the most frequent first."""
    log_table(title, category_shares(rows, label).orderBy(F.desc("row_count"), label))
