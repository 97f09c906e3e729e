"""Independent reference implementations of the queries in DuckDB SQL, which tests compare against.

The statements favour readability over performance. A ``{{name}}`` placeholder expands to the text of
the statement with that name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    text = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), text)
