"""Finding a field by its role, since names change from one vintage of a dataset to the next.

A role is a list of patterns from most to least telling. The first pattern that any lower-cased
name matches decides, and the first such name is taken. An empty pattern matches every name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AREA_CODE = ("cd$", "cd|code|lad", "")
AREA_NAME = ("(?<!w)nm$",)
TEMPERATURE = ("tas|temp", "")
GRID_X = ("projection_x", "lon", "east", "(^|_)x(_|$)")
GRID_Y = ("projection_y", "lat", "north", "(^|_)y(_|$)")
TRUE_LONGITUDE = ("^(?!.*grid).*lon",)
TRUE_LATITUDE = ("^(?!.*grid).*lat",)
TIME = ("time",)
ENSEMBLE_MEMBER = ("member|ensemble|realization",)

# The roles whose field a caller may name instead.
ROLES = {
    "area_code": AREA_CODE,
    "area_name": AREA_NAME,
    "temperature": TEMPERATURE,
    "x": GRID_X,
    "y": GRID_Y,
    "time": TIME,
    "member": ENSEMBLE_MEMBER,
}


def get_role_patterns(
    role: str, names: Mapping[str, str] | None = None
) -> Sequence[str]:
    """The patterns of one of the :data:`ROLES`, or just the field that ``names`` gives it."""
    return (
        (f"^{re.escape(names[role].lower())}$",)
        if names and role in names
        else ROLES[role]
    )


def find_field_name(names: Iterable[str], role: Sequence[str]) -> str | None:
    names = list(names)
    matches = (
        name for pattern in role for name in names if re.search(pattern, name.lower())
    )
    return next(matches, None)


def find_field_name_expr(names: str, role: Sequence[str]) -> Column:
    """:func:`find_name` for a column that holds an array of names."""
    firsts = (
        f"get(filter({names}, name -> lower(name) RLIKE r'{p}'), 0)" for p in role
    )
    return F.expr(f"coalesce({', '.join(firsts)})")
