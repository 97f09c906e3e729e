"""Exact k-nearest-neighbour join without a distance limit.

Points and sites are indexed on a shared grid that is refined in passes. Each pass pairs point cells
with site cells and prunes the pairs whose bounding boxes prove that ``k`` other sites are nearer.
A point cell is no longer refined once few candidate sites remain, so sparse regions finish early
and dense ones continue until a brute-force comparison is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.joins import skew_join, lookup_join, union_all
from highground.operators.ranking import top_k_per_key
from highground.runtime import materialise, materialise_with_metrics

# The finest grid has 2 ** 30 cells per axis. Coarser cells are derived by right-shifting the column and
# row indices: the first pass has 16 cells per axis, and each later pass has four times as many.
_GRID_BITS = 30
_LEVEL_SHIFTS = range(_GRID_BITS - 4, -1, -2)

# A point cell is marked ``settled`` if another pass would cost more than comparing with its candidates.
_CANDIDATES_PER_NEIGHBOUR = 32
_PAIRS_PER_CELL = 512


def _cell_id_sql(shift: int | str) -> str:
    return f"shiftleft(shiftright(_column, {shift}), {_GRID_BITS}) + shiftright(_row, {shift})"


def _compute_cell_bounds(
    locations: DataFrame, by: list[str], side: str, parent_shift: int, shift: int
) -> DataFrame:
    """Return the row count and bounding box of each non-empty cell, keyed by its parent cell."""
    parent = f"{_cell_id_sql(parent_shift)} AS {side}"
    child = f"{_cell_id_sql(shift)} AS {side}_child"
    bbox = (
        "struct(count(*) AS n, min(x) AS x1, min(y) AS y1, max(x) AS x2, max(y) AS y2)"
    )
    return locations.groupBy(*by, F.expr(parent), F.expr(child)).agg(
        F.expr(f"{bbox} AS {side}_box")
    )


def _prune_cell_pairs(pairs: DataFrame, by: list[str], k: int) -> DataFrame:
    """Keep the cell pairs that may contain one of a point's ``k`` nearest sites.

    ``reach`` is a squared search radius within which every point in the cell has ``k`` sites.
    """
    min_deltas = [
        f"greatest(0, p_box.{axis}1 - s_box.{axis}2, s_box.{axis}1 - p_box.{axis}2)"
        for axis in "xy"
    ]
    max_deltas = [
        f"greatest(p_box.{axis}2 - s_box.{axis}1, s_box.{axis}2 - p_box.{axis}1)"
        for axis in "xy"
    ]
    cell_window = f"PARTITION BY {', '.join([*by, 'p'])}"
    return (
        pairs.selectExpr(
            *by,
            "p_child AS p",
            "s_child AS s",
            "p_box.n AS points",
            "s_box.n AS sites",
            " + ".join(f"{delta} * {delta}" for delta in min_deltas) + " AS nearest",
            " + ".join(f"{delta} * {delta}" for delta in max_deltas) + " AS farthest",
        )
        .selectExpr(
            "*", f"sum(sites) OVER ({cell_window} ORDER BY farthest) >= {k} AS enough"
        )
        .selectExpr(
            "*",
            f"min(if(enough, farthest, double('inf'))) OVER ({cell_window}) AS reach",
        )
        .filter("nearest <= reach")
        .selectExpr("*", f"sum(sites) OVER ({cell_window}) AS candidates")
        .selectExpr(
            *by,
            "p",
            "s",
            "reach",
            "double(points) * sites AS work",
            f"candidates <= {_CANDIDATES_PER_NEIGHBOUR * k}"
            f" OR double(candidates) * points <= {_PAIRS_PER_CELL} AS settled",
        )
    )


def _filter_to_candidate_cells(
    locations: DataFrame, pairs: DataFrame, by: list[str], side: str, shift: int
) -> DataFrame:
    """Materialise the locations in the cells on one side of ``pairs``, so the next pass scans only those."""
    keys = [*by, side]
    indexed = locations.selectExpr("*", f"{_cell_id_sql(shift)} AS {side}")
    return materialise(
        lookup_join(indexed, pairs.select(keys).distinct(), keys).select(
            *by, "x", "y", "_column", "_row"
        )
    )


def _find_candidate_cells(
    points: DataFrame, sites: DataFrame, by: list[str], k: int, pairs_per_pass: int
) -> dict[int, DataFrame]:
    """Return the cell pairs finalised in each pass, keyed by that pass's bit shift."""
    pairs_by_shift, pending_pairs, parent_shift = {}, None, _GRID_BITS
    for shift in _LEVEL_SHIFTS:
        point_bounds = _compute_cell_bounds(points, by, "p", parent_shift, shift)
        if pending_pairs is None:
            parent_pairs = point_bounds.selectExpr("*", "p AS s")
        else:
            parent_pairs = point_bounds.join(pending_pairs, [*by, "p"])
        child_pairs = parent_pairs.join(
            _compute_cell_bounds(sites, by, "s", parent_shift, shift), [*by, "s"]
        )
        pairs, metrics = materialise_with_metrics(
            _prune_cell_pairs(child_pairs, by, k), work="sum(if(settled, 0, work))"
        )
        if (metrics["work"] or 0) <= pairs_per_pass or shift == 0:
            pairs_by_shift[shift] = pairs
            break
        pairs_by_shift[shift] = pairs.filter("settled")
        pending_pairs, parent_shift = (
            pairs.filter("NOT settled").select(*by, "p", "s"),
            shift,
        )
        points, sites = (
            _filter_to_candidate_cells(df, pending_pairs, by, side, shift)
            for df, side in ((points, "p"), (sites, "s"))
        )
    return pairs_by_shift


def join_nearest(
    points: DataFrame,
    sites: DataFrame,
    site_key: str,
    k: int = 1,
    by: Sequence[str] = (),
    how: str = "left",
    pairs_per_pass: int = 2_000_000,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites by ``x`` and ``y``, breaking ties by ``site_key``.

    Adds the sites' other columns, ``distance`` and a 1-based ``rank``. With ``by``, only sites that
    match the point on those columns are considered. Refinement stops early once the pending cells
    need at most ``pairs_per_pass`` comparisons in total.
    """
    by, location_keys = list(by), [*by, "x", "y"]
    payload_cols = [name for name in sites.columns if name not in location_keys]
    locations, extent = materialise_with_metrics(
        union_all(
            [
                points.select(location_keys).distinct(),
                top_k_per_key(sites, location_keys, [site_key], k, "_copy"),
            ]
        ).filter("abs(x) + abs(y) < double('inf')"),
        west="coalesce(min(x), 0)",
        south="coalesce(min(y), 0)",
        width="greatest(max(x) - min(x), max(y) - min(y))",
    )
    scale = (2**_GRID_BITS - 1) / (extent["width"] or 1)
    locations = locations.selectExpr(
        "*",
        f"floor((x - {extent['west']}D) * {scale}D) AS _column",
        f"floor((y - {extent['south']}D) * {scale}D) AS _row",
    )
    origins = locations.filter("_copy IS NULL")
    targets = locations.filter("_copy IS NOT NULL")

    pairs_by_shift = _find_candidate_cells(origins, targets, by, k, pairs_per_pass)
    cell_pairs = union_all(
        pairs.selectExpr(*by, "p", "s", "reach", f"{shift} AS _shift")
        for shift, pairs in pairs_by_shift.items()
    )
    shifts_sql = f"explode(array({', '.join(map(str, pairs_by_shift))})) AS _shift"
    origins = origins.selectExpr("*", shifts_sql).selectExpr(
        *location_keys, "_shift", f"{_cell_id_sql('_shift')} AS p"
    )
    targets = targets.selectExpr("*", shifts_sql).selectExpr(
        *by,
        *payload_cols,
        "x AS _x",
        "y AS _y",
        "_shift",
        f"{_cell_id_sql('_shift')} AS s",
    )
    squared_distance = "(x - _x) * (x - _x) + (y - _y) * (y - _y)"
    candidates = skew_join(
        origins,
        cell_pairs.join(targets, [*by, "_shift", "s"]),
        [*by, "_shift", "p"],
        f"{squared_distance} <= reach",
        left_copies=len(pairs_by_shift),
    ).selectExpr(*location_keys, *payload_cols, f"sqrt({squared_distance}) AS distance")
    return lookup_join(
        points,
        top_k_per_key(candidates, location_keys, ["distance", site_key], k, "rank"),
        location_keys,
        how,
    )
