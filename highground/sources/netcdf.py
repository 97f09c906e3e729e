"""Read directories of NetCDF temperature ensembles as long-format tables of readings, cells and axes.

The temperature variable and its time, member and grid dimensions are detected by name, in any order.
Cell coordinates come from true longitudes and latitudes if present, as in projected-grid or regional-mean
files, and otherwise from the two axes: regular lat/lon, rotated-pole or national grid metres.
Each file is split into hyperslabs that are read in parallel, so file size is not a constraint.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from highground.functions import roles
from highground.kernels import geodesy
from highground.kernels.netcdf import Variable, open_variables, read_unpacked
from highground.operators.ranking import with_rank
from highground.runtime import (
    apply_arrow_udf,
    materialise_with_metrics,
    ship_package,
    task_count,
)
from highground.sources import files, task_files

_AXIS_SCHEMA = "struct<name:string,degrees:array<double>>"
_LAYOUT_SCHEMA = f"units string, members bigint, days bigint, cells bigint, listed boolean, x {_AXIS_SCHEMA}, y {_AXIS_SCHEMA}"
_SLAB_SCHEMA = (
    "source_file string, units string, grid_no bigint, ensemble_member bigint,"
    " days array<bigint>, readings array<double>"
)
_READINGS_PER_TASK = 8_000_000
_STEPS_PER_DAY = {"day": 1, "hour": 24, "minute": 24 * 60, "second": 24 * 60 * 60}
_TIME_UNITS_PATTERN = re.compile(
    r"(day|hour|minute|second)s? since (\d+)-(\d+)-(\d+)(?:[ T](\d+):(\d+))?"
)


class _EnsembleVariable:
    """The temperature variable of an open NetCDF file, with its member, time and spatial dimensions."""

    def __init__(
        self, variables: Mapping[str, Variable], path: str, names: Mapping[str, str]
    ) -> None:
        self.variables = variables
        self.path = path
        self.names = names
        candidates = [
            name
            for name, variable in variables.items()
            if len(variable.dimensions) > 1 and self._find(variable.dimensions, "time")
        ]
        if not (temperature_name := self._find(candidates, "temperature")):
            raise ValueError(f"{path} has no temperature variable over time and space")
        self.temperature = variables[temperature_name]
        self.sizes = dict(
            zip(self.temperature.dimensions, self.temperature.shape, strict=True)
        )
        self.member, self.time = self._find(self.sizes, "member"), self._find(
            self.sizes, "time"
        )
        self.x, self.y = self._position_names()
        self.space = tuple(
            dict.fromkeys(variables[self.y].dimensions + variables[self.x].dimensions)
        )
        known_dims = (self.member, self.time, *self.space)
        if unknown_dims := [
            name
            for name, size in self.sizes.items()
            if size > 1 and name not in known_dims
        ]:
            raise ValueError(
                f"{path}: cannot tell the role of the dimension {', '.join(unknown_dims)}"
            )

    def _find(self, names: Iterable[str], role: str) -> str | None:
        return roles.find_field_name(names, roles.get_role_patterns(role, self.names))

    def _position_names(self) -> tuple[str, str]:
        spatial_dims = set(self.sizes) - {self.member, self.time}
        candidates = [
            name
            for name, v in self.variables.items()
            if v.dimensions and set(v.dimensions) <= spatial_dims
        ]
        x, y = (
            roles.find_field_name(candidates, patterns)
            for patterns in (roles.TRUE_LONGITUDE, roles.TRUE_LATITUDE)
        )
        if not (x and y) or self.names.keys() & {"x", "y"}:
            x = self._find(candidates, "x")
            y = self._find(candidates, "y")
        if not (x and y):
            raise ValueError(f"{self.path} has no axes that say where its cells are")
        return x, y

    def _positions(self) -> dict:
        """Return the ``x`` and ``y`` axes in degrees, or per-cell coordinates if ``listed`` is true."""
        axes = self.variables[self.x], self.variables[self.y]
        x, y = (
            read_unpacked(axis, (slice(None),) * len(axis.shape)).ravel()
            for axis in axes
        )
        is_per_cell = axes[0].dimensions == axes[1].dimensions
        x_name = self.x.lower()
        if "lon" not in x_name and not axes[0].attrs.get("units", "").startswith(
            "degree"
        ):
            x, y = geodesy.to_degrees(
                *((x, y) if is_per_cell else map(np.ravel, np.meshgrid(x, y)))
            )
            is_per_cell, x_name = True, ""
        prefix = "grid_" if "grid" in x_name else ""
        return {
            "listed": is_per_cell,
            "x": {"name": f"{prefix}longitude", "degrees": x},
            "y": {"name": f"{prefix}latitude", "degrees": y},
        }

    def layout(self) -> dict:
        return self._positions() | {
            "units": self.temperature.attrs.get("units"),
            "members": self.sizes.get(self.member, 1),
            "days": self.sizes[self.time],
            "cells": math.prod(self.sizes[name] for name in self.space),
        }

    def member_id(self, member_index: int) -> int:
        if self.member not in self.variables:
            return member_index + 1
        return int(read_unpacked(self.variables[self.member])[member_index])

    def day_numbers(self, time_slice: slice) -> np.ndarray:
        """Convert a slice of the time axis to days since the start of year 0 on the 360-day calendar."""
        time_axis = self.variables[self.time]
        units_match = _TIME_UNITS_PATTERN.match(time_axis.attrs.get("units", ""))
        if not units_match or time_axis.attrs.get("calendar") != "360_day":
            raise ValueError(f"{self.path} has no time axis on a 360-day calendar")
        year, month, day, hour, minute = (
            int(part or 0) for part in units_match.groups()[1:]
        )
        elapsed_days = (
            read_unpacked(time_axis, (time_slice,)) / _STEPS_PER_DAY[units_match[1]]
            + (hour * 60 + minute) / 1440
        )
        return (
            year * 360
            + (month - 1) * 30
            + day
            - 1
            + np.floor(elapsed_days).astype(np.int64)
        )

    def readings(self, member_index: int, time_slice: slice) -> np.ndarray:
        """Read one ensemble member's values as a flat array, ordered by day and then by cell."""
        slice_by_dim = {
            self.member: slice(member_index, member_index + 1),
            self.time: time_slice,
        }
        slab = read_unpacked(
            self.temperature,
            tuple(slice_by_dim.get(name, slice(None)) for name in self.sizes),
        )
        axis_order = [list(self.sizes).index(name) for name in (self.time, *self.space)]
        return np.moveaxis(slab, axis_order, range(len(axis_order))).ravel()


@contextmanager
def _open_ensemble(uri: str, names: Mapping[str, str]) -> Iterator[_EnsembleVariable]:
    with task_files.open_file(uri) as file, open_variables(file) as variables:
        yield _EnsembleVariable(variables, uri, names)


def _layouts(
    paths: pa.Array, layout: pa.DataType, names: Mapping[str, str]
) -> pa.Array:
    layouts = []
    for uri in paths.to_pylist():
        with _open_ensemble(uri, names) as ensemble:
            layouts.append(ensemble.layout())
    return pa.array(layouts, layout)


def _read_slabs(
    batches: Iterator[pa.RecordBatch], names: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, slab in enumerate(batch.to_pylist()):
            time_slice = slice(slab["start"], slab["start"] + slab["step"])
            with _open_ensemble(slab["path"], names) as ensemble:
                value_cols = {
                    "ensemble_member": [ensemble.member_id(slab["member"])],
                    "days": [ensemble.day_numbers(time_slice)],
                    "readings": [ensemble.readings(slab["member"], time_slice)],
                }
            metadata_cols = {
                name: batch[name].slice(row_index, 1)
                for name in ("source_file", "units", "grid_no")
            }
            yield pa.record_batch(metadata_cols | value_cols)


class ClimateFiles:
    """Reader for the NetCDF files under a path. Files with the same axes share a grid and its cell IDs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: Mapping[str, str] | None = None,
        readings_per_slab: int = 1_000_000,
    ) -> None:
        self._names = names = dict(names or {})
        layout_type = to_arrow_type(StructType.fromDDL(_LAYOUT_SCHEMA))
        layout_cols = F.inline(
            F.array(
                apply_arrow_udf(
                    _layouts, _LAYOUT_SCHEMA, "path", layout=layout_type, names=names
                )
            )
        )
        layouts_df, metrics = materialise_with_metrics(
            files.list_files(spark, path)
            .where(r"path RLIKE r'(?i)\.nc4?$'")
            .select("path", layout_cols)
            .selectExpr("*", "md5(to_json(struct(listed, x, y))) AS grid_name"),
            readings="sum(members * days * cells)",
        )
        if metrics["readings"] is None:
            raise FileNotFoundError(f"No NetCDF file under {path}")
        grids_df = layouts_df.select("grid_name", "listed", "x", "y").dropDuplicates(
            ["grid_name"]
        )
        self._grids = with_rank(grids_df, ["grid_name"], "grid_no")
        self._layouts = layouts_df.where("members * days * cells > 0").drop("x", "y")
        self._readings_per_slab = readings_per_slab
        self._tasks = task_count(spark, metrics["readings"], _READINGS_PER_TASK)

    def readings(self) -> DataFrame:
        """Return one row per cell, member and day, in the source file's units. Fill values become null."""
        slabs_df = (
            self._layouts.join(
                self._grids.selectExpr("grid_name", "bigint(grid_no)"), "grid_name"
            )
            .selectExpr(
                "*",
                "path AS source_file",
                f"greatest({self._readings_per_slab} DIV cells, 1) AS step",
                "explode(sequence(0, members - 1)) AS member",
            )
            .selectExpr("*", "explode(sequence(0, days - 1, step)) AS start")
            .repartition(self._tasks)
        )
        ship_package(slabs_df.sparkSession)
        names = self._names
        return (
            slabs_df.mapInArrow(
                lambda batches: _read_slabs(batches, names), _SLAB_SCHEMA
            )
            .selectExpr("*", "size(readings) DIV size(days) AS cells")
            .selectExpr("*", "posexplode(readings) AS (at, tas)")
            .selectExpr("*", "days[int(at DIV cells)] AS day")
            .selectExpr(
                "shiftleft(grid_no, 32) + at % cells AS cell_id",
                "ensemble_member",
                "int(day DIV 360) AS cal_year",
                "int(day % 360 DIV 30 + 1) AS cal_month",
                "int(day % 30 + 1) AS cal_day",
                "nanvl(tas, NULL) AS tas",
                "units",
                "source_file",
            )
        )

    def cells(self) -> DataFrame:
        """Return each cell's x and y axis indices, which are equal on grids with per-cell coordinates."""
        x_indices_expr = "if(listed, array(y_index), sequence(0L, size(x.degrees) - 1))"
        cell_index_expr = "if(listed, 0, y_index * size(x.degrees)) + x_index"
        return (
            self._grids.selectExpr(
                "*", "explode(sequence(0L, size(y.degrees) - 1)) AS y_index"
            )
            .selectExpr("*", f"explode({x_indices_expr}) AS x_index")
            .selectExpr(
                f"shiftleft(bigint(grid_no), 32) + {cell_index_expr} AS cell_id",
                "grid_name",
                "x_index",
                "y_index",
            )
        )

    def axes(self) -> DataFrame:
        return (
            self._grids.selectExpr("grid_name", "inline(array(x, y))")
            .selectExpr("*", "posexplode(degrees) AS (at, axis_degrees)")
            .selectExpr(
                "grid_name",
                "name AS axis_name",
                "bigint(at) AS axis_index",
                "axis_degrees",
            )
        )
