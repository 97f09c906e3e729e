"""A minimal NetCDF reader for hyperslabs of a single variable.

The classic and 64-bit offset formats are decoded here. NetCDF-4 files are HDF5 containers and are
opened with the optional ``h5netcdf`` package, whose variables expose a compatible interface.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, BinaryIO

import numpy as np

# NumPy dtypes, keyed by the type codes used in the header.
NETCDF_DTYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}


@dataclass
class Variable:
    file: BinaryIO
    dimensions: tuple[str, ...]
    shape: tuple[int, ...]
    attrs: dict[str, Any]
    dtype: np.dtype
    begin: int
    strides: list[int]

    def __getitem__(self, key: tuple[slice, ...]) -> np.ndarray:
        """Read a hyperslab, with one read for each block that is contiguous on disk."""
        ranges = [
            range(size)[axis_slice]
            for size, axis_slice in zip(self.shape, key, strict=True)
        ]
        outer_ndim = len(ranges)
        block_bytes = self.dtype.itemsize
        while outer_ndim and self.strides[outer_ndim - 1] == block_bytes:
            outer_ndim -= 1
            block_bytes *= len(ranges[outer_ndim])
        base_offset = self.begin + sum(
            r.start * stride for r, stride in zip(ranges, self.strides, strict=True)
        )
        blocks = []
        for index in np.ndindex(*map(len, ranges[:outer_ndim])):
            self.file.seek(
                base_offset
                + sum(
                    i * stride for i, stride in zip(index, self.strides, strict=False)
                )
            )
            blocks.append(self.file.read(block_bytes))
        return np.frombuffer(b"".join(blocks), self.dtype).reshape(
            [len(r) for r in ranges]
        )


class _HeaderReader:
    def __init__(self, file: BinaryIO, offset_bytes: int) -> None:
        self.file, self.offset_bytes = file, offset_bytes

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.file.read(size), "big")

    def values(self, dtype: str) -> np.ndarray | str:
        size = self.number() * np.dtype(dtype).itemsize
        content = self.file.read(size + -size % 4)[:size]
        return (
            content.rstrip(b"\0").decode()
            if dtype == "S1"
            else np.frombuffer(content, dtype)
        )

    def named(self, read_item: Callable[[], Any]) -> dict[str, Any]:
        _tag, count = self.number(), self.number()
        return {self.values("S1"): read_item() for _ in range(count)}

    def attributes(self) -> dict[str, Any]:
        return self.named(lambda: self.values(NETCDF_DTYPES[self.number()]))

    def variable(self) -> tuple[list[int], dict, np.dtype, int]:
        dim_ids = [self.number() for _ in range(self.number())]
        attributes = self.attributes()
        dtype = np.dtype(NETCDF_DTYPES[self.number()])
        _size = self.number()
        return dim_ids, attributes, dtype, self.number(self.offset_bytes)


def _read_classic_variables(file: BinaryIO, offset_bytes: int) -> dict[str, Variable]:
    header = _HeaderReader(file, offset_bytes)
    record_count = header.number()
    dimensions = list(header.named(header.number).items())
    header.attributes()
    variables, record_variables = {}, []
    for name, (dim_ids, attributes, dtype, begin) in header.named(
        header.variable
    ).items():
        shape = tuple(dimensions[i][1] or record_count for i in dim_ids)
        strides = [
            dtype.itemsize * math.prod(shape[axis + 1 :]) for axis in range(len(shape))
        ]
        dim_names = tuple(dimensions[i][0] for i in dim_ids)
        variables[name] = Variable(
            file, dim_names, shape, attributes, dtype, begin, strides
        )
        if dim_ids and dimensions[dim_ids[0]][1] == 0:
            record_variables.append(variables[name])
    # Record variables (those along the unlimited dimension) are interleaved, each padded to four bytes.
    if len(record_variables) > 1:
        record_bytes = sum(
            variable.strides[0] + -variable.strides[0] % 4
            for variable in record_variables
        )
        for variable in record_variables:
            variable.strides[0] = record_bytes
    return variables


@contextmanager
def open_variables(file: BinaryIO) -> Iterator[Mapping[str, Variable]]:
    magic = file.read(4)
    if magic in (b"CDF\x01", b"CDF\x02"):
        yield _read_classic_variables(file, offset_bytes=4 * magic[3])
        return
    if magic != b"\x89HDF":
        raise ValueError("Not a classic, 64-bit offset or NetCDF-4 file")
    try:
        import h5netcdf
    except ImportError as error:
        raise ImportError(
            "Reading NetCDF-4 needs the h5netcdf package on the executors"
        ) from error
    with h5netcdf.File(file, "r") as dataset:
        yield dataset.variables


def read_unpacked(
    variable: Variable, key: tuple[slice, ...] = (slice(None),)
) -> np.ndarray:
    """Read a hyperslab as doubles, applying ``scale_factor`` and ``add_offset``. Fill values become NaN."""
    packed = np.asarray(variable[key])
    attributes = variable.attrs
    values = packed.astype(float)
    for fill_attribute in ("_FillValue", "missing_value"):
        if fill_attribute in attributes:
            values[np.isin(packed, attributes[fill_attribute])] = np.nan
    return values * attributes.get("scale_factor", 1) + attributes.get("add_offset", 0)
