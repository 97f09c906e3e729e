"""Ragged arrays: flat values with a count of values for each owner."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

# A kernel needs some tens of times the bytes of the geometries that it works on at once.
_MAX_CHUNK_BYTES = 512 << 10

# A few bytes can give hundreds of items, such as the pieces of a wide polygon, at some hundred bytes each.
_MAX_CHUNK_ITEMS = 20_000


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each owner's values begin."""
    return np.cumsum(counts) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """The owner of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner of each value, and the value's position within that owner."""
    owner = parent_indices(counts)
    return owner, np.arange(len(owner)) - start_offsets(counts)[owner]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """A mask of the elements that differ from their predecessor in any of the keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """For each element, the index of the first element of its run of equal keys."""
    return np.maximum.accumulate(
        np.where(run_start_mask(*keys), np.arange(len(keys[0])), 0)
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The lengths and the flat values of a list array. Null lists count as empty."""
    return (
        lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        lists.flatten(),
    )


def make_list_array(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def fields(structs: pa.Array) -> list[np.ndarray]:
    """The numeric fields of a struct array. Null doubles become NaN."""
    return [field.to_numpy(zero_copy_only=False) for field in structs.flatten()]


def struct(**columns: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split_into_chunks(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    half = len(columns[0]) // 2
    if half and sum(column.nbytes for column in columns) > _MAX_CHUNK_BYTES:
        yield from _split_into_chunks([column[:half] for column in columns])
        yield from _split_into_chunks([column[half:] for column in columns])
    else:
        yield columns


def _spans(items: np.ndarray) -> list[slice]:
    """Runs of rows that, without their last row, give fewer items than a portion may."""
    first = np.flatnonzero(run_start_mask(start_offsets(items) // _MAX_CHUNK_ITEMS))
    return [slice(start, end) for start, end in pairwise([*first, len(items)])]


def iter_chunked(
    kernel: Callable[..., pa.Array], most_items: Callable[..., np.ndarray] | None = None
) -> Callable[..., Iterator[pa.Array]]:
    """Have a kernel that treats each row on its own yield its result for a batch of any size a little at a time.

    A row that is larger than a portion comes alone. Where the result can be far larger than the input,
    ``most_items`` takes the kernel's arguments and says how many items each row gives at most.
    """

    def call(*columns: pa.Array, **settings: Any) -> Iterator[pa.Array]:
        for portion in _split_into_chunks(columns):
            for rows in (
                _spans(most_items(*portion, **settings))
                if most_items
                else [slice(None)]
            ):
                yield kernel(*(column[rows] for column in portion), **settings)

    call.__name__ = kernel.__name__
    return call


def chunked(kernel: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Like :func:`each_portion`, for results that are small enough to return as one array."""

    def call(*columns: pa.Array, **settings: Any) -> pa.Array:
        return pa.concat_arrays(list(iter_chunked(kernel)(*columns, **settings)))

    call.__name__ = kernel.__name__
    return call


class Shapes(NamedTuple):
    """A batch of geometries: polygons per shape, rings per polygon and vertices per ring."""

    polygons: np.ndarray
    rings: np.ndarray
    vertices: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def from_arrow(cls, geometry: pa.Array) -> Shapes:
        polygons, values = flatten_list_array(geometry)
        rings, values = flatten_list_array(values)
        vertices, values = flatten_list_array(values)
        return cls(polygons, rings, vertices, *fields(values))

    @classmethod
    def from_lists(cls, shapes: list[list[list[np.ndarray]]]) -> Shapes:
        """From shapes, polygons and rings as nested lists, each ring an array of x, y rows."""
        polygons = [polygon for shape in shapes for polygon in shape]
        rings = [ring for polygon in polygons for ring in polygon]
        counts = (
            np.fromiter(map(len, level), np.int64)
            for level in (shapes, polygons, rings)
        )
        return cls(*counts, *np.concatenate([np.empty((0, 2)), *rings]).T)

    def to_arrow(self) -> pa.Array:
        rings = make_list_array(self.vertices, struct(x=self.x, y=self.y))
        return make_list_array(self.polygons, make_list_array(self.rings, rings))

    def next_vertex(self) -> np.ndarray:
        """The index of each vertex's successor, going from a ring's last vertex to its first."""
        following = np.arange(1, len(self.x) + 1)
        sizes = self.vertices[self.vertices > 0]
        following[np.cumsum(sizes) - 1] -= sizes
        return following

    def ring_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Each vertex relative to the first of its ring, which keeps products accurate."""
        first = np.repeat(start_offsets(self.vertices), self.vertices)
        return self.x - self.x[first], self.y - self.y[first]

    def signed_areas(self) -> np.ndarray:
        """The area of each ring, positive if it runs anticlockwise."""
        (dx, dy), following = self.ring_offsets(), self.next_vertex()
        doubled = dx * dy[following] - dx[following] * dy
        return (
            np.bincount(parent_indices(self.vertices), doubled, len(self.vertices)) / 2
        )

    def keep_vertices(self, mask: np.ndarray) -> Shapes:
        counts = np.bincount(
            parent_indices(self.vertices)[mask], minlength=len(self.vertices)
        )
        return self._replace(vertices=counts, x=self.x[mask], y=self.y[mask])

    def keep_rings(self, mask: np.ndarray) -> Shapes:
        """Only the rings in ``mask``, and only the polygons that still have one."""
        rings = np.bincount(parent_indices(self.rings)[mask], minlength=len(self.rings))
        polygons = np.bincount(
            parent_indices(self.polygons)[rings > 0], minlength=len(self.polygons)
        )
        kept = np.repeat(mask, self.vertices)
        return Shapes(
            polygons, rings[rings > 0], self.vertices[mask], self.x[kept], self.y[kept]
        )

    def shape_of_ring(self) -> np.ndarray:
        return np.repeat(parent_indices(self.polygons), self.rings)

    def finite_rings(self) -> np.ndarray:
        """A mask of the rings whose whole shape has finite coordinates."""
        shape = self.shape_of_ring()
        broken = ~(np.isfinite(self.x) & np.isfinite(self.y))
        return ~np.isin(shape, np.repeat(shape, self.vertices)[broken])
