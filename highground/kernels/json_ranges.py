"""Find the objects that start in a byte range of a JSON file, without reading the preceding bytes.

The only parser state needed at the start of a range is whether it is inside a string, and the brace
nesting depth. Both can be derived from the :func:`count_delimiters` results of the earlier ranges.
"""

from __future__ import annotations

import re
from typing import BinaryIO

import numpy as np

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_READ_AHEAD = 1 << 16


def _starts_escaped(file: BinaryIO, start: int) -> bool:
    backslash_count = 0
    while backslash_count < start:
        file.seek(start - backslash_count - 1)
        if file.read(1) != b"\\":
            break
        backslash_count += 1
    return backslash_count % 2 == 1


def _scan_braces(
    file: BinaryIO, start: int, end: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the range's quote count, and each brace's offset, depth change and parity of preceding quotes."""
    start += _starts_escaped(file, start)
    file.seek(start)
    data = np.frombuffer(_ESCAPE.sub(b"  ", file.read(end - start)), np.uint8)
    quote_indices = np.flatnonzero(data == ord('"'))
    brace_indices = np.flatnonzero((data == ord("{")) | (data == ord("}")))
    depth_deltas = np.where(data[brace_indices] == ord("{"), 1, -1)
    return (
        len(quote_indices),
        start + brace_indices,
        depth_deltas,
        np.searchsorted(quote_indices, brace_indices) % 2,
    )


def count_delimiters(file: BinaryIO, start: int, end: int) -> dict:
    """Count the range's quotes and braces. ``opened`` is the net depth change if it starts outside or in a string."""
    quote_count, offsets, depth_deltas, parity = _scan_braces(file, start, end)
    return {
        "quotes": quote_count,
        "braces": len(offsets),
        "opened": [depth_deltas[parity == in_string].sum() for in_string in (0, 1)],
    }


def read_objects(
    file: BinaryIO,
    start: int,
    end: int,
    file_size: int,
    in_string: int,
    depth: int,
    level: int,
) -> dict[int, str]:
    """Return the text of each object that starts in the range at brace depth ``level``, keyed by byte offset."""
    open_offsets = []
    close_offsets = []
    position = start
    scan_end = end
    while position < file_size and (
        position < end or len(close_offsets) < len(open_offsets)
    ):
        quote_count, offsets, depth_deltas, parity = _scan_braces(
            file, position, scan_end
        )
        offsets = offsets[parity == in_string]
        depth_deltas = depth_deltas[parity == in_string]
        depths = depth + np.cumsum(depth_deltas)
        open_offsets += offsets[
            (depth_deltas > 0) & (depths == level) & (offsets < end)
        ].tolist()
        if open_offsets:
            close_offsets += offsets[
                (depth_deltas < 0) & (depths == level - 1) & (offsets > open_offsets[0])
            ].tolist()
        in_string = (in_string + quote_count) % 2
        depth = depth + depth_deltas.sum()
        position = scan_end
        scan_end = min(scan_end + _READ_AHEAD, file_size)
    file.seek(start)
    data = file.read(position - start)
    spans = zip(open_offsets, close_offsets[: len(open_offsets)], strict=True)
    return {
        first: data[first - start : last - start + 1].decode(errors="replace")
        for first, last in spans
    }
