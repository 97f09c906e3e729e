"""Vectorised hashing of the words and stems in a batch of texts, without allocating a string per term."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from highground.kernels.arrays import expand_counts, run_start_mask
from highground.llm.batches import to_list_array, lengths_to_offsets

# Word prefixes of these lengths act as stems, so inflections and compounds share terms.
_STEM_LENGTHS = range(3, 9)

_END_OF_WORD = np.uint32(0x9E3779B9)
_MAX_CHUNK_CHARS = 1 << 18
_PASSAGE_PATTERN = re.compile(rf"(?s).{{1,{_MAX_CHUNK_CHARS}}}\S*")


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, of letters, marks, digits and connector punctuation."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(r"\w+", all_chars):
        mask[slice(*match.span())] = True
    return mask


def _murmur3_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser, which makes every output bit depend on all input bits."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16


def _iter_passage_batches(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Yield bounded batches of row indices and case-folded passages, splitting long texts between words."""
    row_indices, passages, num_chars = [], [], 0
    for row_index, text in enumerate(texts):
        for passage in _PASSAGE_PATTERN.findall(text.as_py().casefold()):
            row_indices.append(row_index)
            passages.append(passage)
            num_chars += len(passage)
            if num_chars >= _MAX_CHUNK_CHARS:
                yield row_indices, passages
                row_indices, passages, num_chars = [], [], 0
    yield row_indices, passages


def _hash_terms(
    row_indices: list[int], passages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every word and stem in the passages.

    A term's hash is the sum of its (character, position) hashes, so one prefix sum covers all terms.
    """
    code_points = np.frombuffer(
        " ".join(["", *passages, ""]).encode("utf-32-le"), "<u4"
    )
    in_word = _word_character_mask().take(code_points)
    starts, ends = 1 + np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    lengths = ends - starts
    char_hashes = _murmur3_finalize(
        code_points[in_word] + (expand_counts(lengths)[1].astype(np.uint32) << 21)
    )
    prefix_sums = np.append(np.uint32(0), char_hashes.cumsum(dtype=np.uint32))

    first_words = np.searchsorted(
        starts, lengths_to_offsets([len(passage) + 1 for passage in passages])
    )
    word_rows, offsets = (
        np.repeat(np.array(row_indices, np.int64), np.diff(first_words)),
        lengths_to_offsets(lengths)[:-1],
    )
    term_rows = [word_rows]
    hashes = [prefix_sums[offsets + lengths] - prefix_sums[offsets] + _END_OF_WORD]
    for stem_length in _STEM_LENGTHS:
        word_rows, offsets, lengths = (
            values[lengths >= stem_length] for values in (word_rows, offsets, lengths)
        )
        term_rows.append(word_rows)
        hashes.append(prefix_sums[offsets + stem_length] - prefix_sums[offsets])
    return np.concatenate(term_rows), np.concatenate(hashes)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def hashed_terms(texts: pa.Array, only: np.ndarray | None = None) -> pa.ListArray:
    """Return the distinct case-insensitive word and stem hashes of each text, limited to ``only`` if given."""
    pair_chunks = []
    for batch in _iter_passage_batches(texts):
        row_indices, hashes = _hash_terms(*batch)
        if only is not None:
            keep_mask = pc.is_in(hashes.view(np.int32), pa.array(only)).to_numpy(
                zero_copy_only=False
            )
            row_indices = row_indices[keep_mask]
            hashes = hashes[keep_mask]
        pair_chunks.append(_distinct(row_indices << 32 | hashes))
    pairs = _distinct(np.concatenate(pair_chunks))
    return to_list_array(
        pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
    )
