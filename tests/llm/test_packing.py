from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from highground.llm import packing, queries, tokens
from highground.llm.packing import SequenceCapacity
from highground.llm.queries import TOKENIZER
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    read_sample_rows,
    add_conflicting_columns,
)

LENGTH_SCHEMA = "doc_id bigint, length bigint"

# Fragments that can affect token boundaries.
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\x1c", "\x85", "\xa0", " ", "'s", "'", "word", "<|endoftext|>"]
)


@cache
def definition(name: str = TOKENIZER) -> str:
    return Path(tokens.tokenizer_path(name).removeprefix("file:")).read_text(
        encoding="utf-8"
    )


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def assert_matches_tokenizer(texts: list[str], name: str = TOKENIZER) -> None:
    ids, offsets = tokens.encoder(definition(name))(
        pa.array(["sliced off", *texts])[1:]
    )
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def expected_chunks(doc_id: int | None, text: str | None) -> list[tuple]:
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    ends = range(len(ids), 0, -1024)[::-1]
    starts = [0, *ends[:-1]]
    return [
        (doc_id, n, start, end - start, ids[start:end].tobytes())
        for n, (start, end) in enumerate(zip(starts, ends, strict=True))
    ]


def sequences(
    packed_rows: list, capacity: SequenceCapacity = SequenceCapacity()
) -> dict[int, list]:
    """Group chunks by sequence in offset order, asserting that they are contiguous and within all capacity limits."""
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert chunk.offset == sum(
            previous.length for previous in chunks_by_sequence[chunk.sequence_id]
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for chunks in chunks_by_sequence.values():
        assert (
            np.sum([(row.length, 1, row.length**2) for row in chunks], axis=0)
            <= capacity.limits
        ).all()
    return chunks_by_sequence


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(texts):
    assert_matches_tokenizer(texts)


@pytest.mark.parametrize("unit", [" ", "a", "\n"])
def test_encoder_handles_long_runs_of_one_character(unit):
    assert_matches_tokenizer(
        [f"one{unit * count}two" for count in (255, 256, 257, 513, 1_100_000)]
    )


def test_encoder_supports_other_tokenizer_types():
    assert_matches_tokenizer(["Two  Words", "", "élan"], "word_bpe_49k.json")


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_matches_reference_implementation(rule):
    capacity = SequenceCapacity(
        tokens=64, documents=4, attention=2048, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = np.random.default_rng(6).integers(1, 46, 400)
    scale = capacity.weights / capacity.limits
    free_by_bin, expected = {}, []
    for index, length in enumerate(lengths):
        demand = np.array([length, 1, length**2])
        residuals = {
            bin_id: (free - demand) * scale
            for bin_id, free in free_by_bin.items()
            if (free >= demand).all()
        }
        costs = {
            bin_id: residual @ (residual if rule == "norm" else demand * scale)
            for bin_id, residual in residuals.items()
        }
        bin_id = min(costs, key=costs.get, default=index)
        free = free_by_bin.get(bin_id, capacity.limits)
        expected.append((bin_id, 64 - free[0]))
        free_by_bin[bin_id] = free - demand
    assert list(zip(*packing.best_fit(lengths, capacity), strict=True)) == expected


def test_packs_duplicate_chunks_across_multiple_pools(frame):
    rows = [(7, 8)] * 1_000 + list(
        enumerate(np.random.default_rng(7).integers(0, 41, 2_000).tolist())
    )
    capacity = SequenceCapacity(tokens=64, documents=6, attention=1_800)
    packed = packing.pack_pieces(
        add_conflicting_columns(frame(rows, LENGTH_SCHEMA)),
        capacity,
        pieces_per_pool=200,
    )
    packed = packed.select(
        "doc_id", "length", "sequence_id", "offset", "slot"
    ).collect()
    assert sorted(row[:2] for row in packed) == sorted(rows)
    assert {row.slot for row in packed} == {"clash"}
    assert (
        len(sequences(packed, capacity)) < 1.15 * sum(length for _, length in rows) / 64
    )


@pytest.mark.parametrize("length", [None, -1, 1025])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(ValueError, match="no length from 0 to 1024"):
        packing.pack_pieces(frame([(1, length)], LENGTH_SCHEMA))


def test_edge_case_rows_round_trip_through_assembled_sequences(cluttered):
    rows = [
        *make_edge_case_documents(),
        *(
            document(word_count, " a" * word_count)
            for word_count in (1022, 1023, 1024, 2047)
        ),
    ]
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(cluttered(rows), tokens.tokenizer_path(TOKENIZER), 2)
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        chunk for row in rows for chunk in expected_chunks(*row[:2])
    )
    assert {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in packing.assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(chunk.ids for chunk in chunks),
            [chunk.doc_id for chunk in chunks],
        )
        for sequence_id, chunks in sequences(packed_rows).items()
    }


def test_empty_input_produces_no_sequences(cluttered):
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(
                cluttered([]), tokens.tokenizer_path(TOKENIZER), 2
            )
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_minimal_padding(spark, tables):
    expected = [
        chunk
        for row in read_sample_rows(tables, "documents")
        for chunk in expected_chunks(row["doc_id"], row["text"])
    ]
    packed_rows = queries.packed_pieces(spark, tables).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        len(sequences(packed_rows))
        <= 1.005 * sum(row.length for row in packed_rows) / 1024
    )
