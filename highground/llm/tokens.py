"""Batch tokenization of texts using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from highground.llm.batches import to_list_array, lengths_to_offsets
from highground.sources import files

# The flattened token ids of a batch, and each text's start offset followed by the final end offset.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# The byte-level pre-tokenizer's split pattern. Consuming whitespace 256 characters at a time gives the
# same matches, but prevents a run of millions from overflowing the regex engine's stack.
_BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""

# Mask of bytes that cannot start a whitespace character in UTF-8.
_STARTS_WORD = np.arange(256) > 0x20
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def tokenizer_path(name: str) -> str:
    """Return the URI of the file ``name`` in the local directory given by ``TOKENIZER_DIR``."""
    return "file:" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    return files.read_bytes(spark, path).decode()


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer only splits on the byte-level pattern and applies BPE merges in id order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not definition["normalizer"]
        and not any(map(model.get, unsupported_options))
        and [
            pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and [model["vocab"].get("".join(pair)) for pair in model["merges"]]
        == list(range(256, 256 + len(model["merges"])))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


class _WordEncoder:
    """Batch encoder for plain byte-level BPE tokenizers, about ten times faster than encoding each text.

    No token crosses a space that starts a word, so texts are split there. Each distinct word in a batch is
    encoded once, by ``tiktoken`` with the same merge ranks, and its ids are reused for every occurrence.
    """

    def __init__(self, definition: dict):
        # The vocabulary represents each non-printable byte by the next unused code point from 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in special_tokens
        }
        self.merger = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self.token_bytes = np.zeros(self.merger.max_token_value + 1, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.token_bytes[list(special_tokens.values())] = [
            len(token.encode()) for token in special_tokens
        ]

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Words are encoded in runs that break only at a text's first word."""
        data, offsets = _get_text_buffers(words)
        starts = offsets[:-1]
        continues_run = (
            (np.diff(offsets) > 1)
            & (data[starts] == 0x20)
            & _STARTS_WORD[data.take(starts + 1, mode="clip")]
        )
        runs = (
            run.tobytes().decode() for run in np.split(data, starts[~continues_run])
        )
        ids = np.concatenate(
            [
                self.merger.encode_to_numpy(run, allowed_special="all")
                for run in runs
                if run
            ]
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
            ),
        )

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        data, offsets = _get_text_buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = is_boundary[offsets] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )
        words = words.dictionary_encode()
        ids = self._merge(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )


def _get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[pa.Array], EncodedBatch]:
    """Return a function that tokenizes a batch of texts without truncating or adding special tokens."""
    if _is_plain_byte_level(parsed := json.loads(definition)):
        return _WordEncoder(parsed)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> EncodedBatch:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    return encode
