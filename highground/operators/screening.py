"""Shuffle-free pre-filtering of rows against the join keys of a table too large to broadcast.

The keys are stored in a blocked Bloom filter: a table of 64-bit words, where each key sets a few bits
in a single word. The filter's size is capped; exceeding its capacity only raises the false positive rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.operators.joins import lookup_join
from highground.runtime import (
    estimated_bytes,
    fits_broadcast,
    materialise,
    materialise_with_metrics,
)

# This load factor gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4


def _bloom_position(key_hash: Column, num_words: int) -> dict[str, Column]:
    """Return the word index and bit mask for a key hash."""
    one = F.lit(1).cast("bigint")
    a, b, c = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63))
        for shift in (40, 46, 52)
    )
    return {
        "_word": F.pmod(key_hash, F.lit(num_words)),
        "_bits": a.bitwiseOR(b).bitwiseOR(c),
    }


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter over a table's keys, with no false negatives and few false positives unless ``overfull``."""

    keys: tuple[tuple[str, str], ...]
    words: DataFrame
    size: int
    overfull: bool

    @classmethod
    def of(cls, keys_df: DataFrame, max_words: int = 1 << 20) -> BloomFilter:
        """Build a filter using all columns of ``keys_df`` as a composite key."""
        hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("hash")).distinct()
        hashes, metrics = materialise_with_metrics(
            hashes, needed=f"count(*) DIV {_KEYS_PER_WORD} + 1"
        )
        size = min(metrics["needed"], max_words)
        words = (
            hashes.withColumns(_bloom_position(F.col("hash"), size))
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        return cls(
            tuple(keys_df.dtypes), materialise(words), size, metrics["needed"] > size
        )

    def _where(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        key_cols = [F.col(name).cast(dtype) for name, dtype in self.keys]
        joined = df.withColumns(_bloom_position(F.xxhash64(*key_cols), self.size)).join(
            F.broadcast(self.words), "_word", "left"
        )
        conditions = [
            "(_set & _bits) <=> _bits",
            *(f"`{name}` IS NOT NULL" for name, _ in self.keys),
        ]
        return joined.filter(F.expr(" AND ".join(conditions)) == keep_matches).select(
            df.columns
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. As in a join, null keys never match."""
        return self._where(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`candidates` excludes."""
        return self._where(df, False)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, possibly with all rows of a few false positive keys."""
    if not fits_broadcast(estimated_bytes(keys_df), df.sparkSession):
        bloom_filter = BloomFilter.of(keys_df)
        df = bloom_filter.candidates(df)
        if not bloom_filter.overfull:
            return df
    return lookup_join(df, keys_df.distinct(), keys_df.columns).select(df.columns)
