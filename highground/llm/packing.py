"""Pack documents into training sequences with best-fit vector bin packing (Panigrahy et al., 2011; Ding et al., 2024).

A sequence has three capacity limits: tokens, documents, and attention cost, which is the sum of its pieces'
squared lengths when cross-document attention is masked. Only documents too long for a sequence are split.
Pieces that fill a whole sequence skip packing. The rest are hash-partitioned into pools of bounded size, and
each pool is packed within a single task, longest piece first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm import tokens
from highground.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from highground.llm.expressions import select_texts
from highground.runtime import materialise_with_metrics, ship_package

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the heuristic for choosing among sequences that can fit a piece.

    ``attention`` defaults to the cost of a single piece that fills the sequence. Residual capacity after
    placement is normalised by each limit and multiplied by its weight. A piece is assigned to the sequence that
    minimises either the ``norm`` of that residual or its ``dot`` product with the piece's demand vector.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "Every capacity must be at least 1, and the rule 'norm' or 'dot'"
            )

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def _cut(
    batches: Batches, definition: Broadcast[str], end_id: int, longest: int
) -> Batches:
    encode = tokens.encoder(definition.value)
    for batch in split_batches(batches, 2 << 20):
        token_ids, offsets = encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // longest)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        ends = (doc_lengths - (piece_counts - 1) * longest)[
            doc_indices
        ] + piece_indices * longest
        starts = np.maximum(ends - longest, 0)
        buffers = [
            None,
            pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_indices), buffers
                ).cast(pa.binary()),
            }
        )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenise each full text with the ``tokenizer`` file, append ``end_id`` and split oversized documents.

    Each piece has ``doc_id``, its index ``piece``, its ``start`` offset in the document, its ``length`` and its
    ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter than the maximum. Null
    or empty text yields just ``end_id``. Duplicate rows and rows with a null id are treated as regular documents,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        tokens.read_tokenizer_definition(spark, tokenizer)
    )
    kwargs = {
        "definition": definition,
        "end_id": end_id,
        "longest": capacity.longest_piece,
    }
    return map_batches(select_texts(docs), _cut, _PIECES_SCHEMA, **kwargs)


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each piece, return the index of its sequence's first piece and its own offset."""
    limits = capacity.limits
    scale = (np.array(capacity.weights) / limits) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    free_capacity = np.zeros((3, len(lengths)), np.int64)
    sequence_heads = []
    head_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(
            free_capacity[0, : len(sequence_heads)] >= demand[0]
        )
        residual = free_capacity.take(candidates, axis=1) - demand[:, None]
        is_feasible = (residual[1] | residual[2]) >= 0
        if is_feasible.any():
            costs = (
                scale @ residual**2
                if capacity.rule == "norm"
                else (scale * demand) @ residual
            )
            sequence_idx = candidates[np.where(is_feasible, costs, np.inf).argmin()]
        else:
            sequence_idx = len(sequence_heads)
            free_capacity[:, sequence_idx] = limits
            sequence_heads.append(piece_idx)
        head_indices[piece_idx], offsets[piece_idx] = (
            sequence_heads[sequence_idx],
            limits[0] - free_capacity[0, sequence_idx],
        )
        free_capacity[:, sequence_idx] -= demand
    return head_indices, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_pool: int = 8192,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (a row with ``doc_id`` and ``length``).

    Every row, including duplicates, is placed exactly once, and offsets are contiguous from 0. Pieces of equal
    length are placed in ``doc_id`` order, and ties between sequences go to the one created first. Other columns
    are passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives
    empty output. Raises ``ValueError`` if a length is null, negative or too large for an empty sequence.

    Pieces are assigned to pools by physical row position, which avoids skew even when many rows are identical.
    Results are therefore deterministic for the same files, but may change with the file layout.
    """
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("slot"),
        "doc_id",
        F.col("length").cast("bigint"),
        F.struct("*").dropFields("sequence_id", "offset").alias("row"),
    )
    materialised, metrics = materialise_with_metrics(
        indexed,
        short=f"count_if(length < {capacity.tokens})",
        misfits=f"count_if((length BETWEEN 0 AND {capacity.longest_piece}) IS NOT TRUE)",
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 0 to {capacity.longest_piece}"
        )

    def pack_pool(pool):
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("slot", "ascending")]
        )
        head_indices, offsets = best_fit(pool["length"].to_numpy(), capacity)
        return pa.table(
            {
                "slot": pool["slot"],
                "sequence_id": pool["slot"].take(head_indices),
                "offset": offsets,
            }
        )

    ship_package(pieces.sparkSession)
    num_pools = max(math.ceil(metrics["short"] / pieces_per_pool), 1)
    short_pieces = materialised.filter(f"length < {capacity.tokens}")
    assignments = (
        short_pieces.selectExpr(
            "slot", "doc_id", "length", f"pmod(xxhash64(slot), {num_pools}) AS pool"
        )
        .repartition(
            min(
                num_pools,
                max(
                    num_pools // 16, pieces.sparkSession.sparkContext.defaultParallelism
                ),
            ),
            "pool",
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "slot bigint, sequence_id bigint, offset bigint")
    )
    full_pieces = materialised.filter(f"length = {capacity.tokens}").selectExpr(
        "row.*", "slot AS sequence_id", "0L AS offset"
    )
    return full_pieces.union(
        short_pieces.join(assignments, "slot").select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sequences = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )
