"""Pack training examples into sequences using vector bin packing.

Each sequence has three limits: tokens, segments (which bound the attention mask) and loss tokens (which bound the
logits and keep sequences evenly weighted). The dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder (2011)
fills one sequence at a time, choosing the piece whose size vector best matches the remaining capacity.

Each task packs its own rows in bounded pools, so no shuffle is needed and a failed task can simply be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossrank.functions.text import quoted
from lossrank.llm.batches import rebatch_by_size, register_pickle_by_value
from lossrank.llm.bpe import BATCH_BYTES, Vocabulary
from lossrank.llm.bpe_codec import ID_TYPE

# A pool is packed once it reaches this many tokens or pieces. Only its last few sequences are underfilled.
POOL_TOKENS = 3_000_000
POOL_PIECES = 16_384

PIECES_PER_BATCH = 1_024


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit of a sequence must be at least 1.")


DEFAULT_LIMITS = SequenceLimits()


class Piece(NamedTuple):
    id: Any
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes | None


_PACKED_FIELDS = (
    "start long, length long, loss_tokens long, doc_tokens long, ids binary, loss_mask binary, "
    "sequence_id long, offset long"
)


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    mask_column: str | None = None,
) -> DataFrame:
    """Pack tokenized examples into sequences and return one row per piece.

    The loss mask is binary with one byte per token, non-zero where the token contributes to the loss, such as in an
    answer. Tokens not covered by the mask also contribute. An example is split only if it exceeds a limit by itself.

    Each row has the example's id, ``start`` (token offset within the example), ``length``, ``loss_tokens``,
    ``doc_tokens`` (the example's total token count), ``ids``, ``loss_mask``, ``sequence_id`` (unique but not
    consecutive) and ``offset`` (within the sequence, where pieces are contiguous from 0).

    Examples with null or empty token ids are dropped. Duplicate rows and null example ids are packed normally, and
    pieces of equal size are packed in input order. Empty input produces an empty result.
    """

    def read_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_size(batches, "ids", BATCH_BYTES):
            yield from zip(*(column.to_pylist() for column in batch.columns))

    mask_expr = quoted(mask_column) if mask_column else "binary(NULL)"
    input_df = examples.selectExpr(
        f"{quoted(id_column)} AS id",
        f"{quoted(ids_column)} AS ids",
        f"{mask_expr} AS mask",
    )
    return pack_rows(input_df, read_examples, limits).withColumnRenamed("id", id_column)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    limits: SequenceLimits = DEFAULT_LIMITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and pack it as in ``pack_examples``, in a single pass.

    All tokens contribute to the loss. Null or empty text produces only the EOS token.
    """
    eos_bytes = eos_token_id.to_bytes(ID_TYPE.itemsize, "little")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
            encoded = vocabulary.codec().encode(batch["text"]).to_pylist()
            yield from (
                (doc_id, ids + eos_bytes, None)
                for doc_id, ids in zip(batch["id"].to_pylist(), encoded)
            )

    input_df = docs.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(text_column)} AS text"
    )
    return pack_rows(input_df, tokenize_batches, limits).withColumnRenamed(
        "id", id_column
    )


def pack_rows(
    df: DataFrame,
    read_examples: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    limits: SequenceLimits,
) -> DataFrame:
    """Pack the ``(id, ids, mask)`` tuples that ``read_examples`` yields for each partition.

    The first column of ``df`` must be the example id.
    """
    schema = StructType.fromDDL(f"id {df.dtypes[0][1]}, {_PACKED_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _group_into_pools(
            piece
            for example in read_examples(batches)
            for piece in _split_example(*example, limits)
        ):
            packed_rows = []
            for piece_indices in fill_sequences(
                [(piece.length, 1, piece.loss_tokens) for piece in pool], limits
            ):
                sequence_id, offset = next(sequence_ids), 0
                for index in piece_indices:
                    packed_rows.append((*pool[index], sequence_id, offset))
                    offset += pool[index].length
            for start in range(0, len(packed_rows), PIECES_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*packed_rows[start : start + PIECES_PER_BATCH])),
                    schema=arrow_schema,
                )

    return df.mapInArrow(pack_partition, schema)


def _split_example(
    key: Any, ids: bytes | None, mask: bytes | None, limits: SequenceLimits
) -> Iterator[Piece]:
    """Split an example into the longest pieces that fit within ``limits``."""
    bytes_per_token = ID_TYPE.itemsize
    n_tokens = len(ids or b"") // bytes_per_token
    start = 0
    mask = mask if mask is None else mask.ljust(n_tokens, b"\1")
    while start < n_tokens:
        length = min(limits.tokens, n_tokens - start)
        loss_positions = (
            range(length)
            if mask is None
            else np.flatnonzero(np.frombuffer(mask, np.uint8, length, start))
        )
        if len(loss_positions) > limits.loss_tokens:
            length = int(loss_positions[limits.loss_tokens])
        end = start + length
        n_loss_tokens = min(len(loss_positions), limits.loss_tokens)
        yield Piece(
            key,
            start,
            length,
            n_loss_tokens,
            n_tokens,
            ids[start * bytes_per_token : end * bytes_per_token],
            mask and mask[start:end],
        )
        start = end


def _group_into_pools(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    pool, n_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        n_tokens += piece.length
        if n_tokens >= POOL_TOKENS or len(pool) >= POOL_PIECES:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def fill_sequences(
    piece_sizes: list[tuple[int, int, int]], limits: SequenceLimits
) -> Iterator[list[int]]:
    """Bin-pack ``piece_sizes`` (tokens, segments, loss tokens) and yield the piece indices of each sequence.

    Greedily picks the piece that fits and has the largest dot product with the remaining capacity, with both
    vectors normalized by the limits. Pieces of equal size are scored together.
    """
    indices_by_size: dict[tuple, list[int]] = {
        size: [] for size in sorted(set(piece_sizes), reverse=True)
    }
    for index in reversed(range(len(piece_sizes))):
        indices_by_size[piece_sizes[index]].append(index)
    queues = list(indices_by_size.values())
    size_vectors = np.array(list(indices_by_size), float).T.copy()
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    weights = capacity**-2
    available = np.ones(len(queues), bool)
    while available.any():
        remaining = capacity.copy()
        piece_indices = []
        fits = available.copy()
        while fits.any():
            best = ((remaining * weights) @ size_vectors * fits).argmax()
            piece_indices.append(queues[best].pop())
            available[best] = bool(queues[best])
            remaining -= size_vectors[:, best]
            if remaining[0] == 0 or remaining[1] == 0:
                break
            fits = (
                available
                & (size_vectors[0] <= remaining[0])
                & (size_vectors[2] <= remaining[2])
            )
        yield piece_indices


register_pickle_by_value(__name__)
