"""Convert chat turns into packed instruction-tuning examples, with loss computed only on the responses.

Turns are shuffled once so that a conversation's turns reach the same task in order. The task encodes, concatenates
and packs them as a stream, without buffering a whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lossrank.functions.text import is_in
from lossrank.llm.batches import rebatch_by_size, register_pickle_by_value
from lossrank.llm.bpe import BATCH_BYTES, Vocabulary
from lossrank.llm.bpe_codec import ID_TYPE
from lossrank.llm.packing import DEFAULT_LIMITS, SequenceLimits, pack_rows


class _TurnSpan(NamedTuple):
    """Consecutive turns within one part of a conversation, keyed by the first turn."""

    first: dict[str, Any]
    part: int | None
    ids: bytes
    mask: bytes

    def is_continued_by(self, other: _TurnSpan) -> bool:
        return self.part is not None and (self.first["conv_id"], self.part) == (
            other.first["conv_id"],
            other.part,
        )


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = DEFAULT_LIMITS,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per piece, like ``pack_examples``.

    Each turn is encoded as a role header line, its text and ``end_id``. The last two contribute to the loss if the
    role is in ``loss_roles``. A conversation within the limits becomes one example. Longer ones are split after a
    response, to keep prompts with their responses, and every ``limits.tokens`` turns, to distribute very long
    conversations across tasks. ``conv_id`` and ``first_turn`` identify where a piece's example begins.

    A null role or text is treated as empty. A row with a null ``conv_id`` or ``turn`` becomes its own example. Rows
    with duplicate turn numbers are all kept and processed by the same task, ordered by role and text. Empty input
    produces an empty result.
    """
    end_token = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def needs_response(current: _TurnSpan, _: _TurnSpan) -> bool:
        return not current.mask[-1] and len(current.mask) < limits.tokens

    def fits_limits(current: _TurnSpan, exchange: _TurnSpan) -> bool:
        mask = current.mask + exchange.mask
        return len(mask) <= limits.tokens and mask.count(1) <= limits.loss_tokens

    def read_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        exchanges = _merge_spans(
            _encode_turns(batches, vocabulary, end_token), needs_response
        )
        return (
            (example.first, example.ids, example.mask)
            for example in _merge_spans(exchanges, fits_limits)
        )

    labelled_df = turns.selectExpr(
        "struct(conv_id, turn AS first_turn) AS id",
        f"if(conv_id IS NULL, NULL, turn div {limits.tokens}) AS part",
        r"concat(coalesce(role, ''), '\n') AS header",
        "text",
        f"coalesce({is_in('role', loss_roles)}, false) AS bears_loss",
    ).selectExpr(
        "*", "xxhash64(id.conv_id, part, if(part IS NULL, text, NULL)) AS lane"
    )
    sorted_df = labelled_df.repartition("lane").sortWithinPartitions(
        "lane", "id", "header", "text"
    )
    return pack_rows(sorted_df, read_examples, limits).select("id.*", "*").drop("id")


def _encode_turns(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_token: bytes
) -> Iterator[_TurnSpan]:
    for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
        encoded = [
            vocabulary.codec().encode(batch[name]) for name in ("header", "text")
        ]
        columns = batch["id"], batch["part"], batch["bears_loss"], *encoded
        for key, part, has_loss, header, text in zip(
            *(column.to_pylist() for column in columns)
        ):
            n_header = len(header) // ID_TYPE.itemsize
            n_text = len(text) // ID_TYPE.itemsize
            yield _TurnSpan(
                key,
                part,
                header + text + end_token,
                bytes(n_header) + bytes([has_loss]) * (n_text + 1),
            )


def _merge_spans(
    spans: Iterable[_TurnSpan], can_merge: Callable[[_TurnSpan, _TurnSpan], bool]
) -> Iterator[_TurnSpan]:
    """Merge consecutive spans from the same conversation part while ``can_merge`` is true."""
    current = None
    for span in spans:
        if current and current.is_continued_by(span) and can_merge(current, span):
            current = current._replace(
                ids=current.ids + span.ids, mask=current.mask + span.mask
            )
            continue
        if current:
            yield current
        current = span
    if current:
        yield current


register_pickle_by_value(__name__)
