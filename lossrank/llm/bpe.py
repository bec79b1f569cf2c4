"""Encode a corpus to BPE token ids and decode it back, matching the output of the ``tokenizers`` library.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, the layout that training loaders
memory-map. No shuffle is needed. Null text and null token ids are treated as empty, long texts are not truncated,
duplicate rows and null document ids are preserved, and empty input produces an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from lossrank.functions.text import quoted
from lossrank.llm.batches import rebatch_by_size, register_pickle_by_value
from lossrank.llm.bpe_codec import Codec
from lossrank.runtime import limit_arrow_batch_size

# Bytes of text or token ids that a task processes per batch.
BATCH_BYTES = 2 << 20

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. Its size is independent of the corpus."""

    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load and broadcast a byte-level BPE ``tokenizer.json``. Its pre-tokens must end where whitespace begins."""
        definition = Path(path).read_text(encoding="utf-8")
        _validate_definition(json.loads(definition), path)
        limit_arrow_batch_size(spark)
        return cls(spark.sparkContext.broadcast({"definition": definition}))

    def codec(self) -> Codec:
        """Return this worker's codec. It is stored in the broadcast value so later tasks reuse its word cache."""
        worker_state = self.shared.value
        if "codec" not in worker_state:
            worker_state["codec"] = Codec(worker_state["definition"])
        return worker_state["codec"]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and token ``ids``. No special tokens are added, but those in the text map to their ids."""
    return _apply_codec(
        docs, vocabulary, id_column, text_column, {"ids binary": "encode"}
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id and ``decoded`` text, including special tokens.

    If the tokenizer defines no decoder, the raw tokens are joined with spaces.
    """
    return _apply_codec(
        df, vocabulary, id_column, ids_column, {"decoded string": "decode"}
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, token ``ids`` and ``decoded`` text in one pass, showing what a model will receive."""
    return _apply_codec(
        docs,
        vocabulary,
        id_column,
        text_column,
        {"ids binary": "encode", "decoded string": "decode"},
    )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    id_column: str,
    column: str,
    steps: dict[str, str],
) -> DataFrame:
    """Apply a chain of codec methods to ``column``. ``steps`` maps each output field's DDL to a method name."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "value", BATCH_BYTES):
            values = [batch["value"]]
            for method in steps.values():
                values.append(getattr(vocabulary.codec(), method)(values[-1]))
            yield pa.record_batch(
                [batch["id"], *values[1:]],
                ["id", *(field.split()[0] for field in steps)],
            )

    projected_df = df.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(column)} AS value"
    )
    schema = f"id {projected_df.dtypes[0][1]}, {', '.join(steps)}"
    return projected_df.mapInArrow(transform_batches, schema).withColumnRenamed(
        "id", id_column
    )


def _validate_definition(definition: dict, path: str) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        or last_pre_tokenizer.get("type") != "ByteLevel"
        or last_pre_tokenizer["add_prefix_space"]
        or (definition["decoder"] or last_pre_tokenizer)["type"] != "ByteLevel"
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE definition.")


register_pickle_by_value(__name__)
