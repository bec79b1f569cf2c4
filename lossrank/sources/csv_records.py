"""Parallel reader for standard CSV files of any size, including those with multiline quoted fields.

Whether a line ends a record depends on every preceding quote, but a file split can only start inside or outside
a quoted field. The first pass summarizes each split for both cases; chaining these small summaries gives each
split's actual start state. The second pass assembles the records, shuffling only those that span splits or batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lossrank.functions.csv_fields import is_well_formed, split_fields
from lossrank.functions.text import column_map, literal, aliased_columns
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.runtime import fixed_file_splits
from lossrank.sources.tables import write_scratch_table

_SUMMARY_SCHEMA = (
    "file_name string, block long, ends_quoted array<boolean>, n_records array<long>"
)
_FRAGMENT_SCHEMA = "file_name string, line_id long, record_no long, place array<long>, kind string, text binary"


def read_records(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    file_filter: str = "true",
    single_line: bool = False,
) -> DataFrame:
    """Read records as ``file_name``, ``record_no`` (0 is the header), ``line_id`` (increasing across files) and ``fields``.

    Empty lines are skipped. An unclosed quote consumes the rest of its file: that record has null ``fields``
    and its first fragment as ``text``. Files whose ``_metadata`` does not match ``file_filter`` are not opened.
    With ``single_line``, every line break ends a record, so an unclosed quote invalidates only its own line.
    """
    has_quote = """contains(value, '"')"""
    quote_prefixed = """concat('"', value)"""
    lines = (
        spark.read.text(path, lineSep="\n")
        .filter(file_filter)
        .select(
            *aliased_columns(
                file_name="_metadata.file_path",
                block="_metadata.file_block_start",
                line="binary(value)",
                is_blank=r"value IN ('', '\r')",
                opens_quote=f"NOT {single_line} AND {has_quote} AND NOT {is_well_formed('value')}",
                keeps_quote=f"NOT {has_quote} OR NOT {is_well_formed(quote_prefixed)}",
            )
        )
    )
    with fixed_file_splits(spark):
        # Safe to collect: one small row per split, comparable to Spark's own list of splits.
        summaries = (
            lines.drop("line").mapInArrow(_summarize_blocks, _SUMMARY_SCHEMA).collect()
        )
        start_states = spark.sparkContext.broadcast(
            _compute_block_start_states(sorted(summaries))
        )
        fragments = lines.mapInArrow(
            lambda batches: _assemble_fragments(start_states.value, batches),
            _FRAGMENT_SCHEMA,
        )
        is_closed = is_well_formed("text") if single_line else "true"
        stored = write_scratch_table(
            _parse_fragments(fragments, encoding, is_closed), "csv-records"
        )

    merged_text = r"concat_ws('\n', sort_array(collect_list(struct(place, text))).text)"
    keys = ["file_name", "line_id", "record_no"]
    reassembled = (
        stored.filter("kind = 'part'")
        .groupBy(*keys)
        .agg(*aliased_columns(text=merged_text, kind="'whole'"))
    )
    unclosed = (
        stored.filter("kind = 'unclosed'")
        .groupBy(*keys)
        .agg(*aliased_columns(text="min_by(text, place)"))
    )
    spanning_records = (
        _parse_fragments(reassembled, "UTF-8")
        .unionByName(unclosed, allowMissingColumns=True)
        .select(*keys, "fields", "text")
    )
    return (
        stored.filter("kind = 'whole'")
        .select(*spanning_records.columns)
        .union(write_scratch_table(spanning_records, "csv-long-records"))
    )


def _parse_fragments(
    fragments: DataFrame, encoding: str, is_closed: str = "true"
) -> DataFrame:
    """Decode the fragments and replace the text of complete, well-formed records with parsed ``fields``."""
    text = (
        "string(text)"
        if encoding.upper() == "UTF-8"
        else f"decode(text, {literal(encoding)})"
    )
    record = r"if(kind = 'whole' AND endswith(text, '\r'), left(text, length(text) - 1), text)"
    decoded = with_pushdown_barrier(
        with_pushdown_barrier(fragments, text=text), text=record
    )
    parsed = with_pushdown_barrier(
        decoded,
        fields=f"if(kind = 'whole' AND {is_closed}, {split_fields('text')}, NULL)",
    )
    return parsed.withColumns(column_map(text="if(fields IS NULL, text, NULL)"))


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group batches of lines by file split, keyed by file name and offset."""

    def slice_by_block() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            names, blocks = batch["file_name"], batch["block"]
            key_changed = pc.or_(
                pc.not_equal(names[1:], names[:-1]),
                pc.not_equal(blocks[1:], blocks[:-1]),
            )
            bounds = [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            for start, end in zip(bounds, bounds[1:]):
                yield (names[start].as_py(), blocks[start].as_py()), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(slice_by_block(), itemgetter(0))
    )


def _track_quote_state(
    lines: pa.RecordBatch, starts_quoted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: whether each line ends inside a quoted field, and whether it ends a record.

    Each line preserves the quote state, toggles it, or sets it unconditionally. The current state is therefore the
    last value set, XORed with the parity of the toggles since then.
    """
    opens_quote, keeps_quote, is_blank = (
        lines[name].to_numpy(False)
        for name in ("opens_quote", "keeps_quote", "is_blank")
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~keeps_quote)
    last_set_index = np.maximum.accumulate(
        np.where(opens_quote == keeps_quote, np.arange(len(lines)), -1)
    )
    is_quoted = (
        np.append(opens_quote ^ toggle_parity, starts_quoted)[last_set_index]
        ^ toggle_parity
    )
    return is_quoted, ~is_quoted & ~is_blank


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and completed record count for both start states: unquoted, then quoted."""
    for (file_name, block), block_batches in _blocks(batches):
        states, n_records = [False, True], [0, 0]
        for lines in block_batches:
            for i, state in enumerate(states):
                is_quoted, ends_record = _track_quote_state(lines, state)
                states[i], n_records[i] = bool(is_quoted[-1]), n_records[i] + int(
                    ends_record.sum()
                )
        summary = {
            "file_name": file_name,
            "block": block,
            "ends_quoted": states,
            "n_records": n_records,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _compute_block_start_states(
    summaries: list,
) -> dict[tuple[str, int], tuple[bool, int, int, int]]:
    """Map each split to (initial quote state, record offset in its file, records in its file, records in earlier files)."""
    start_states, n_in_earlier_files = {}, 0
    for file_name, file_summaries in groupby(summaries, itemgetter(0)):
        is_quoted, n_records, file_states = False, 0, {}
        for summary in file_summaries:
            file_states[file_name, summary.block] = is_quoted, n_records
            is_quoted, n_records = (
                summary.ends_quoted[is_quoted],
                n_records + summary.n_records[is_quoted],
            )
        start_states |= {
            key: (*state, n_records, n_in_earlier_files)
            for key, state in file_states.items()
        }
        n_in_earlier_files += n_records + is_quoted
    return start_states


def _assemble_fragments(
    start_states: Mapping[tuple[str, int], tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into complete records, emitting partial records at batch boundaries."""
    for (file_name, block), block_batches in _blocks(batches):
        starts_quoted, n_before, n_in_file, n_in_earlier_files = start_states[
            file_name, block
        ]
        for batch_no, lines in enumerate(block_batches):
            is_quoted, ends_record = _track_quote_state(lines, starts_quoted)
            in_record = is_quoted | ends_record
            record_nos, offsets = np.unique(
                (n_before + np.cumsum(ends_record) - ends_record)[in_record],
                return_index=True,
            )
            n_after = n_before + int(ends_record.sum())
            is_partial = (record_nos == n_after) | (
                starts_quoted & (record_nos == n_before)
            )
            grouped = pa.ListArray.from_arrays(
                np.append(offsets, in_record.sum()), lines["line"].filter(in_record)
            )
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(file_name, len(record_nos)),
                    "line_id": record_nos + n_in_earlier_files,
                    "record_no": record_nos,
                    "place": pa.repeat([block, batch_no], len(record_nos)),
                    "kind": np.select(
                        [record_nos == n_in_file, is_partial],
                        ["unclosed", "part"],
                        "whole",
                    ),
                    "text": pc.binary_join(
                        grouped, pa.scalar(b"\n", lines["line"].type)
                    ),
                }
            )
            starts_quoted = bool(is_quoted[-1])
            n_before = n_after


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
