"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same site.

Pages with similar paths share a template. Each page is paired with the page on the same host that shares the longest
URL path prefix. Their text lines are aligned by longest common subsequence (LCS), and shared lines are removed.

Diffing alone misses boilerplate that varies between pages (ads, comments) and removes paragraphs quoted by both
articles. Markup is therefore used as a second signal: lines marked as boilerplate or located outside the article
are dropped, and paragraphs inside a marked article are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from os.path import commonprefix
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossrank.functions.text import quoted
from lossrank.llm.batches import rebatch_by_size, register_pickle_by_value
from lossrank.llm.expressions import url_host, url_path
from lossrank.llm.html_lines import UNMARKED, Line, extract_text_lines
from lossrank.llm.neighbours import partition_with_overlap, salt_hot_keys

# A neighbour containing this fraction of a page's text is a near-duplicate and cannot help identify the template.
DUPLICATE_THRESHOLD = 0.9

BATCH_BYTES = 2 << 20
PAGES_PER_BATCH = 256


class _Page(NamedTuple):
    id: Any
    url: str | None
    host: str
    path: str
    side: int
    lines: list[Line]


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, ``url``, main ``text``, ``partner_url`` and ``n_shared_lines`` (the LCS length).

    ``text`` is the retained lines separated by blank lines, and is empty for null or empty HTML. The partner is the
    neighbour the page is diffed against; ties go to the earlier one. If a page has no host, is the only page on its
    host, or has only near-duplicate neighbours, it has no partner and extraction relies on markup alone. Duplicate
    rows and null ids are preserved, long pages are not truncated, and empty input produces an empty result.

    The nearest path is always adjacent in sort order, so pages are shuffled once into balanced ranges by host and
    path, regardless of host skew or duplicate rows. Each task holds three parsed pages in memory at a time.
    """
    keyed_df = pages.selectExpr(
        f"{quoted(id_column)} AS id",
        f"{quoted(url_column)} AS url",
        f"{url_host(quoted(url_column))} AS host",
        f"{url_path(quoted(url_column))} AS path",
        f"{quoted(html_column)} AS html",
    ).selectExpr(
        "*",
        "make_valid_utf8(concat_ws(' ', host, path, string(id))) AS place",
        "hex(xxhash64(html)) AS digest",
    )
    schema = StructType.fromDDL(
        f"id {keyed_df.dtypes[0][1]}, url string, text string, partner_url string, n_shared_lines long"
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_partition_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            _extract_page_text(page, prev_page, next_page)
            for (prev_page, page), (_, next_page) in pairwise(
                pairwise(chain([None], _parse_pages(batches), [None]))
            )
            if page.side == 0
        )
        while rows := list(islice(results, PAGES_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    salted_df = salt_hot_keys(keyed_df, "place", "digest")
    sorted_df = partition_with_overlap(salted_df, "place", "digest").select(
        "id", "url", "host", "path", "side", "html"
    )
    return sorted_df.mapInArrow(extract_partition_text, schema).withColumnRenamed(
        "id", id_column
    )


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in rebatch_by_size(batches, "html", BATCH_BYTES):
        for *fields, html in zip(*(column.to_pylist() for column in batch.columns)):
            yield _Page(*fields, extract_text_lines(html))


def _extract_page_text(page: _Page, *neighbours: _Page | None) -> tuple:
    region = max(
        (line.region for line in page.lines if not line.is_furniture), default=UNMARKED
    )
    body_lines = {
        i: line
        for i, line in enumerate(page.lines)
        if line.region == region and not line.is_furniture
    }
    partner = max(
        (
            other
            for other in neighbours
            if other
            and page.host == other.host != ""
            and not _contains_most_text(other, body_lines.values())
        ),
        key=lambda other: len(commonprefix([page.path, other.path])),
        default=None,
    )
    shared_indices = (
        find_shared_lines(
            [line.text for line in page.lines], [line.text for line in partner.lines]
        )
        if partner
        else ()
    )
    content_lines = (
        line.text
        for i, line in body_lines.items()
        if (i not in shared_indices and not line.is_links)
        or (line.is_prose and region != UNMARKED)
    )
    return (
        page.id,
        page.url,
        "\n\n".join(content_lines),
        partner and partner.url,
        len(shared_indices),
    )


def _contains_most_text(page: _Page, lines: Iterable[Line]) -> bool:
    page_texts = {line.text for line in page.lines}
    return (
        sum(
            len(line.text) * ((line.text in page_texts) - DUPLICATE_THRESHOLD)
            for line in lines
        )
        >= 0
    )


def find_shared_lines(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Return the indices in ``left`` of an LCS with ``right``, computed in linear space (Hirschberg, 1975)."""
    line_ids = {
        text: line_id for line_id, text in enumerate(set(left).intersection(right))
    }
    left_indices = [i for i, text in enumerate(left) if text in line_ids]
    aligned = _align(
        [line_ids[left[i]] for i in left_indices],
        [line_ids[text] for text in right if text in line_ids],
        0,
    )
    return {left_indices[i] for i in aligned}


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid, right_array = len(left) // 2, np.array(right)
        split = int(
            (
                _lcs_lengths(left[:mid], right_array)
                + _lcs_lengths(left[mid:][::-1], right_array[::-1])[::-1]
            ).argmax()
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: list[int], right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == line_id))
        )
    return row


register_pickle_by_value(__name__)
