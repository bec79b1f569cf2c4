"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only SQL functions.

Every n-gram of ``gram_words`` words is hashed. From each ``window`` of consecutive hashes the minimum is selected
(the rightmost on a tie), along with the position of its first word. The selection depends only on the words in the
window, so two texts that share ``guaranteed_words`` consecutive words share a fingerprint within that passage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lossrank.functions.text import quoted
from lossrank.llm.expressions import let, rolling_hashes, words

_LOW_32_BITS_MASK = f"{(1 << 32) - 1}L"


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters. Matches under ``gram_words`` words are noise. About 2 in ``window + 1`` hashes are kept."""

    gram_words: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        if min(self.gram_words, self.window) < 1:
            raise ValueError("gram_words and window must be at least 1.")

    @property
    def guaranteed_words(self) -> int:
        return self.gram_words + self.window - 1

    def marks(self, text: str) -> str:
        """Build SQL for a text's fingerprints: an ordered array of ``position`` (0-based word offset) and ``hash``.

        Hashes are compared by their upper 32 bits. The lower 32 bits of the sort key decrease with position, so a
        plain minimum selects the rightmost of equal hashes and also encodes its position.
        """
        position = f"int({_LOW_32_BITS_MASK} - (_key & {_LOW_32_BITS_MASK}))"
        minima = (
            f"transform(_grams, (_hash, _at) -> (_hash | {_LOW_32_BITS_MASK}) - _at)"
        )
        span = 1
        while span < self.window:
            step = min(span, self.window - span)
            widened = f"zip_with(_least, slice(_least, {step + 1}, size(_least)), (_a, _b) -> least(_a, _b))"
            minima = let(widened, _least=minima)
            span = span + step
        selected_keys = f"array_distinct(slice({minima}, 1, greatest(size(_grams) - {self.window - 1}, 1)))"
        return let(
            f"transform({selected_keys}, _key -> struct({position} AS position, _grams[{position}] AS hash))",
            _grams=rolling_hashes(words(text), self.gram_words),
        )


DEFAULT_WINNOWING = WinnowingSettings()


def fingerprint_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    winnowing: WinnowingSettings = DEFAULT_WINNOWING,
) -> DataFrame:
    """Return each row's id and fingerprints (``marks``), with no shuffle and in time linear in the text length.

    Null or blank text has no fingerprints. Text shorter than a window, or than one n-gram, has one. Duplicate
    rows and null ids are preserved, and empty input gives empty output.
    """
    return docs.selectExpr(
        quoted(id_column), f"{winnowing.marks(quoted(text_column))} AS marks"
    )


def format_fingerprints(fingerprints: str) -> str:
    """Build SQL that formats fingerprints as space-separated ``position:hash`` pairs, with hexadecimal hashes."""
    return f"concat_ws(' ', transform({fingerprints}, _mark -> concat(_mark.position, ':', hex(_mark.hash))))"


def jaccard_similarity(fingerprints: str, other_fingerprints: str) -> str:
    """Build SQL for the Jaccard similarity of two texts' hashes. Two texts with no words have a similarity of 1."""
    return let(
        "coalesce(try_divide(_shared, size(_own) + size(_other) - _shared), 1D)",
        _own=f"array_distinct({fingerprints}.hash)",
        _other=f"array_distinct({other_fingerprints}.hash)",
        _shared="size(array_intersect(_own, _other))",
    )


def matching_fingerprints(fingerprints: str, other_fingerprints: str) -> str:
    """Build SQL for the hashes two texts share, each with its first ``position`` and ``other_position``."""
    tag_template = "transform({}, _mark -> struct(_mark.hash AS hash, {} AS side, {}_mark.position AS place))"
    # This sort order puts a hash's first position in one text immediately before its first position in the other.
    merged = f"sort_array(concat({tag_template.format(fingerprints, 0, '-')}, {tag_template.format(other_fingerprints, 1, '')}))"
    is_match = "_mark.hash = get(_both, _at + 1).hash AND _mark.side < get(_both, _at + 1).side"
    match = "struct(-_mark.place AS position, _both[_at + 1].place AS other_position, _mark.hash AS hash)"
    return let(
        f"sort_array(array_compact(transform(_both, (_mark, _at) -> if({is_match}, {match}, NULL))))",
        _both=merged,
    )
