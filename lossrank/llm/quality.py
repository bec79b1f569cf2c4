"""Document quality filters with adaptive thresholds per language and source, using only DataFrame operations.

Fixed cutoffs do not generalize: German words are longer than English ones, and forums contain more symbols than
novels. Instead, the quartiles of each signal are estimated per language and source with mergeable sketches and
joined back to the documents. A document fails if it is an outlier relative to those quartiles. Unlike a percentile
cutoff, this drops nothing from a clean source.

Two base rules apply to all documents: at least ten words, and at most 20% of the words in repeated passages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.llm.expressions import WHITE_SPACE, let, rolling_hashes, shingles, words
from lossrank.llm.tables import Lookup, row_struct
from lossrank.sources.tables import write_scratch_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A ratio of counts. ``min_spread`` floors the IQR when most documents share one value, such as zero symbols."""

    ratio: str
    min_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = {
    "word_length": QualitySignal(
        "try_divide(word_chars, n_words)", 0.6, two_sided=True
    ),
    "symbol_rate": QualitySignal("try_divide(n_symbols, n_words)", 0.02),
    "capital_share": QualitySignal("try_divide(n_capitals, word_chars)", 0.03),
    "non_letter_share": QualitySignal("try_divide(n_non_letters, word_chars)", 0.06),
    "dup_line_share": QualitySignal("try_divide(n_dup_lines, n_lines)", 0.1),
    "stutter_share": QualitySignal("try_divide(n_stutters, n_words)", 0.03),
}


@dataclass(frozen=True)
class OutlierThresholds:
    """Settings for outlier detection based on the interquartile range (IQR).

    The margin beyond the quartiles is ``spreads`` IQRs, scaled by ``sqrt(1 + noisy_words / n_words)`` because ratios
    have higher variance in short texts. A source with fewer than ``min_documents`` falls back to its language's
    quartiles, and a language with too few falls back to the corpus. ``relative_error`` bounds each quartile's error.
    """

    spreads: float = 4.0
    noisy_words: int = 50
    min_documents: int = 50
    relative_error: float = 0.01


DEFAULT_THRESHOLDS = OutlierThresholds()


def evaluate_quality(
    docs: DataFrame,
    thresholds: OutlierThresholds = DEFAULT_THRESHOLDS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's id, text counts, ``base_failed``, ``kept`` and ``failed_rules``.

    ``docs`` must have ``text``, ``lang`` and ``source`` columns. ``word_chars`` counts code points in words,
    ``n_symbols`` counts characters in ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in five-word windows that occur more than once. Thresholds are computed
    from all documents that pass the base rules.

    Null or blank text has zero counts and fails. A null language or source forms its own group. Values exactly on a
    threshold pass. Duplicate rows and null ids are preserved, and empty input returns an empty result.
    """
    evaluated_df = _apply_quality_rules(docs, quoted(id_column), thresholds)
    return evaluated_df.selectExpr(
        f"carried AS {quoted(id_column)}",
        *COUNTS,
        "base_failed",
        "kept",
        "failed_rules",
    )


def drop_low_quality(
    docs: DataFrame, thresholds: OutlierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``."""
    return (
        _apply_quality_rules(docs, row_struct(docs), thresholds)
        .filter("kept")
        .select("carried.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_expr: str, thresholds: OutlierThresholds
) -> DataFrame:
    counts_df = write_scratch_table(
        docs.selectExpr(
            f"{passthrough_expr} AS carried",
            "lang",
            "source",
            f"inline(array({_text_counts('text')}))",
        ),
        "text-counts",
    )
    signals_df = counts_df.withColumns(
        column_map(
            group="to_json(struct(lang, source))",
            base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
            **{name: signal.ratio for name, signal in QUALITY_SIGNALS.items()},
        )
    )
    failed_rule_exprs = ", ".join(
        f"if({_is_outlier(name, thresholds)}, '{name}', NULL)"
        for name in QUALITY_SIGNALS
    )
    return (
        _quartiles_by_group(signals_df.filter("NOT base_failed"), thresholds)
        .attach(signals_df, "group")
        .withColumns(
            column_map(failed_rules=f"array_compact(array({failed_rule_exprs}))")
        )
        .withColumns(column_map(kept="NOT base_failed AND size(failed_rules) = 0"))
    )


def _quartiles_by_group(signals_df: DataFrame, thresholds: OutlierThresholds) -> Lookup:
    """Estimate the quartiles for each language and source using DDSketch (Masson, Rim and Lee, 2019).

    A sketch is a histogram with logarithmic buckets. Sketches merge by summing counts, both across tasks and when
    rolling sources up to languages. This distributes a large source across its buckets and makes the result
    independent of input partitioning.
    """
    log_width = literal(2 * math.log1p(thresholds.relative_error))
    bucket_expr = (
        f"if(value > 0, exp(round(ln(value) / {log_width}) * {log_width}), 0D)"
    )
    group_keys = ["corpus", "language", "group"]
    bucket_keys = ["signal", "value"]
    quartiles_expr = (
        f"struct(signal, array({_quantile(0.25)}, {_quantile(0.75)}) AS pair)"
    )
    is_reliable = f"max(total) >= {thresholds.min_documents} OR language IS NULL"
    rollup_df = write_scratch_table(
        signals_df.selectExpr(
            "lang",
            "group",
            f"posexplode(array({', '.join(QUALITY_SIGNALS)})) AS (signal, value)",
        )
        .groupBy(
            "group",
            "signal",
            *aliased_columns(
                corpus="'all'", language="to_json(struct(lang))", value=bucket_expr
            ),
        )
        .agg(*aliased_columns(n="count(*)"))
        .groupingSets(
            [[*group_keys[:depth], *bucket_keys] for depth in (1, 2, 3)],
            *group_keys,
            *bucket_keys,
        )
        .agg(*aliased_columns(n="sum(n)"))
        .groupBy(*group_keys, "signal")
        .agg(
            *aliased_columns(
                total="sum(n)", sketch="sort_array(collect_list(struct(value, n)))"
            )
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                quartiles=f"if({is_reliable}, sort_array(collect_list({quartiles_expr})).pair, NULL)"
            )
        ),
        "quartiles",
    )
    groups_df = rollup_df.filter("group IS NOT NULL")
    for join_key, level_filter in (
        ("language", "group IS NULL AND language IS NOT NULL"),
        ("corpus", "language IS NULL"),
    ):
        fallback_lookup = Lookup.measure(
            rollup_df.filter(level_filter).selectExpr(
                join_key, f"quartiles AS of_{join_key}"
            )
        )
        groups_df = fallback_lookup.attach(groups_df, join_key)
    quartiles_df = groups_df.selectExpr(
        "group", "coalesce(quartiles, of_language, of_corpus) AS quartiles"
    )
    return Lookup.store(quartiles_df, "fences")


def _quantile(fraction: float) -> str:
    """Build SQL for the value of the first ``sketch`` bucket whose cumulative count reaches ``fraction * total``."""
    merge_expr = f"if(_seen.n < {fraction} * total, struct(_next.value AS value, _seen.n + _next.n AS n), _seen)"
    return f"aggregate(sketch, struct(0D AS value, 0L AS n), (_seen, _next) -> {merge_expr}).value"


def _is_outlier(name: str, thresholds: OutlierThresholds) -> str:
    q1, q3 = (
        f"quartiles[{list(QUALITY_SIGNALS).index(name)}][{index}]" for index in (0, 1)
    )
    iqr = f"greatest({q3} - {q1}, {QUALITY_SIGNALS[name].min_spread})"
    margin = f"{thresholds.spreads} * {iqr} * sqrt(1 + try_divide({thresholds.noisy_words}, n_words))"
    above_upper_bound = f"{name} > {q3} + {margin}"
    return (
        f"{above_upper_bound} OR {name} < {q1} - {margin}"
        if QUALITY_SIGNALS[name].two_sided
        else above_upper_bound
    )


def _text_counts(text_expr: str) -> str:
    """Build SQL for a struct of text counts. Symbols are counted after stripping letters, to scan less text."""
    count_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": "length(regexp_replace(_non_letters, '[^#*$%&|<>]+', ''))",
        "n_capitals": r"length(regexp_replace(_text, r'\P{Lu}+', ''))",
        "n_non_letters": "length(_non_letters)",
        "n_stutters": "size(filter(_words, (_word, _at) -> _word = get(_words, _at - 1)))",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
    }
    return let(
        f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in count_exprs.items())})",
        _text=f"coalesce({text_expr}, '')",
        _words=words("_text"),
        _non_letters=rf"regexp_replace(_text, r'[\p{{L}}{WHITE_SPACE}\p{{M}}]+', '')",
        _lines=rf"filter(split(_text, r'\n'), _line -> _line RLIKE r'[^{WHITE_SPACE}]')",
    )


def _count_repeated_words(words_expr: str) -> str:
    """Build SQL to count words covered by repeated windows. The sort is skipped if all window hashes are distinct."""
    is_repeated = "_run.words IN (get(_runs, _at - 1).words, get(_runs, _at + 1).words)"
    newly_covered = f"least(_start - get(_starts, _at - 1), {REPEAT_WINDOW})"
    exact_count_expr = let(
        f"aggregate(transform(_starts, (_start, _at) -> {newly_covered}), 0, (_sum, _n) -> _sum + _n)",
        _runs=f"sort_array({shingles(words_expr, REPEAT_WINDOW, 'struct({} AS words, _at AS start)')})",
        _starts=f"sort_array(filter(_runs, (_run, _at) -> {is_repeated}).start)",
    )
    return let(
        f"if(size(array_distinct(_windows)) = size(_windows), 0, {exact_count_expr})",
        _windows=rolling_hashes(words_expr, REPEAT_WINDOW),
    )
