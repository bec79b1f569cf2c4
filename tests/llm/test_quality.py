"""Tests for quality counts against a pure-Python reference, and for per-source thresholds."""

import re
from collections import Counter

from lossrank.llm import queries
from lossrank.llm.quality import COUNTS, drop_low_quality, evaluate_quality
from lossrank.runtime import create_small_df
from lossrank.sources.tables import read_table
from tests.llm.support import (
    DOC_SCHEMA,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = evaluate_quality(docs).select("doc_id", *COUNTS, "base_failed").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *base_counts(text)) for doc_id, text, *_ in make_edge_case_rows()
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df.select("doc_id").collect()) == to_sorted_tuples(
        (n,) for n in (5, 9, 100, 100, None)
    )


def test_base_rules_at_boundary_values(spark):
    repeated_phrase_template = "a b c d e {} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repeated_phrase_template.format(generate_text(1, 39)),
        repeated_phrase_template.format(generate_text(1, 40)),
    ]
    assert [
        row.kept for row in sorted(evaluate_quality(documents(spark, texts)).collect())
    ] == [False, True] * 2


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark, like_a_cluster
):
    def make_symbol_text(seed):
        return generate_text(seed, 100).replace(" ", "* ")

    baseline_rows = [(n, generate_text(n, 100), "en", "novels") for n in range(200)]
    baseline_rows += [(200 + n, make_symbol_text(n), "en", "forum") for n in range(50)]
    baseline_rows += [(300 + n, make_symbol_text(n), None, None) for n in range(50)]
    groups = [("en", "novels"), ("en", "forum"), ("en", "new"), (None, "new")]
    probe_rows = [
        (1000 + n, make_symbol_text("probe"), *group) for n, group in enumerate(groups)
    ]
    rejected = (
        evaluate_quality(create_small_df(spark, baseline_rows + probe_rows, DOC_SCHEMA))
        .where("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.failed_rules for row in rejected} == {
        1000: ["symbol_rate"],
        1002: ["symbol_rate"],
    }


def test_empty_and_null_only_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert [
        row.kept for row in evaluate_quality(documents(spark, [None])).collect()
    ] == [False]


def test_sample_document_verdicts_match_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = verdicts_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert list(rows[[*COUNTS, "base_failed"]].itertuples(index=False)) == list(
        map(base_counts, rows.text)
    )
    pass_rate = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert pass_rate[0] < 0.1 and pass_rate[1] > 0.99
