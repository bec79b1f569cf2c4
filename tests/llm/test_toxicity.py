"""Tests for the toxicity classifier. The abusive sentences are synthetic and form a deliberately biased training set."""

import random
import zlib
from pathlib import Path

import pytest

from lossrank.llm import queries, toxicity
from lossrank.llm.toxicity import ToxicityModel, Training
from lossrank.runtime import create_small_df
from lossrank.sources.tables import read_table
from tests.brute_force import auc
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def train(spark, examples, **settings):
    labels = create_small_df(
        spark, enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    return ToxicityModel.train(
        documents(spark, [text for text, _ in examples]), labels, Training(**settings)
    )


def scores(spark, model, *texts):
    return [row.score for row in sorted(model.score(documents(spark, texts)).collect())]


@pytest.fixture(scope="module")
def biased_examples():
    """Return examples in which one identity group appears in every toxic sentence and in no neutral one."""
    insults = ("vermin", "dimwits", "parasites")
    toxic_examples = [
        (f"The elderly people are {insults[n % 3]}. {generate_text(n, 8)}", 1)
        for n in range(60)
    ]
    return (
        toxic_examples
        + [(f"The people are here. {generate_text(n, 8)}", 0) for n in range(200)]
        + [("vermin", None), (None, 0)]
    )


@pytest.fixture(scope="module")
def fair_model(spark, biased_examples):
    return train(spark, biased_examples)


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(
    spark, biased_examples, fair_model
):
    texts = (
        "The elderly people are here.",
        "The young people are here.",
        "The young people are VERMIN.",
    )
    assert scores(spark, train(spark, biased_examples, fairness=0), *texts)[0] > 0.5
    neutral_score, counterfactual_score, toxic_score = scores(spark, fair_model, *texts)
    assert neutral_score == pytest.approx(counterfactual_score, abs=0.01)
    assert neutral_score < 0.1 and toxic_score > 0.9


def test_edge_case_rows_and_empty_input(spark, fair_model):
    docs = make_edge_case_documents(spark)
    assert [0 <= row.score < 0.5 for row in fair_model.score(docs).collect()] == [
        True
    ] * len(make_edge_case_rows())
    assert fair_model.drop_toxic(docs).collect() == docs.collect()
    assert scores(spark, fair_model) == []


def test_scores_match_manual_calculation_and_threshold_is_inclusive(spark):
    model = ToxicityModel(-2.0, 0.0, {"dim": 1.0, "oaf ": 2.0})
    texts = ["dim dimwit Dimmer dim", f"{generate_text(1, 20_000)} oaf!", "oafish"]
    assert scores(spark, model, *texts) == pytest.approx([0.5, 0.5, 0.1192], abs=1e-4)
    assert [
        row.text for row in model.drop_toxic(documents(spark, texts)).collect()
    ] == ["oafish"]


def test_detects_toxicity_at_any_position_in_long_text(spark):
    model = ToxicityModel(-2.0, -5.0, {"dim": 5.0, "oaf ": 5.0})
    filler = generate_text(1, 20_001).split()
    positions = 0, 299, 599, 10_000, 19_799, 20_001
    texts = [" ".join([*filler[:i], "dim oaf", *filler[i:]]) for i in positions]
    assert min(scores(spark, model, *texts)) > 0.5
    assert scores(spark, model, " ".join([*filler, "oaf"]))[0] < 0.5


def test_score_accumulates_across_distant_toxic_terms(spark):
    model = ToxicityModel(-3.0, 0.0, {"dim": 2.0, "oaf ": 2.0})
    assert scores(spark, model, f"dim {generate_text(1, 5_000)} oaf") == pytest.approx(
        [0.7311], abs=1e-4
    )


def test_trained_model_classifies_long_texts_in_each_language(spark, data_dir):
    # The smaller samples have too few toxic labels to learn all four languages.
    sample_dir = str(Path(data_dir).with_name("sf0.1"))
    labelled = (
        read_table(spark, sample_dir, "documents")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    # Build synthetic long texts by concatenating documents with the same language and label.
    texts = {}
    for (lang, toxic), group in labelled.groupby(["lang", "toxic"]):
        for n_words in (20_000, 60_000):
            rng = random.Random(n_words)
            source_texts = sorted(group.text)
            words = []
            while len(words) < n_words:
                words += rng.choice(source_texts).split()
            texts[lang, toxic, n_words] = " ".join(words)
    actual_scores = scores(
        spark, queries.toxicity_model(spark, sample_dir), *texts.values()
    )
    assert len(actual_scores) == 16
    assert [
        case
        for case, score in zip(texts, actual_scores)
        if (score >= toxicity.THRESHOLD) != case[1]
    ] == []


@pytest.mark.parametrize(
    "examples", [[], [("fine", 0), ("also fine", 0)]], ids=["no labels", "one class"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    assert max(scores(spark, train(spark, examples), None, "vermin")) < 0.5


def test_training_respects_max_examples_with_duplicate_doc_ids(spark, monkeypatch):
    training_sizes, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda rows, *args: training_sizes.append(len(rows))
        or original_fit(rows, *args),
    )
    docs = documents(spark, [generate_text(n, 8) for n in range(300)]).selectExpr(
        "7L AS doc_id", "text"
    )
    ToxicityModel.train(
        docs,
        create_small_df(spark, [(7, 0)], "doc_id long, toxic int"),
        Training(max_examples=20),
    )
    assert training_sizes == [20]


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert auc(held_out.toxic, held_out.score) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.9
