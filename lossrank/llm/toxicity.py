"""A toxicity classifier with a counterfactual penalty (counterfactual logit pairing; Garg et al., 2019).

Abusive text often mentions an identity group, so a plain classifier learns that the identity term itself is toxic
and flags neutral mentions. To reduce this bias, each labelled sentence with an identity term is paired with copies
that mention other groups, and training penalises score differences within each pair.

The model is a sparse logistic regression on words and word stems; stems let it generalise across inflections.
Feature weights are positive, so polite words do not cancel an insult, and a length term corrects for chance matches
in long texts. Spark selects the features and builds the pairs, the model is fitted on a bounded sample in NumPy,
and scoring is a single SQL expression with no shuffle.

Features count distinct words, so they saturate in a long text while the length term keeps growing. The final score
is therefore the maximum over the full text and its sliding windows. The windows keep length from diluting abuse,
and the full text captures abuse that is too spread out for a single window.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lossrank.functions.text import literal, aliased_columns, quoted
from lossrank.llm.expressions import constant, constant_lookup, let, terms
from lossrank.llm.tables import bounded_sample
from lossrank.runtime import get_cluster_parallelism
from lossrank.sources.tables import write_scratch_table

THRESHOLD = 0.5

# Identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jew",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "female", "girl", "male", "man", "woman"),
    ("boys", "gays", "girls", "immigrants", "lesbians", "men", "refugees", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

STEM_LENGTHS = range(3, 9)

# The length term is log1p(distinct word count / TYPICAL_WORDS).
TYPICAL_WORDS = 300

# Windows overlap by half, so every passage of typical length is fully contained in one window.
WINDOW_STEP = TYPICAL_WORDS
WINDOW_WORDS = 2 * WINDOW_STEP

# Counterfactual copies per sentence.
N_SWAPS = 3

# Newton iterations before feature pruning starts, and the total iteration limit.
WARM_UP_STEPS = 3
MAX_STEPS = 60


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    At most ``max_examples`` labelled documents are sampled, and the ``max_features`` features most associated with
    the label are selected as candidates. ``sparsity`` is the L1 penalty. ``fairness`` is the penalty on the squared
    change in a sentence's log-odds when its identity terms are swapped.
    """

    max_examples: int = 20_000
    max_features: int = 500
    sparsity: float = 0.3
    fairness: float = 1.0
    identity_groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS


TRAINING = Training()


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic toxicity model. A feature matching ``n`` distinct words adds ``weight * log2(1 + n)`` to the log-odds.

    A feature is a word prefix, or a whole word followed by a space.
    """

    intercept: float
    length_weight: float
    weights: dict[str, float]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: Training = TRAINING,
        id_column: str = "doc_id",
    ) -> ToxicityModel:
        """Train on the ``text`` of documents whose id has a ``toxic`` value of 0 or 1 in ``labels``.

        Other labels and null ids are ignored. Texts are deduplicated and count as toxic if any copy is. Unless both
        classes are present, the score is constant, and below the threshold except when every example is toxic.
        """
        examples = _sample_training_examples(
            docs, labels, id_column, training.max_examples
        )
        features = _select_top_features(examples, training.max_features)
        rows = examples.selectExpr(
            _feature_values("terms", features), _length_term("terms"), "toxic"
        ).collect()
        penalty = _counterfactual_penalty_matrix(
            examples, features, training.identity_groups
        )
        *weights, length_weight, intercept = _fit(
            rows, training.fairness * penalty, training.sparsity
        ).tolist()
        return cls(
            intercept,
            length_weight,
            {name: weight for name, weight in zip(features, weights) if weight},
        )

    def probability(self, text: str) -> str:
        """Build SQL for the maximum score over a text and its windows. Null or empty text uses only the intercept."""
        weight = f"{constant(list(self.weights.values()), 'array<double>')}[_entry.key]"
        entries = f"map_entries({_feature_values('_words', list(self.weights))})"
        base = f"{literal(self.intercept)} + {literal(self.length_weight)} * {_length_term('_words')}"
        log_odds = f"aggregate({entries}, {base}, (_sum, _entry) -> _sum + {weight} * _entry.value)"
        window_log_odds = let(log_odds, _words="array_distinct(_passage)")
        max_log_odds = f"array_max(transform({_sliding_windows('_terms')}, _passage -> {window_log_odds}))"
        return let(f"1 / (1 + exp(-{max_log_odds}))", _terms=terms(text))

    def score(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return each row's id and ``score``. Duplicates and null ids are preserved; empty input gives empty output."""
        return docs.selectExpr(
            quoted(id_column), f"{self.probability('text')} AS score"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold. A score equal to the threshold counts as toxic."""
        return docs.filter(f"{self.probability('text')} < {literal(float(threshold))}")


def _distinct_terms(text: str) -> str:
    return f"array_distinct({terms(text)})"


def _sliding_windows(words: str) -> str:
    """Build SQL for all ``words`` plus their windows. The last shifts back to full length to keep scores comparable."""
    last_start = f"size({words}) - {WINDOW_WORDS}"
    starts = f"sequence(0, {last_start} + {WINDOW_STEP - 1}, {WINDOW_STEP})"
    windows = f"transform({starts}, _start -> slice({words}, least(_start, {last_start}) + 1, {WINDOW_WORDS}))"
    return f"if({last_start} > 0, concat(array({words}), {windows}), array({words}))"


def _length_term(words: str) -> str:
    return f"log1p(size({words}) / {TYPICAL_WORDS})"


def _feature_values(words: str, features: list[str]) -> str:
    """Build SQL for a map of feature index to value over the distinct ``words``, using one lookup per word."""
    features_by_prefix = defaultdict(list)
    for slot, feature in enumerate(features):
        features_by_prefix[feature[: STEM_LENGTHS.start]].append(
            {"start": feature, "slot": slot}
        )
    candidates = constant_lookup(
        "_opening", features_by_prefix, "array<struct<start:string,slot:int>>"
    )
    matches = let(
        f"filter({candidates}, _feature -> startswith(concat(_word, ' '), _feature.start)).slot",
        _opening=f"substr(concat(_word, ' '), 1, {STEM_LENGTHS.start})",
    )
    entry = "struct(_slots[_end], log2(1 + _end - coalesce(get(_ends, _at - 1), -1)))"
    return let(
        f"map_from_entries(transform(_ends, (_end, _at) -> {entry}))",
        _slots=f"sort_array(flatten(filter(transform({words}, _word -> {matches}), _found -> _found IS NOT NULL)))",
        _ends="array_remove(transform(_slots, (_slot, _at) -> if(_slot = get(_slots, _at + 1), -1, _at)), -1)",
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, id_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts: first by id, then by text if shared ids give too many."""
    valid_labels = (
        labels.selectExpr(f"{quoted(id_column)} AS id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, "id", max_examples))
    labelled = docs.selectExpr(f"{quoted(id_column)} AS id", "text").join(
        sampled_labels, "id"
    )
    deduplicated = labelled.groupBy("text").agg(*aliased_columns(toxic="max(toxic)"))
    repartitioned = deduplicated.repartition(
        min(get_cluster_parallelism(docs.sparkSession), max_examples // 1_000 + 1)
    )
    examples = write_scratch_table(
        repartitioned.selectExpr("*", f"{_distinct_terms('text')} AS terms"),
        "toxicity-examples",
    )
    if examples.count() <= max_examples:
        return examples
    return write_scratch_table(
        bounded_sample(examples, "text", max_examples), "toxicity-examples"
    )


def _select_top_features(examples: DataFrame, max_features: int) -> list[str]:
    """Select the features most indicative of toxicity by log-likelihood, among those in two or more toxic examples."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()

    def log_likelihood(toxic: str, clean: str) -> str:
        return " + ".join(
            f"if({n} > 0, ({n}) * ln(({n}) / ({toxic} + {clean})), 0)"
            for n in (toxic, clean)
        )

    gain = f"{log_likelihood('toxic', 'clean')} + {log_likelihood(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
    stems = ", ".join(
        f"transform(_words, _word -> substr(_word, 1, {length}))"
        for length in STEM_LENGTHS
    )
    features = let(
        f"array_distinct(concat(_words, {stems}))",
        _words="transform(terms, _term -> concat(_term, ' '))",
    )
    counts = (
        examples.selectExpr("toxic", f"explode({features}) AS feature")
        .groupBy("feature")
        .agg(*aliased_columns(toxic="count_if(toxic = 1)", clean="count_if(toxic = 0)"))
        .filter(f"toxic > 1 AND toxic * {n_clean} > clean * {n_toxic}")
    )
    return [
        row.feature
        for row in counts.orderBy(expr(gain).desc(), "feature")
        .limit(max_features)
        .collect()
    ]


def _counterfactual_penalty_matrix(
    examples: DataFrame, features: list[str], groups: tuple[tuple[str, ...], ...]
) -> np.ndarray:
    """Compute ``C`` such that ``w @ C @ w`` sums each sentence's mean squared change in log-odds under swaps."""
    substitutes = {
        term: [
            group[(index + 1 + swap % max(len(group) - 1, 1)) % len(group)]
            for swap in range(N_SWAPS)
        ]
        for group in groups
        for index, term in enumerate(group)
    }
    replacements = constant_lookup("_term", substitutes, "array<string>")
    has_identity_term = f"exists(terms, _term -> {replacements} IS NOT NULL)"
    swapped = f"array_distinct(transform(terms, _term -> coalesce({replacements}[swap], _term)))"
    feature_maps = (
        f"{_feature_values('terms', features)}, {_feature_values(swapped, features)}"
    )
    deltas = f"map_zip_with({feature_maps}, (_key, _before, _after) -> coalesce(_before, 0D) - coalesce(_after, 0D))"
    nonzero_deltas = f"filter(map_entries({deltas}), _entry -> _entry.value != 0)"
    cells = (
        examples.filter(has_identity_term)
        .selectExpr(
            rf"explode(transform(split(text, r'[.!?\n]+'), _part -> {_distinct_terms('_part')})) AS terms"
        )
        .filter(has_identity_term)
        .selectExpr("terms", f"explode(sequence(0, {N_SWAPS - 1})) AS swap")
        .selectExpr(f"{nonzero_deltas} AS change")
        .selectExpr("change", "explode(change) AS one")
        .selectExpr("one", "explode(change) AS other")
        .groupBy("one.key", "other.key")
        .agg(expr("sum(one.value * other.value)"))
    )
    matrix = np.zeros((len(features), len(features)))
    for row, column, total in cells.collect():
        matrix[row, column] = total / N_SWAPS
    return matrix


def _fit(
    rows: list[tuple[dict[int, float], float, int]],
    penalty: np.ndarray,
    sparsity: float,
) -> np.ndarray:
    """Fit the weights, length weight and intercept that minimise log-loss + ``w @ penalty @ w`` + ``sparsity * |w|``.

    Each row holds the feature values, length term and label. Uses damped Newton steps, approximating the L1 term
    with an iteratively reweighted ridge penalty and pruning features whose weight is no longer positive. An empty
    pseudo-example with a near-zero label keeps the intercept defined.
    """
    rows = [*rows, ({}, 0.0, 0.1)]
    design = np.zeros((len(rows), len(penalty) + 2))
    for index, (values, length_term, _) in enumerate(rows):
        design[index, [*values, -2, -1]] = [*values.values(), length_term, 1]
    labels = np.array([label for *_, label in rows])
    penalty = np.pad(penalty, (0, 2))
    result = np.zeros(len(penalty))
    active = np.arange(len(penalty))
    weights = np.zeros(len(active))
    scales = np.ones(len(active))

    def objective(trial: np.ndarray) -> float:
        margins = design @ trial
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + trial @ ridge @ trial / 2
        )

    for iteration in range(MAX_STEPS):
        ridge = 2 * penalty + np.diag(np.append(sparsity / scales[:-1], 0) + 1e-3)
        probabilities = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = (probabilities - labels) @ design + ridge @ weights
        chunks = zip(
            np.array_split(design, 16),
            np.array_split(probabilities * (1 - probabilities), 16),
        )
        step = np.linalg.solve(
            sum((chunk.T * variances) @ chunk for chunk, variances in chunks) + ridge,
            gradient,
        )
        while (
            objective(weights - step) > objective(weights) and np.abs(step).max() > 1e-6
        ):
            step /= 2
        weights = weights - step
        keep_mask = np.append(weights[:-2] > 1e-3, [True, True])
        if iteration >= WARM_UP_STEPS and not keep_mask.all():
            weights = weights[keep_mask]
            active = active[keep_mask]
            design, penalty = (
                design[:, keep_mask],
                penalty[np.ix_(keep_mask, keep_mask)],
            )
        elif iteration >= WARM_UP_STEPS and np.abs(step).max() < 1e-3:
            break
        scales = np.maximum(np.abs(weights), 1e-3)

    result[active] = weights
    return result
