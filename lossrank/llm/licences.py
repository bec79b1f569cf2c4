"""Finding licence notices with a trained paragraph classifier. The scan uses SQL functions alone.

A multinomial logistic regression over words and word pairs tells the licence families from each other and from
an unknown class. It learns from damaged copies of the templates, alone and inside paragraphs of the corpus, and
from corpus paragraphs that match no template. The chance of "unknown" is then calibrated on held-out examples.
A prediction is confirmed if the paragraph also shares most word pairs with a template of that family.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame

from lossrank.functions.text import literal, quoted
from lossrank.llm.expressions import constant, constant_lookup, let, shingles, terms
from lossrank.llm.licence_templates import HARD_NEGATIVES, TEMPLATES, expand_templates
from lossrank.llm.tables import bounded_sample, constant_table
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.sources.tables import write_scratch_table

UNKNOWN = "unknown"
FAMILIES = tuple(TEMPLATES)

# A template confirms at this share of its word pairs. A shorter paragraph needs that share of its own, and at
# least of this many.
MIN_SIMILARITY = 0.6
MIN_BIGRAMS = 10

# Training copies of each wording. All but the first lose about one word in eight.
N_COPIES = 12

# A blank line, or a line end after a full sentence. Other line ends only wrap the text.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"


def _extract_bigrams(text: str) -> list[str]:
    return sorted(
        {" ".join(pair) for pair in pairwise(re.findall("[a-z0-9]+", text.lower()))}
    )


_TEMPLATE_BIGRAMS = [
    [_extract_bigrams(wording) for wording in expand_templates(family)]
    for family in FAMILIES
]
_NOTICES = [
    (wording, label)
    for label, family in enumerate(FAMILIES, 1)
    for wording in expand_templates(family)
]
_EXAMPLES = [*_NOTICES, *((sentence, 0) for sentence in HARD_NEGATIVES)]
_NGRAMS = sorted(
    {
        ngram
        for text, _ in _EXAMPLES
        for pair in _extract_bigrams(text)
        for ngram in (pair, *pair.split())
    }
)


@dataclass(frozen=True)
class LicenceModel:
    """``weights[n]`` holds what ``ngrams[n]`` adds to the unknown class and to each family, in that order.

    The log-odds of any licence against none are calibrated as ``slope * log_odds + shift``.
    """

    ngrams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        max_paragraphs: int = 2_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LicenceModel:
        """Fit on the templates and at most ``max_paragraphs`` of ``docs``, which may be empty."""
        examples = write_scratch_table(
            _build_training_examples(docs, max_paragraphs, id_column, text_column),
            "licence-examples",
        )
        vectors = CountVectorizerModel.from_vocabulary(
            _NGRAMS, "ngrams", "features", binary=True
        )
        training = vectors.transform(examples.filter("NOT held_out"))
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        fitted = regression.fit(training)
        weights = fitted.coefficientMatrix.toArray().T.round(3).tolist()
        raw = cls(_NGRAMS, weights, fitted.interceptVector.toArray().tolist())

        held_out = examples.filter("held_out").selectExpr(
            "sign(label) AS label", f"{raw._verdict('ngrams')}.log_odds AS log_odds"
        )
        margins = VectorAssembler(
            inputCols=["log_odds"], outputCol="features"
        ).transform(held_out)
        curve = LogisticRegression(
            regParam=1e-3, standardization=False, maxIter=15
        ).fit(margins)
        return replace(
            raw, slope=float(curve.coefficients[0]), shift=float(curve.intercept)
        )

    def scan(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Classify every paragraph of every row, without a shuffle.

        Per row: its id, ``licence`` (the likeliest confirmed family, the later name on a tie, or ``unknown``),
        ``licences`` (all confirmed families) and ``findings``. These list each paragraph that is more likely a
        notice than not, with its number from 0, ``family``, ``probability``, ``similarity`` and ``confirmed``.

        A null or empty text has no findings. Repeated rows and null ids pass through, and an empty table gives an
        empty result.
        """
        every = f"transform({_split_paragraphs(quoted(text_column))}, (_paragraph, _number) -> {self._finding()})"
        narrow = docs.select(quoted(id_column), quoted(text_column))
        confirmed = "filter(findings, _found -> _found.confirmed)"
        likeliest = f"array_max(transform({confirmed}, _found -> struct(_found.probability, _found.family AS family)))"
        return with_pushdown_barrier(
            narrow, findings=f"filter({every}, _found -> _found IS NOT NULL)"
        ).selectExpr(
            quoted(id_column),
            f"coalesce({likeliest}.family, '{UNKNOWN}') AS licence",
            f"sort_array(array_distinct({confirmed}.family)) AS licences",
            "findings",
        )

    def _finding(self) -> str:
        found = let(
            f"""struct(
                _number AS paragraph,
                {constant(FAMILIES, "array<string>")}[_verdict.family] AS family,
                _verdict.share / (1 + exp(-_verdict.log_odds)) AS probability,
                _similarity AS similarity,
                _similarity >= {MIN_SIMILARITY} AS confirmed)""",
            _similarity=_similarity(
                "_pairs", f"{_templates_literal()}[_verdict.family]"
            ),
        )
        return let(
            f"if(_verdict.log_odds > 0, {found}, NULL)",
            _terms=terms("_paragraph"),
            _pairs=shingles("_terms", 2),
            _verdict=self._verdict("concat(_terms, _pairs)"),
        )

    def _verdict(self, ngrams: str) -> str:
        """The ``log_odds`` of any licence, the index of the best ``family``, and its ``share`` among families."""
        slot = constant_lookup(
            "_ngram", {ngram: slot for slot, ngram in enumerate(self.ngrams)}, "int"
        )
        add = f"zip_with(_sums, {constant(self.weights, 'array<array<double>>')}[_slot], (_a, _b) -> _a + _b)"
        return let(
            f"""struct(
                {literal(self.slope)} * (_best + ln(_total) - _margins[0]) + {literal(self.shift)} AS log_odds,
                int(array_position(_families, _best)) - 1 AS family,
                1 / _total AS share)""",
            _slots=f"array_distinct(filter(transform({ngrams}, _ngram -> {slot}), _slot -> _slot IS NOT NULL))",
            _margins=f"aggregate(_slots, {constant(self.intercepts, 'array<double>')}, (_sums, _slot) -> {add})",
            _families=f"slice(_margins, 2, {len(FAMILIES)})",
            _best="array_max(_families)",
            _total="aggregate(_families, 0D, (_sum, _margin) -> _sum + exp(_margin - _best))",
        )


def _split_paragraphs(text: str) -> str:
    return f"split(coalesce({text}, ''), r'{_PARAGRAPH_BREAK}')"


def _templates_literal() -> str:
    return constant(_TEMPLATE_BIGRAMS, "array<array<array<string>>>")


def _similarity(pairs: str, templates: str) -> str:
    """The best overlap of a paragraph's word pairs with one of ``templates``, from 0 to 1."""
    overlap = f"size(array_intersect(_own, _template)) / least(size(_template), greatest(size(_own), {MIN_BIGRAMS}))"
    return let(
        f"array_max(transform({templates}, _template -> {overlap}))",
        _own=f"array_distinct({pairs})",
    )


def _build_training_examples(
    docs: DataFrame, max_paragraphs: int, id_column: str, text_column: str
) -> DataFrame:
    """``ngrams``, ``label`` (0 for unknown) and ``held_out`` of the training examples, in one small partition."""
    drawn = docs.selectExpr(
        f"xxhash64({quoted(id_column)}) AS seed", f"{quoted(text_column)} AS text"
    )
    paragraph = let(
        terms("_all[int(pmod(seed, size(_all)))]"), _all=_split_paragraphs("text")
    )
    template_pairs = constant_lookup("_pair", dict.fromkeys(_NGRAMS, True), "boolean")
    is_notice = let(
        f"size(_known) > 1 AND {_similarity('_pairs', f'flatten({_templates_literal()})')} >= {MIN_SIMILARITY}",
        _pairs=shingles("context", 2),
        _known=f"filter(_pairs, _pair -> {template_pairs})",
    )
    ordinary = with_pushdown_barrier(
        bounded_sample(drawn, "seed", max_paragraphs), context=paragraph
    ).filter(f"NOT {is_notice}")

    labelled = [{"text": text, "label": label} for text, label in _NOTICES]
    notices = constant(labelled, "array<struct<text:string,label:int>>")
    notice = f"{notices}[int(pmod(hash(seed), {len(_NOTICES)}))]"
    in_context = ordinary.selectExpr(
        "seed", "context", f"inline(array({notice}, struct('' AS text, 0 AS label)))"
    )
    alone = constant_table(
        docs.sparkSession, _EXAMPLES, "text string, label int"
    ).selectExpr(
        f"explode(sequence(0L, {N_COPIES - 1})) AS seed",
        "array() AS context",
        "text",
        "label",
    )
    damaged = f"filter({terms('text')}, (_term, _at) -> seed = 0 OR pmod(xxhash64(seed, text, _at), 8) != 0)"
    ngrams = let(
        f"concat(_terms, {shingles('_terms', 2)})", _terms=f"concat(context, {damaged})"
    )
    return (
        in_context.union(alone)
        .selectExpr(f"{ngrams} AS ngrams", "label", "pmod(seed, 4) = 3 AS held_out")
        .coalesce(1)
    )
