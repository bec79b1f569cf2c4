"""Reason codes that explain to collectors why an account was prioritized."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.functions.text import literal, quoted
from lossrank.models.default_model import DefaultModel

REASON_COLUMNS = ("reason_no", "feature", "feature_value", "log_odds_added")


def with_reason_codes(
    loans_df: DataFrame, model: DefaultModel, n_reasons: int = 3
) -> DataFrame:
    """Return one row per loan and reason for the features that most increase its log-odds over a baseline.

    The baseline uses the training medians and modes, so a missing value is never a reason. Contributions are
    averaged across ensemble members. A loan with no positive contribution keeps one row with null ``REASON_COLUMNS``.
    """
    encoder = model.encoder
    numeric_exprs = encoder.numbers(loans_df)
    contributions_by_member = [
        [
            f"({term} - {literal(baseline)})"
            for term, baseline in zip(
                scorecard.terms(numeric_exprs), scorecard.typical_terms()
            )
        ]
        for scorecard in (member.logistic for member in model.members)
    ]
    effects = ", ".join(
        f"struct(({' + '.join(contributions)}) / {len(contributions)} AS log_odds_added, "
        f"{literal(name)} AS feature, string({quoted(name)}) AS feature_value)"
        for name, *contributions in zip(
            encoder.columns, *contributions_by_member, strict=True
        )
    )
    positive_effects = f"filter(array({effects}), effect -> effect.log_odds_added > 0)"
    top_effects = f"slice(sort_array({positive_effects}, false), 1, {n_reasons})"
    passthrough_cols = [quoted(name) for name in loans_df.columns]
    return (
        encoder.vocabulary.look_up(loans_df, "weights")
        .selectExpr(
            *passthrough_cols, f"posexplode_outer({top_effects}) AS (_index, _reason)"
        )
        .selectExpr(*passthrough_cols, "_index + 1L AS reason_no", "_reason.*")
        .select(*passthrough_cols, *REASON_COLUMNS)
    )
