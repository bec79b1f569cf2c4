"""Brute-force reference implementations of the models and metrics, using dense matrices on a single machine."""

import numpy as np
import pandas as pd

from lossrank.definitions import with_common_ctes
from tests.support import run_sql

NUMERIC = [
    "principal_borrowed",
    "loan_original_amount",
    "term_months",
    "borrower_rate",
    "employment_months",
    "is_homeowner",
    "income_verified",
    "monthly_income",
    "debt_to_income",
    "credit_score",
    "open_credit_lines",
    "recent_inquiries",
    "revolving_balance",
    "card_utilization",
    "cashflow_score",
]
CATEGORICAL = [
    "risk_grade",
    "listing_category",
    "borrower_region",
    "affinity_group",
    "occupation",
    "employment_status",
    "first_credit_date",
]
SNAPSHOT = [
    "loan_current_days_delinquent",
    "amount_delinquent",
    "current_delinquencies",
]


def query_to_pandas(data_dir, query):
    return pd.DataFrame(run_sql(data_dir, with_common_ctes(query)))


def time_split(data_dir):
    """Return the train and test sets, each in chronological order."""
    df = query_to_pandas(data_dir, "SELECT * FROM split ORDER BY listed_at, row_id")
    return df[df.side == "train"], df[df.side == "test"]


def build_labelled_cohort(loans):
    """Label resolved loans with finite exposure. Requires the ``ead`` and ``loss`` columns."""
    cohort = loans[
        loans.loan_status.isin(["Completed", "Chargedoff", "Defaulted"])
        & np.isfinite(loans.ead)
    ]
    y_pd = (cohort.loan_status != "Completed").astype(int)
    loss_ratio = cohort.loss / cohort.ead
    y_lgd = y_pd * np.where(np.isfinite(loss_ratio), np.clip(loss_ratio, 0, 1), 0)
    return cohort.assign(y_pd=y_pd, y_lgd=y_lgd, y_el=y_lgd * cohort.ead)


def dense_vectors(train, df, numeric=NUMERIC, categorical=CATEGORICAL):
    columns = []
    for name in numeric:
        train_values, values = (
            table[name].astype(float).replace([np.inf, -np.inf], np.nan)
            for table in (train, df)
        )
        if train_values.notna().any():
            columns.append(values.fillna(train_values.median()).to_numpy())
    for name in categorical:
        if train[name].notna().any():
            values = df[name].fillna(min(train[name].mode())).to_numpy()
            columns += [
                values == category for category in sorted(set(train[name].dropna()))
            ]
    return np.column_stack(columns).astype(float)


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def objective(features, labels, intercept, weights, penalty=1.0):
    log_odds = intercept + features @ weights
    return (
        np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        + penalty * weights @ weights / 2
    )


def fit_logistic(features, labels, penalty=1.0):
    """Return the intercept and weights that minimize ``objective``."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.r_[0, np.full(features.shape[1], penalty)]
    coefs = np.zeros(design.shape[1])

    def compute_loss(params):
        return objective(features, labels, params[0], params[1:], penalty)

    while True:
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (probs - labels) + ridge * coefs
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-9:
            return coefs[0] - step[0], coefs[1:] - step[1:]
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs = coefs - step


def min_objective_with_row_indicators(features, labels):
    """Return the minimum ``objective`` with one extra indicator per row, using Newton steps with block elimination."""
    design = np.column_stack([np.ones(len(features)), features])
    signs = 1 - 2 * labels
    ridge = np.r_[0, np.ones(features.shape[1])]
    coefs, row_coefs = np.zeros(len(ridge)), np.zeros(len(labels))

    def compute_loss(coefs, row_coefs):
        return (
            np.logaddexp(0, signs * (design @ coefs + row_coefs)).sum()
            + (ridge @ coefs**2 + row_coefs @ row_coefs) / 2
        )

    for _ in range(150):
        log_odds = design @ coefs + row_coefs
        residual = signs * sigmoid(signs * log_odds)
        curvature = sigmoid(log_odds) * sigmoid(-log_odds)
        reduced_curvature = curvature / (curvature + 1)
        gradient = (
            design.T @ (residual - reduced_curvature * (residual + row_coefs))
            + ridge * coefs
        )
        step = np.linalg.solve(
            (design.T * reduced_curvature) @ design + np.diag(ridge), gradient
        )
        row_step = (residual + row_coefs - curvature * (design @ step)) / (
            curvature + 1
        )
        while compute_loss(coefs - step, row_coefs - row_step) > compute_loss(
            coefs, row_coefs
        ) * (1 + 1e-12):
            step, row_step = step / 2, row_step / 2
        coefs, row_coefs = coefs - step, row_coefs - row_step
    return compute_loss(coefs, row_coefs)


def predict_isotonic(scores, labels, new_scores):
    """Fit isotonic regression of labels on scores (pool adjacent violators) and predict for ``new_scores``."""
    points = (
        pd.Series(np.asarray(labels, float))
        .groupby(np.asarray(scores))
        .agg(["sum", "count"])
    )
    pools = []
    for total, count in points.itertuples(index=False):
        pools.append([total, count, 1])
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [[left + right for left, right in zip(*pools[-2:])]]
    return np.interp(
        new_scores,
        points.index,
        [total / count for total, count, size in pools for _ in range(size)],
    )


def predict_default_probabilities(
    train, df, numeric=NUMERIC, categorical=CATEGORICAL, calibrate=False
):
    """Fit a logistic model or calibrated ensemble on ``train`` and predict default probabilities for ``df``."""
    train_features, features = (
        dense_vectors(train, table, numeric, categorical) for table in (train, df)
    )
    labels = train.y_pd.to_numpy()
    if not calibrate:
        intercept, weights = fit_logistic(train_features, labels)
        return sigmoid(intercept + features @ weights)
    classes = train.groupby("y_pd").y_pd
    folds = (3 * classes.cumcount() // classes.transform("size")).to_numpy()
    fold_probs = []
    for fold in range(3):
        _, weights = fit_logistic(train_features[folds != fold], labels[folds != fold])
        fold_probs.append(
            predict_isotonic(
                train_features[folds == fold] @ weights,
                labels[folds == fold],
                features @ weights,
            )
        )
    return np.mean(fold_probs, axis=0)


def score_loans(train, df, **model):
    lgd = train.y_lgd[train.y_pd == 1].mean()
    probs = predict_default_probabilities(train, df, **model)
    return df.assign(pd_pred=probs, lgd_pred=lgd, el_pred=probs * lgd * df.ead)


def auc(labels, scores):
    labels, n_defaults = np.asarray(labels, bool), np.sum(labels)
    return (
        pd.Series(np.asarray(scores)).rank()[labels].mean() - (n_defaults + 1) / 2
    ) / (len(labels) - n_defaults)


def top_k_by_expected_loss(df, k=500):
    return df.sort_values(["el_pred", "row_id"], ascending=[False, True]).head(k)


def metrics(df, k=500):
    labels = df.y_pd.to_numpy()
    scores = df.pd_pred.to_numpy()
    loss_at_k = top_k_by_expected_loss(df, k).y_el.sum()
    return {
        "auc": auc(labels, scores),
        "ap": np.mean(
            [labels[scores >= score].mean() for score in scores[labels == 1]]
        ),
        "brier": np.mean((scores - labels) ** 2),
        "loss_at_k": loss_at_k,
        "capture_at_k": loss_at_k / df.y_el.sum(),
        "lift_at_k": top_k_by_expected_loss(df, k).y_el.mean() / df.y_el.mean(),
    }
