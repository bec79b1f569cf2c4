"""Fit many related logistic regressions together using preconditioned Newton-CG.

On a large table, the cost of a fit is determined by the number of passes over the data. Newton's method converges in
about six steps, and folds, variants and backtest years all share their passes. Each step is solved by conjugate
gradients, so a task holds only vectors and one fixed-size matrix, regardless of the number of categories.

That matrix is the exact Hessian of the *core*: the intercept, numeric features and low-cardinality categorical
features. It is used as the preconditioner, with the Hessian diagonal for all other slots. Hessian-vector products cost
one pass each and are only needed if there are such slots. The steps and convergence test are the same at any dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lossrank.models.design import DesignMatrix, AggregationRequest, centring_offset
from lossrank.models.logistic import LogisticModel, LogisticProblem

MAX_NEWTON_STEPS = 200
MAX_CG_STEPS = 500

# Problems are batched into one pass as long as their sums need at most this many values per task.
MAX_CELLS_PER_PASS = 1 << 24

# A fit converges once a step's relative decrease in the objective falls below this tolerance.
TOLERANCE = 1e-9

# Bounds on the CG residual tolerance, relative to the gradient: loose at first, tight near the minimum.
CG_TOLERANCES = (1e-3, 0.1)


class _HessianSummary(NamedTuple):
    """The Hessian's diagonal and the ``lower`` triangle of its core block, computed in one pass at the point ``at``."""

    at: np.ndarray
    ridge: np.ndarray
    diagonal: np.ndarray
    core: np.ndarray
    lower: np.ndarray


def fit_logistic(
    df: DataFrame, problems: Sequence[LogisticProblem], n_rows: int
) -> list[LogisticModel]:
    """Fit problems whose encoders share a vocabulary learned from ``df``, which has ``n_rows`` rows."""
    with DesignMatrix(df, problems, n_rows) as design:
        return solve(design)


def solve(design: DesignMatrix) -> list[LogisticModel]:
    """Fit a model for each problem in the design matrix. Raise ``RuntimeError`` if a fit does not converge."""
    solvers = [
        _newton(problem, design.point(fit).core())
        for fit, problem in enumerate(design.problems)
    ]
    batch_size = max(
        1,
        MAX_CELLS_PER_PASS
        // max(design.point(fit).n_sums() for fit in range(len(solvers))),
    )
    requests = dict(enumerate(map(next, solvers)))
    models = {}
    while requests:
        for fit, sums in design.sums(dict(list(requests.items())[:batch_size])).items():
            try:
                requests[fit] = solvers[fit].send(sums)
            except StopIteration as stop:
                models[fit] = stop.value
                del requests[fit]
    return [models[fit] for fit in range(len(solvers))]


def _newton(
    problem: LogisticProblem, core: np.ndarray
) -> Generator[AggregationRequest, np.ndarray, LogisticModel]:
    """Run damped Newton steps for one problem, yielding aggregation requests and receiving their sums via ``send``."""
    encoder = problem.encoder
    n_params = problem.encoder.n_slots + 1
    ridge = np.r_[0.0, np.full(encoder.n_slots, problem.penalty)]
    best = trial = np.r_[
        math.log(problem.base_rate / (1 - problem.base_rate)), np.zeros(encoder.n_slots)
    ]
    best_objective = math.inf
    prev_diagonal = np.zeros(n_params)
    for _ in range(MAX_NEWTON_STEPS):
        sums = yield AggregationRequest(trial)
        if not np.isfinite(sums).all():
            raise ValueError(
                "A numeric feature is too large to fit a model on; its squares overflow."
            )
        [loss], gradient, diagonal, lower = np.split(
            sums, [1, 1 + n_params, 1 + 2 * n_params]
        )
        objective = float(loss + ridge @ trial**2 / 2)
        if objective > best_objective * (1 + TOLERANCE):
            trial = (best + trial) / 2
            continue

        gradient = gradient + ridge * trial
        diagonal = diagonal + ridge
        hessian = _HessianSummary(
            trial, ridge, diagonal, core, lower.reshape(len(core), -1)
        )
        step = yield from _newton_step(hessian, gradient, objective)
        best = trial
        trial = trial - step
        best_objective = objective
        predicted_decrease = float(gradient @ step / 2)
        # An outlier can cause small steps far from the minimum; in that case the Hessian diagonal is still decreasing.
        if predicted_decrease < TOLERANCE * objective and np.allclose(
            diagonal, prev_diagonal, rtol=0.25, atol=0
        ):
            # The final step is small enough to use its predicted decrease instead of running another pass.
            centred_intercept, *weights = trial.tolist()
            intercept = centred_intercept - centring_offset(encoder, weights)
            return LogisticModel(
                encoder, intercept, weights, objective - predicted_decrease
            )
        prev_diagonal = diagonal
    raise RuntimeError(
        f"The logistic fit did not converge in {MAX_NEWTON_STEPS} steps."
    )


def _newton_step(
    hessian: _HessianSummary, gradient: np.ndarray, objective: float
) -> Generator[AggregationRequest, np.ndarray, np.ndarray]:
    """Solve ``hessian @ step = gradient`` by conjugate gradients."""
    coefficients, ridge, diagonal, core, lower = hessian
    # Feature scales differ by many orders of magnitude; scaling to a unit diagonal keeps the step accurate.
    scale = diagonal**-0.5
    core_hessian = (lower + lower.T) * np.outer(scale[core], scale[core])
    np.fill_diagonal(core_hessian, 1)
    if len(core) == len(coefficients):
        # The preconditioner is the full Hessian here, so the first search direction is the solution.
        return scale * np.linalg.solve(core_hessian, scale * gradient)

    precondition = _preconditioner(core, core_hessian)
    step = np.zeros(len(coefficients))
    residual = scale * gradient
    direction = precondition(residual)
    norm_sq = residual @ direction
    tolerance_sq = (
        norm_sq * np.clip(math.sqrt(norm_sq / objective), *CG_TOLERANCES) ** 2
    )
    for _ in range(MAX_CG_STEPS):
        if norm_sq <= tolerance_sq:
            return scale * step
        product = scale * (
            (yield AggregationRequest(coefficients, scale * direction))
            + ridge * scale * direction
        )
        step_size = norm_sq / (direction @ product)
        step = step + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    raise RuntimeError(
        f"A step of the logistic fit did not converge in {MAX_CG_STEPS} passes."
    )


def _preconditioner(
    core: np.ndarray, core_hessian: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    inverse = np.linalg.inv(core_hessian)

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned = residual.copy()
        preconditioned[core] = inverse @ residual[core]
        return preconditioned

    return precondition
