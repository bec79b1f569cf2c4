"""Time-to-default survival analysis. Repaid and open loans are right-censored at the end of observation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, product

from lossrank.cohort.labels import is_default, is_open, is_resolved
from lossrank.config import LAYOUT, LoanLayout
from lossrank.features.encoder import fit_encoder
from lossrank.features.roles import Features
from lossrank.functions.dates import time_column
from lossrank.functions.text import column_map, literal, aliased_columns, quoted
from lossrank.models.default_model import DefaultModel, EnsembleMember, predict
from lossrank.models.fitting import fit_logistic
from lossrank.models.logistic import LogisticProblem, build_scorecards
from lossrank.operators.barrier import with_pushdown_barrier
from lossrank.runtime import run_concurrently

DAYS_PER_MONTH = 30
HORIZONS = (365, 730, 1095)

# Each period contains only a subset of the defaults, so it needs stronger regularization than the PD model.
HAZARD_PENALTY = 10.0


def loan_lifetimes(
    loans_df: DataFrame, as_of: date, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Return resolved and open loans that lasted at least a day, with ``listed_at``, ``days`` and ``defaulted``.

    Observation ends on the closing date for resolved loans and on ``as_of``, the export date, for open loans.
    """
    end_date = f"if({is_open(layout)}, {literal(as_of)}, date({time_column(loans_df, layout.closed_date)}))"
    eligible_df = loans_df.filter(f"{is_resolved(layout)} OR {is_open(layout)}")
    dated_df = with_pushdown_barrier(
        eligible_df,
        listed_at=time_column(loans_df, layout.listing_date),
        _ended_on=end_date,
    )
    lifetime_cols = column_map(
        days="bigint(datediff(_ended_on, date(listed_at)))",
        defaulted=is_default(layout),
    )
    return dated_df.withColumns(lifetime_cols).filter("days >= 1").drop("_ended_on")


def survival_curves(lifetimes_df: DataFrame, segment_col: str) -> DataFrame:
    """Compute Kaplan-Meier hazard and survival per segment for each month with a default or censored loan.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    month_asc_window = Window.partitionBy(quoted(segment_col)).orderBy("month")
    month_desc_window = Window.partitionBy(quoted(segment_col)).orderBy(desc("month"))
    return (
        lifetimes_df.groupBy(
            quoted(segment_col),
            *aliased_columns(
                month=f"(days + {DAYS_PER_MONTH - 1}) div {DAYS_PER_MONTH}"
            ),
        )
        .agg(
            *aliased_columns(
                n_defaults="count_if(defaulted)", n_censored="count_if(NOT defaulted)"
            )
        )
        .withColumn(
            "n_at_risk", expr("sum(n_defaults + n_censored)").over(month_desc_window)
        )
        .withColumn("hazard", expr("n_defaults / n_at_risk"))
        .withColumn("survival", product(expr("1 - hazard")).over(month_asc_window))
        .select(
            quoted(segment_col),
            "month",
            "n_at_risk",
            "n_defaults",
            "n_censored",
            "hazard",
            "survival",
        )
    )


def with_default_horizons(
    train_df: DataFrame,
    loans_df: DataFrame,
    features: Features,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Add ``pd_<days>``, the cumulative PD at each horizon, fitted on the lifetimes in ``train_df``.

    This is a discrete-time hazard model. Each period between horizons has a logistic model fitted on the
    loans still at risk. A loan censored within a period is weighted by the fraction observed, as in a life
    table. Multiplying the per-period survival probabilities makes PD non-decreasing with the horizon.
    """
    periods = {
        f"_hazard_{end}": _event_and_weight(start, end)
        for start, end in zip((0, *horizons), horizons)
    }
    rate_exprs = [
        f"coalesce(try_divide(sum({event} * {weight}), sum({weight})), 0D)"
        for event, weight in periods.values()
    ]
    encoder, (n_rows, *base_rates) = run_concurrently(
        train_df.sparkSession,
        [
            lambda: fit_encoder(train_df, features),
            train_df.selectExpr("count(*)", *rate_exprs).first,
        ],
    )

    # Single-class periods (no defaults or all defaults) have nothing to fit, so they use the base rate.
    base_rate_by_period = dict(zip(periods, base_rates, strict=True))
    hazards_df = loans_df.withColumns(
        column_map(
            **{name: literal(rate) for name, rate in base_rate_by_period.items()}
        )
    )
    if periods_to_fit := [
        name for name, rate in base_rate_by_period.items() if 0 < rate < 1
    ]:
        problems = [
            LogisticProblem(
                encoder,
                base_rate_by_period[name],
                *periods[name],
                penalty=HAZARD_PENALTY,
            )
            for name in periods_to_fit
        ]
        models = [
            DefaultModel([EnsembleMember(scorecard)])
            for scorecard in build_scorecards(fit_logistic(train_df, problems, n_rows))
        ]
        hazards_df = predict(hazards_df, dict(zip(periods_to_fit, models, strict=True)))

    survival_exprs = [f"(1 - {name})" for name in periods]
    pd_exprs = {
        f"pd_{days}": f"1 - {' * '.join(survival_exprs[: index + 1])}"
        for index, days in enumerate(horizons)
    }
    return hazards_df.withColumns(column_map(**pd_exprs)).drop(*periods)


def _event_and_weight(start: int, end: int) -> tuple[str, str]:
    """Return SQL for a loan's default indicator at the end of a period and its sample weight in that period."""
    observed_fraction = f"least((days - {start}) / {end - start}, 1D)"
    return (
        f"int(defaulted AND days <= {end})",
        f"if(days <= {start}, 0D, if(defaulted, 1D, {observed_fraction}))",
    )
