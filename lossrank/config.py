"""Configuration: loan column mappings and ranking run options."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

# Loss given default assumed when no default has been observed.
FALLBACK_LGD = 0.45

# Number of accounts a collections team can contact per day, and the capacities to compare.
DAILY_CAPACITY = 500
CAPACITIES = (200, 500, 1000)

# Share of resolved loans that is held out, and the seed for all random sampling.
TEST_SHARE = 0.2
SEED = 42


@dataclass(frozen=True)
class LoanLayout:
    """Column names and status values of a loan table. Matching is exact and case-sensitive.

    Any column not listed in the layout becomes a model feature. ``branded`` lists the columns
    that exports often prefix with the lender's name, as in ``AcmePrincipalBorrowed``.
    """

    row_id: str = "row_id"
    listing_key: str = "listing_key"
    member_key: str = "member_key"
    other_ids: tuple[str, ...] = ("listing_number", "loan_key", "loan_number")
    status: str = "loan_status"
    listing_date: str = "listing_creation_date"
    closed_date: str = "closed_date"
    exposures: tuple[str, ...] = ("principal_borrowed", "loan_original_amount")
    loss: str = "lp_net_principal_loss"
    given_pd: str = "estimated_loss"
    other_leakage: tuple[str, ...] = ("principal_outstanding",)
    leakage_prefixes: tuple[str, ...] = ("lp_",)
    snapshot: tuple[str, ...] = (
        "loan_current_days_delinquent",
        "amount_delinquent",
        "current_delinquencies",
    )
    branded: tuple[str, ...] = ("principal_borrowed", "principal_outstanding")

    good_statuses: tuple[str, ...] = ("Completed",)
    bad_statuses: tuple[str, ...] = ("Chargedoff", "Defaulted")
    current_statuses: tuple[str, ...] = ("Current",)
    arrears_prefix: str = "Past Due"

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> LoanLayout:
        """Build a layout from a JSON object of fields that override the defaults."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )

    @property
    def named_columns(self) -> tuple[str, ...]:
        base_columns = (
            self.row_id,
            self.status,
            self.listing_date,
            self.closed_date,
            self.loss,
            self.given_pd,
        )
        return (
            *base_columns,
            *self.ids,
            *self.exposures,
            *self.other_leakage,
            *self.snapshot,
        )

    @property
    def ids(self) -> tuple[str, ...]:
        return (self.listing_key, self.member_key, *self.other_ids)

    @property
    def resolved_statuses(self) -> tuple[str, ...]:
        return (*self.good_statuses, *self.bad_statuses)

    def leaks_outcome(self, column: str) -> bool:
        """Check for target leakage: the column is only known after the outcome, or is a proxy for it."""
        leakage_columns = (
            self.closed_date,
            self.given_pd,
            self.loss,
            *self.other_leakage,
        )
        return column in leakage_columns or column.startswith(self.leakage_prefixes)

    def exposure_column(self, columns: Collection[str]) -> str:
        """Return the preferred exposure column among ``columns``. It is chosen per table, never per row."""
        for name in self.exposures:
            if name in columns:
                return name
        raise ValueError(
            f"The loan table has no exposure column; expected {' or '.join(self.exposures)}."
        )

    @property
    def label_requirements(self) -> tuple[tuple[str, ...], ...]:
        """Column groups required for labelling; at least one column from each must be present."""
        return ((self.status,), self.exposures, (self.loss,))

    def require_label_columns(self, columns: Collection[str]) -> None:
        missing_groups = [
            group for group in self.label_requirements if not set(group) & set(columns)
        ]
        if missing_groups:
            names = "; ".join(" or ".join(group) for group in missing_groups)
            raise ValueError(
                f"The loan table cannot be labelled, because it lacks: {names}."
            )


LAYOUT = LoanLayout()


@dataclass(frozen=True)
class RunOptions:
    """Options for a ranking run.

    ``snapshot`` includes the current delinquency fields as features. ``calibrate`` replaces the plain
    logistic model with an isotonically calibrated three-fold ensemble.
    """

    test_share: float = TEST_SHARE
    k: int = DAILY_CAPACITY
    snapshot: bool = False
    calibrate: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}."
            )
        if self.k < 0:
            raise ValueError(f"k must not be negative, but is {self.k}.")


OPTIONS = RunOptions()
