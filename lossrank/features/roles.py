"""Feature selection by column role. Any column not excluded by a rule is a feature."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lossrank.cohort.labels import DERIVED_COLUMNS, label_cohort
from lossrank.cohort.splits import Split
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.numbers import is_numeric_or_boolean, finite
from lossrank.functions.text import inline_rows, literal, quoted
from lossrank.servicing.updates import get_version_columns
from lossrank.sources.headers import map_standard_names
from lossrank.sources.tables import write_scratch_table, write_table


@dataclass(frozen=True)
class Features:
    """Numeric and categorical feature names, each in schema order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


def column_roles(loans: DataFrame, layout: LoanLayout = LAYOUT) -> dict[str, str]:
    """Map each loan column to its role: id, status, time, leakage, snapshot, numeric or categorical.

    Raises ``ValueError`` for a variant spelling of a standard column name, which would otherwise become a feature.
    """
    source_columns = [
        name
        for name in loans.columns
        if name not in {*DERIVED_COLUMNS, *get_version_columns(loans)}
    ]
    for name, standard in map_standard_names(source_columns, layout).items():
        if name != standard:
            raise ValueError(
                f"The column {name} looks like {standard}; rename it, or name it in the layout."
            )

    def get_role(name: str) -> str:
        if name in layout.ids:
            return "id"
        if name == layout.status:
            return "status"
        if name == layout.listing_date:
            return "time"
        if layout.leaks_outcome(name):
            return "leakage"
        if name in layout.snapshot:
            return "snapshot"
        return (
            "numeric"
            if is_numeric_or_boolean(loans.schema[name].dataType)
            else "categorical"
        )

    return {name: get_role(name) for name in source_columns if name != layout.row_id}


def _allowed_roles(snapshot: bool) -> Collection[str]:
    return (
        ("numeric", "categorical", "snapshot")
        if snapshot
        else ("numeric", "categorical")
    )


def select_features(
    loans: DataFrame, snapshot: bool = False, layout: LoanLayout = LAYOUT
) -> Features:
    """Return the eligible feature columns. ``snapshot`` also includes the current delinquency fields."""
    eligible = [
        name
        for name, role in column_roles(loans, layout).items()
        if role in _allowed_roles(snapshot)
    ]
    numeric = tuple(
        name for name in eligible if is_numeric_or_boolean(loans.schema[name].dataType)
    )
    return Features(numeric, tuple(name for name in eligible if name not in numeric))


def unused_columns(
    loans: DataFrame, snapshot: bool = False, layout: LoanLayout = LAYOUT
) -> set[str]:
    """Return the columns not used by any merge, label, model or worklist, such as notes."""
    used = {
        layout.row_id,
        layout.listing_key,
        layout.status,
        layout.listing_date,
        layout.loss,
        *layout.exposures,
    }
    return (
        set(loans.columns)
        - used
        - {*select_features(loans, snapshot, layout).names, *get_version_columns(loans)}
    )


def modelling_cohort(
    loans: DataFrame, snapshot: bool = False, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Drop unused columns, label the cohort and materialize it so the source is read and parsed only once."""
    return write_scratch_table(
        label_cohort(loans.drop(*unused_columns(loans, snapshot, layout)), layout),
        "cohort",
    )


def role_report(train_df: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Report each column's role and count of valid training values. A column with none cannot be a feature."""

    def build_report_row(name: str, role: str) -> dict[str, str]:
        value = (
            finite(quoted(name))
            if is_numeric_or_boolean(train_df.schema[name].dataType)
            else quoted(name)
        )
        return {
            "column_name": literal(name),
            "role": literal(role),
            "n_train_values": f"count({value})",
            "is_feature": f"{role in _allowed_roles(False)} AND count({value}) > 0",
            "in_snapshot_model": f"{role in _allowed_roles(True)} AND count({value}) > 0",
        }

    return train_df.selectExpr(
        inline_rows(
            build_report_row(*item) for item in column_roles(train_df, layout).items()
        )
    )


def usable_features(train_df: DataFrame, layout: LoanLayout = LAYOUT) -> Features:
    """Return the features that have at least one valid value in ``train_df``."""
    usable_columns = [
        row.column_name
        for row in role_report(train_df, layout).collect()
        if row.is_feature
    ]
    return select_features(train_df.select(*map(quoted, usable_columns)), layout=layout)


def write_training_table(
    split: Split, out_dir: str, snapshot: bool = False, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Write the label and raw features to ``training_table``, partitioned by ``side``, and return the table."""
    features = select_features(split.cohort, snapshot, layout).names
    ordered_features = [
        quoted(name) for name in split.cohort.columns if name in features
    ]
    training_df = split.rows.select(
        quoted(layout.row_id), "side", "y_pd", *ordered_features
    )
    return write_table(training_df, f"{out_dir}/training_table", "side")
