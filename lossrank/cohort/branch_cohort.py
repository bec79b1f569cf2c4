"""Labels for branch files. Validation and exposure column selection are done per file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from lossrank.cohort.labels import label_cohort
from lossrank.config import LAYOUT, LoanLayout
from lossrank.functions.numbers import parse_number
from lossrank.functions.text import literal, aliased_columns
from lossrank.sources.branch_files import (
    select_valid_records,
    field,
    first_in_header,
    lacking_columns,
)


def refused_files(branch_files: DataFrame, layout: LoanLayout = LAYOUT) -> DataFrame:
    """Return the files that cannot be labelled, with the required columns missing from each."""
    checked_files = branch_files.select(
        "file_id",
        "file_name",
        *aliased_columns(lacking_columns=lacking_columns(layout)),
    )
    return checked_files.filter("size(lacking_columns) > 0")


def label_branch_files(
    branch_files: DataFrame, layout: LoanLayout = LAYOUT
) -> DataFrame:
    """Build the labelled cohort from the valid files; ``ead_source`` names each file's exposure column."""
    ead_source = first_in_header(layout.exposures)
    records = select_valid_records(
        branch_files.filter(f"size({lacking_columns(layout)}) = 0"),
        {
            "ead_source": ead_source,
            "exposure": parse_number(field(ead_source)),
            layout.status: field(literal(layout.status)),
            layout.loss: parse_number(field(literal(layout.loss))),
        },
    )
    return label_cohort(records, replace(layout, exposures=("exposure",))).drop(
        "exposure", "listed_at"
    )
