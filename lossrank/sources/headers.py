"""Map lender-specific column names to a layout's standard names, so unrecognized outcome columns cannot leak into the model."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lossrank.config import LAYOUT, LoanLayout


def map_standard_names(
    header: Sequence[str], layout: LoanLayout = LAYOUT, also: Iterable[str] = ()
) -> dict[str, str]:
    """Map each header name to the matching name in the layout or in ``also``, or to itself if there is no match.

    Matching ignores case and separators, so ``ClosedDate`` is ``closed_date`` and ``LP_Fees`` has the prefix ``lp_``.
    The layout's ``branded`` columns also match when prefixed with a lender's name.
    """
    standard_names = [*also, *layout.named_columns]
    name_lookup = {_normalize_name(name): name for name in standard_names}

    def standardize_name(name: str) -> str:
        if name in standard_names:
            return name
        if _normalize_name(name) in name_lookup:
            return name_lookup[_normalize_name(name)]
        for branded in layout.branded:
            if _normalize_name(name).endswith(_normalize_name(branded)):
                return branded
        has_undetected_leakage = _to_snake_case(name).startswith(
            layout.leakage_prefixes
        ) and not layout.leaks_outcome(name)
        return _to_snake_case(name) if has_undetected_leakage else name

    mapping = {name: standardize_name(name) for name in header}
    seen = {}
    for name in header:
        if _normalize_name(mapping[name]) in seen:
            raise ValueError(
                f"{seen[_normalize_name(mapping[name])]} and {name} stand for the same column."
            )
        seen[_normalize_name(mapping[name])] = name
    return mapping


def with_standard_names(
    loans: DataFrame, layout: LoanLayout = LAYOUT, also: Iterable[str] = ()
) -> DataFrame:
    return loans.toDF(*map_standard_names(loans.columns, layout, also).values())


def _normalize_name(name: str) -> str:
    return re.sub(r"[\s_-]+", "", name).lower()


def _to_snake_case(name: str) -> str:
    return re.sub(
        r"[\s_-]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name
    ).lower()
