"""Numeric SQL expressions that return null for invalid input instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from lossrank.functions.text import quoted

# A decimal with optional sign, exponent and surrounding spaces. A plain cast would also accept "1d".
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_numeric_or_boolean(data_type: DataType) -> bool:
    """Return whether models treat the type as numeric. Booleans map to 1 (true) and 0 (false)."""
    return isinstance(data_type, (NumericType, BooleanType))


def finite(value: str) -> str:
    """Cast a number or boolean to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def is_number(text: str) -> str:
    return f"({text} RLIKE r'{_DECIMAL}')"


def parse_number(text: str) -> str:
    return f"if({is_number(text)}, try_cast({text} AS double), NULL)"


def parse_integer(text: str) -> str:
    """Parse an integer, including forms like ``36.0`` or ``3.6e1``. Long identifiers keep full precision."""
    as_double = f"try_cast({text} AS double)"
    as_bigint = (
        f"try_cast(if({as_double} = rint({as_double}), {as_double}, NULL) AS bigint)"
    )
    return f"if({is_number(text)}, coalesce(try_cast({text} AS bigint), {as_bigint}), NULL)"


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false`` case-insensitively. A plain cast would also accept ``yes`` and ``1``."""
    return rf"if({text} RLIKE r'(?i)\A(?:true|false)\z', try_cast({text} AS boolean), NULL)"


def parse_as(text: str, data_type: str) -> str:
    """Parse text as a ``string``, ``double``, ``bigint`` or ``boolean``."""
    parsers = {
        "string": str,
        "double": parse_number,
        "bigint": parse_integer,
        "boolean": parse_boolean,
    }
    return parsers[data_type](text)


def finite_column(df: DataFrame, name: str) -> str:
    """Convert a numeric or string column of ``df`` to a finite double."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return finite(parse_number(quoted(name)))
    return finite(quoted(name)) if is_floating(data_type) else f"double({quoted(name)})"


def probability(value: str) -> str:
    """Replace values outside [0, 1] with null."""
    return f"if({value} >= 0 AND {value} <= 1, {value}, NULL)"


def clip_unit(value: str) -> str:
    """Clip a value to [0, 1]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN {value} <= 0 THEN 0D WHEN {value} >= 1 THEN 1D ELSE {value} END"


def divide_if_positive(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or null if the denominator is not positive."""
    return f"if({denominator} > 0, try_divide({numerator}, {denominator}), NULL)"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"
