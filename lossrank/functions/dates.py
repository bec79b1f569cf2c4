"""Normalize mixed timestamp formats and zones to UTC ``timestamp_ntz``, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from lossrank.functions.text import literal, quoted

_EPOCH = datetime(1970, 1, 1)

# Regex fragments for the supported formats.
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _YEAR + r"-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_US_DATE = r"\d\d/\d\d/" + _YEAR


def parse_time(text: str) -> str:
    """Parse a string as a UTC timestamp, returning null for unsupported formats and invalid dates.

    Supports ``MM/DD/YYYY`` and ``YYYY-MM-DD``. The latter may be followed by a time, fractional seconds,
    and ``Z`` or an offset. The format is detected per value, so a column may mix formats. Values are matched
    against a regex first because a plain cast would also accept ``2019`` and would drop the offset.
    """
    value = f"trim({text})"
    local_time = f"try_cast(left({value}, length({value}) - 6) AS timestamp_ntz)"
    offset = f"try_cast(right({value}, 6) AS interval hour to minute)"
    iso_date = f"concat_ws('-', substr({value}, 7, 4), substr({value}, 1, 2), substr({value}, 4, 2))"
    return rf"""CASE
        WHEN {value} RLIKE r'\A{_ISO_DATE}(?:{_TIME}Z?)?\z' THEN try_cast({value} AS timestamp_ntz)
        WHEN {value} RLIKE r'\A{_ISO_DATE}{_TIME}{_OFFSET}\z' THEN {local_time} - {offset}
        WHEN {value} RLIKE r'\A{_US_DATE}\z' THEN try_cast({iso_date} AS timestamp_ntz)
    END"""


def to_utc_timestamp_ntz(timestamp: str) -> str:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {literal(_EPOCH)})"


def utc_date(timestamp: str) -> str:
    return f"date({to_utc_timestamp_ntz(timestamp)})"


def time_column(df: DataFrame, name: str) -> str:
    """Convert a column of any type to a UTC timestamp, or null if the column is missing from ``df``."""
    if name not in df.columns:
        return "cast(NULL AS timestamp_ntz)"
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return to_utc_timestamp_ntz(quoted(name))
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return f"cast({quoted(name)} AS timestamp_ntz)"
    return parse_time(f"string({quoted(name)})")


def epoch_micros(time: str) -> str:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return f"bigint(cast({time} - {literal(_EPOCH)} AS decimal(18, 6)) * 1000000)"


def time_from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
