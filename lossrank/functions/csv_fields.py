"""SQL expressions for parsing CSV records and fields from a string column.

Spark's CSV reader silently repairs lines truncated inside a quote, cannot distinguish too few fields
from too many, and supports only one null token. Ingestion must distinguish all these cases, so it uses
regexes instead. They never backtrack, so they run in linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from lossrank.functions.text import is_in

# Field values treated as null: the empty string and the default pandas NA tokens.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An escaped (doubled) quote is matched as the end of one quoted segment and the start of the next.
_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'
_QUOTED_PART = r'\A"([^"]*+(?:""[^"]*+)*+)"'

# Within a file, an unquoted line break ends a field, and an unclosed quote consumes the rest of the file.
_FILE_FIELD = r'(?:"[^"]*+(?:"|\z))*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FILE_FIELD}(?:,{_FILE_FIELD})*+)(?:\r?\n|\z)"


def split_records(text: str) -> str:
    """Split a file's contents into non-empty records, preserving line breaks inside quotes."""
    return f"array_remove(regexp_extract_all({text}, r'{_RECORD}', 1), '')"


def first_record(text: str) -> str:
    """Extract a file's first non-empty record without scanning the rest, or an empty string if there is none."""
    return rf"regexp_extract({text}, r'\A(?:\r?\n)*+{_RECORD}', 1)"


def split_fields(record: str) -> str:
    """Split a record into fields and unquote them, without trimming whitespace."""
    unescaped = f"""replace(regexp_extract(field, r'{_QUOTED_PART}', 1), '""', '"')"""
    suffix = f"regexp_replace(field, r'{_QUOTED_PART}', '')"
    unquoted = f"""if(startswith(field, '"'), concat({unescaped}, {suffix}), field)"""
    raw_fields = f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"
    return f"""if(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ','))"""


def nullify_missing(fields: str) -> str:
    """Replace missing-value tokens in an array of fields with null."""
    return f"transform({fields}, field -> if({is_in('field', MISSING_TOKENS)}, NULL, field))"


def join_fields(fields: str) -> str:
    """Join fields into a CSV record, quoting them where needed."""
    quoted_field = """concat('"', replace(field, '"', '""'), '"')"""
    return rf"""concat_ws(',', transform({fields}, field -> if(field RLIKE r'[",\r\n]', {quoted_field}, field)))"""


def is_well_formed(record: str, max_fields: int | str | None = None) -> str:
    """Check that a record has no unclosed quotes and at most ``max_fields`` fields."""
    quantifier = (
        "'*'"
        if max_fields is None
        else f"concat('{{0,', greatest({max_fields} - 1, 0), '}}')"
    )
    return rf"({record} RLIKE concat(r'\A{_FIELD}(?:,{_FIELD})', {quantifier}, r'+\z'))"
