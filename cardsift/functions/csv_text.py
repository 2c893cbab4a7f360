"""SQL expressions for parsing and formatting the CSV dialect of the transaction exports.

Files are comma-delimited UTF-8 with an optional byte order mark and LF or CRLF line endings. Double-quoted
fields may contain commas, line breaks and doubled quotes. Backslash is not an escape character.
"""

from __future__ import annotations

from collections.abc import Mapping

from cardsift.functions.values import texts

# Strings parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# All quantifiers are possessive, so matching takes linear time and constant stack space for any input length.
# A record ends at the next unquoted line ending. A quote only opens at the start of a field or right
# after a closing quote, so a stray quote doesn't consume the rest of the file.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n"])"[^"]*+"|"|\r(?!\n))++'
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def decode_text(file_bytes: str) -> str:
    """Decode file bytes and strip the byte order mark. Unlike ``decode``, the cast doesn't fail on invalid bytes."""
    return f"string(if(startswith({file_bytes}, X'EFBBBF'), substr({file_bytes}, 4), {file_bytes}))"


def split_records(content: str) -> str:
    """Split CSV content into an array of records, header first, skipping blank lines."""
    return f"regexp_extract_all({content}, r'{_RECORD_PATTERN}', 0)"


def split_record_blocks(content: str, n_records: int) -> str:
    """Split CSV content into an array of blocks of ``n_records`` complete records; the last may have fewer."""
    return rf"regexp_extract_all({content}, r'(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{n_records}}}+', 0)"


def first_record(content: str) -> str:
    """Return the first CSV record, or null if there is none."""
    return f"regexp_substr({content}, r'{_RECORD_PATTERN}')"


def parse_fields(record: str) -> str:
    """Parse a record into an array of unquoted fields."""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""if(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    )
    parsed_fields = f"transform(regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}', 1), field -> {unquoted})"
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def format_record(field_array: str) -> str:
    """Format an array of fields as a CSV record, quoting every field."""
    quoted = """concat('"', replace(coalesce(field, ''), '"', '""'), '"')"""
    return f"array_join(transform({field_array}, field -> {quoted}), ',')"


def parse_header(record: str) -> str:
    """Parse a header into column names (empty if null). The export's unnamed index column becomes ``row_idx``."""
    return f"coalesce(transform({parse_fields(record)}, name -> if(name = '', 'row_idx', name)), array())"


def null_if_missing(field: str) -> str:
    """Replace the field with null if it is one of ``NULL_TOKENS``."""
    return f"if({field} IN ({texts(NULL_TOKENS)}), NULL, {field})"


def is_number(field: str) -> str:
    """Check whether a string is a decimal number with an optional sign, fraction and exponent."""
    return rf"({field} RLIKE r'^{_NUMBER_PATTERN}\z')"


def is_bigint(field: str) -> str:
    """Check whether a string is an optionally signed integer that fits in 64 bits."""
    return rf"({field} RLIKE r'^{_INTEGER_PATTERN}\z' AND try_cast({field} AS bigint) IS NOT NULL)"


def all_strictly_numeric(field_types: Mapping[str, str]) -> str:
    """Check in a single regex match that every field is null or strictly formatted as its numeric type.

    This is stricter than Spark's casts, which also accept strings such as `` 1``, ``1d`` and ``inf``.
    """
    fields = ", ".join(f"coalesce({field}, '')" for field in field_types)
    pattern = ",".join(
        f"(?:{_NUMBER_PATTERN if dtype == 'double' else _INTEGER_PATTERN})?+"
        for dtype in field_types.values()
    )
    return rf"(concat_ws(',', {fields}) RLIKE r'^{pattern}\z')"
