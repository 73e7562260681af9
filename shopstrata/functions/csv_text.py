"""Column expressions for parsing RFC 4180 fields and records.

Spark's CSV reader silently repairs malformed quoting and cannot split files with multiline records.
These expressions operate on raw text instead, so every line can be validated and located. All
quantifiers are possessive, so matching takes linear time and stack use does not grow with field length.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{QUOTED_TEXT}"'
_STRICT_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
# In free text a quote is special only at the start of a field, so values like 5" screen are preserved.
_LENIENT_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
RECORD = rf"{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"


def text_field_pattern(max_length: int | None = None) -> str:
    """Build a regex for a field with at most ``max_length`` characters after unquoting."""
    if max_length is None:
        return _STRICT_FIELD
    return rf'(?:"(?:[^"]|""){{0,{max_length}}}+"|[^",]{{0,{max_length}}}+)'


def value_field_pattern(value_pattern: str) -> str:
    """Build a regex for an optionally quoted field that is empty or matches ``value_pattern``."""
    return rf'(?>(?:{value_pattern}|"(?:{value_pattern})?"|)(?=,|\z))'


def has_fields(line: Column, field_patterns: Iterable[str]) -> Column:
    """Check whether the entire ``line`` matches ``field_patterns``, in order."""
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark from ``line``."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_LENIENT_FIELD}),"), 1
    )
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def split_fields_strictly(line: Column) -> Column:
    """Split like :func:`split_fields`, but return null if the quoting is malformed."""
    has_valid_quoting = ~line.contains('"') | line.rlike(
        rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
    )
    return when(has_valid_quoting, split_fields(line))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def is_fully_parsed(fields: Column, record: Column) -> Column:
    """Check whether :func:`split_fields` consumed the entire record; it stops at an unterminated quote."""
    return octet_length(array_join(fields, ",")) == octet_length(record)
