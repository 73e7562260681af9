"""Strict parsing and validation of numbers and timestamps in the exports.

Spark's casts are too permissive for exports: they accept whitespace, exponents and partial dates.
These patterns match exactly the well-formed values that fit the target type, so an entire line can
be validated with a single regex match and no casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, when
from pyspark.sql.types import DataType, DecimalType, IntegerType, TimestampNTZType

_DAY_OF_EVERY_YEAR = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_TIME = rf"(?:(?!0000)\d{{4}}-(?:{_DAY_OF_EVERY_YEAR})|{_LEAP_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def pattern_for_type(data_type: DataType) -> str:
    """Build a regex for valid values of an int, decimal or ``timestamp_ntz`` type."""
    if isinstance(data_type, IntegerType):
        return rf"(?:{_bounded_digits_pattern(2**31 - 1)}|-{_bounded_digits_pattern(2**31)})"
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        rounding_overflow_pattern = rf"0*+9{{{integer_digits}}}\.9{{{scale}}}[5-9]"
        return rf"-?(?=\d)(?!{rounding_overflow_pattern})0*+\d{{0,{integer_digits}}}+(?:\.\d++)?"
    if isinstance(data_type, TimestampNTZType):
        return _TIME
    raise TypeError(f"no written form is defined for {data_type.simpleString()}")


def _bounded_digits_pattern(max_value: int) -> str:
    """Build a regex for 0 to ``max_value``: fewer digits, a smaller first differing digit, or an exact match."""
    digits = str(max_value)
    less_than_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"(?=\d)0*+(?:\d{{0,{len(digits) - 1}}}+|{'|'.join(less_than_patterns)}|{digits})"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty, malformed, invalid or out of range."""
    return when(is_parsable_as(text, data_type), text.try_cast(data_type))


def is_parsable_as(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` is a valid ``data_type`` value."""
    return text.rlike(rf"\A{pattern_for_type(data_type)}\z")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def exceeds_length(text: Column, max_length: int) -> Column:
    """Check whether ``text`` exceeds ``max_length`` code points; the byte length check short-circuits most rows."""
    return (octet_length(text) > max_length) & (length(text) > max_length)
