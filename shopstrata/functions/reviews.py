"""Parsing and aggregation rules for raw reviews, whose scores and dates arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, substring, when, zeroifnull
from pyspark.sql.types import TimestampNTZType

from shopstrata.functions.decimals import percent, safe_divide
from shopstrata.functions.parsing import is_parsable_as, parse

# Length of 'yyyy-MM-dd HH:mm:ss'; trailing fractional seconds and UTC offsets are ignored.
TIME_TEXT_LENGTH = 19


def parse_score(text: Column) -> Column:
    """Parse a score from 1 to 5, or return null. Whitespace, a plus sign and leading zeros are allowed."""
    digit = regexp_extract(text, r"\A\s*+\+?0*+([1-5])\s*+\z", 1)
    return (
        when(text.isin("1", "2", "3", "4", "5"), text).otherwise(digit).try_cast("int")
    )


def trim_timestamp_text(text: Column) -> Column:
    """Strip fractional seconds and the UTC offset from a timestamp string."""
    return substring(text, 1, TIME_TEXT_LENGTH)


def parse_review_timestamp(text: Column) -> Column:
    """Parse a timestamp string to second precision, returning null if it is invalid."""
    return parse(trim_timestamp_text(text), TimestampNTZType())


def is_invalid_timestamp(text: Column) -> Column:
    """Check whether ``text`` is non-empty but cannot be parsed by :func:`parse_review_timestamp`."""
    return (text != "") & ~is_parsable_as(trim_timestamp_text(text), TimestampNTZType())


def is_dissatisfied(score: Column) -> Column:
    """Check whether the score indicates dissatisfaction (1 or 2)."""
    return score <= 2


def score_aggregates(score: Column, weight: Column | int = 1) -> list[Column]:
    """Build aggregates for review count, mean score and the satisfied (4, 5), neutral and dissatisfied breakdown."""
    total = zeroifnull(F.sum(lit(weight)))
    satisfied, neutral, dissatisfied = (
        F.sum(when(condition, weight).otherwise(0))
        for condition in (score >= 4, score == 3, is_dissatisfied(score))
    )
    return [
        total.alias("total_avaliacoes"),
        safe_divide(F.sum(score * weight), total, precision=5).alias("nota_media"),
        satisfied.alias("satisfeitos"),
        neutral.alias("neutros"),
        dissatisfied.alias("insatisfeitos"),
        percent(satisfied, total).alias("pct_satisfeitos"),
        percent(dissatisfied, total).alias("pct_insatisfeitos"),
    ]
