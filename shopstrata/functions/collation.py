"""String comparison helpers that emulate a case-insensitive database collation.

All string comparisons in this library are exact unless the input columns have a collation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collate, lower, rtrim
from pyspark.sql.types import StringType

# The Spark collation that ignores case and trailing spaces.
CASE_INSENSITIVE = "UTF8_LCASE_RTRIM"


def apply_collation(df: DataFrame, collation: str | None) -> DataFrame:
    """Apply ``collation``, if given, to every string column for comparisons, joins and grouping."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return (
        df.withColumns({name: collate(name, collation) for name in string_columns})
        if collation
        else df
    )


def normalize_text(text: Column | str) -> Column:
    """Normalize a string by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_text` to every string column."""
    return df.withColumns(
        {
            name: normalize_text(name)
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )
