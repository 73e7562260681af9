"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Hashable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from shopstrata.sources.schemas import TableSpec


def find_connected_components(edges: Iterable[Iterable[Hashable]]) -> list[set]:
    """Return the connected components formed by merging edges that share a node."""
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def great_circle_distance_km(*coordinates: float) -> float:
    """Return the haversine distance between two points, each given as latitude and longitude in degrees."""
    lat_a, lng_a, lat_b, lng_b = map(math.radians, coordinates)
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(hav))


def parse_fields_strict(line: str) -> list[str] | None:
    """Parse a CSV line into fields one character at a time; return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse_typed_line(line: str, spec: TableSpec) -> tuple | str:
    """Return the typed values of a valid line, or the reject reason for an invalid one."""
    fields = parse_fields_strict(line)
    if fields is None or len(fields) != len(spec.names):
        return "malformed"
    try:
        values = tuple(
            _value(text, field.dataType) if text else None
            for text, field in zip(fields, spec.schema)
        )
    except ValueError:
        return "bad_value"
    too_long = any(
        len(text) > spec.limits.get(name, math.inf)
        for name, text in zip(spec.names, fields)
    )
    return "too_long" if too_long else values


def _value(text: str, data_type: DataType) -> object:
    if isinstance(data_type, StringType):
        return text
    if (
        isinstance(data_type, IntegerType)
        and re.fullmatch("-?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if isinstance(data_type, DecimalType) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", text
    ):
        number = Decimal(text).quantize(
            Decimal(1).scaleb(-data_type.scale), ROUND_HALF_UP
        )
        if abs(number) < 10 ** (data_type.precision - data_type.scale):
            return number
    if (
        isinstance(data_type, TimestampNTZType)
        and str(datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) == text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(text)


def parse_csv_records(text: str) -> list[dict[str, str | None]]:
    """Parse CSV text into dicts keyed by column name, skipping records whose field count differs from the header."""
    lines = [
        line.removesuffix("\r") for line in text.removeprefix("\ufeff").split("\n")
    ]
    header, *records = [
        record for record in csv.reader(io.StringIO("\n".join(lines))) if record
    ] or [[]]
    return [
        {name: value or None for name, value in zip(header, record)}
        for record in records
        if len(record) == len(header)
    ]


def assemble_multiline_records(
    lines: list[str], max_lines: int
) -> list[tuple[int, str]]:
    """Return each record's first line number and text. A line whose quote is not properly closed is its own record."""

    def ends_inside_quotes(line: str, state: str) -> bool | None:
        is_continuation = state == "quoted"
        for character in line:
            if state == "quoted":
                state = "quote" if character == '"' else state
            elif character == '"' and state in ("start", "quote"):
                state = "quoted"
            elif character != "," and is_continuation:
                return None
            else:
                state = "start" if character == "," else "plain"
                is_continuation = False
        return state == "quoted"

    records, first = [], 0
    while first < len(lines):
        last = first
        in_quotes = ends_inside_quotes(lines[first], "start")
        while in_quotes and last + 1 < min(len(lines), first + max_lines):
            last += 1
            in_quotes = ends_inside_quotes(lines[last], "quoted")
        last = last if in_quotes is False else first
        records.append((first + 1, "\n".join(lines[first : last + 1])))
        first = last + 1
    return records
