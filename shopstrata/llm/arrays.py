"""Helpers for array expressions that run in the JVM, with no Python UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    element_at,
    flatten,
    from_json,
    lit,
    sequence,
    sqrt,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal column from nested lists and dicts."""
    return from_json(lit(json.dumps(value)), data_type)


def total(numbers: Column, zero_value: float = 0) -> Column:
    """Sum an array, using the type of ``zero_value`` for the result."""
    return aggregate(numbers, lit(zero_value), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array.

    Each append copies the array, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def prefix_sums(block: Column, offset: Column) -> Column:
        sums = aggregate(
            block,
            array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, F.size(block))

    def split_into_blocks(values: Column) -> Column:
        size = ceil(sqrt(F.size(values))).cast("int")
        return transform(
            sequence(lit(1), F.size(values), size),
            lambda start: F.slice(values, start, size),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        end_sums = prefix_sums(transform(blocks, lambda block: total(block)), lit(0))
        return flatten(
            zip_with(
                blocks,
                end_sums,
                lambda block, end_sum: prefix_sums(block, end_sum - total(block)),
            )
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)
