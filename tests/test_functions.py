"""Tests for column expressions, using Python's arithmetic, calendar and number parsing as the reference."""

import calendar
import itertools
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, TimestampNTZType

from shopstrata.functions.collation import CASE_INSENSITIVE, apply_collation
from shopstrata.functions.dates import (
    Period,
    days_between,
    hours_between,
    month_label,
    month_name,
)
from shopstrata.functions.decimals import percent, safe_divide
from shopstrata.functions.geo import EARTH_RADIUS_KM, great_circle_km
from shopstrata.functions.parsing import (
    is_parsable_as,
    exceeds_length,
    parse,
    pattern_for_type,
)
from shopstrata.functions.reviews import parse_score
from tests.support import make_df, collect_rows


def evaluate(spark, expression, texts):
    """Evaluate an expression over a ``text`` column and return a dict mapping each input string to its result."""
    return dict(
        collect_rows(
            make_df(spark, [(text,) for text in texts], "text string").select(
                "text", expression
            )
        )
    )


@pytest.mark.parametrize("scale", [2, 6])
def test_safe_divide_rounds_half_up_without_double_rounding(spark, scale):
    rng = random.Random(0)
    pairs = [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10 ** rng.randint(1, 15)))
        for _ in range(300)
    ]
    pairs += [(1, 200), (-1, 200), (1, 2_000_000), (10**15 - 1, 2 * 10**17), (1, -8)]
    result_df = make_df(spark, pairs, "a long, b long").select(
        "a", "b", safe_divide(col("a"), col("b"), 24, scale)
    )
    with localcontext(prec=60):
        for a, b, quotient in result_df.collect():
            assert quotient == (Decimal(a) / b).quantize(
                Decimal(1).scaleb(-scale), ROUND_HALF_UP
            )


def test_percent_returns_null_on_zero_denominator_null_input_or_overflow(spark):
    df = make_df(spark, [(1, 3), (1, 0), (None, 3), (10, 1)], "part int, whole int")
    assert collect_rows(df.select(percent(col("part"), col("whole")))) == [
        (Decimal("33.33"),),
        *[(None,)] * 3,
    ]


def test_integers_must_fit_32_bits(spark):
    boundary_values = [
        2**31 + sign * digit * 10**exponent
        for sign in (1, -1)
        for digit in range(10)
        for exponent in range(10)
    ]
    texts = [
        f"{sign}{zeros}{abs(number)}"
        for number in [0, 7, *boundary_values]
        for sign in ("", "-")
        for zeros in ("", "000")
    ]
    expected = {
        text: int(text) if -(2**31) <= int(text) < 2**31 else None for text in texts
    }
    expected |= dict.fromkeys(
        [
            "",
            "-",
            "+1",
            " 1",
            "1 ",
            "1\n",
            "1.0",
            "1e3",
            "--1",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ]
    )
    assert evaluate(spark, parse(col("text"), IntegerType()), expected) == expected
    parsable = evaluate(spark, is_parsable_as(col("text"), IntegerType()), expected)
    assert parsable == {text: value is not None for text, value in expected.items()}


def test_decimals_must_fit_precision_after_rounding(spark):
    valid = [
        "0",
        "-0.005",
        "0.004",
        "99999999.99",
        "99999999.994999",
        "-099999999.9",
        "99999998.995",
        "0" * 40 + "1",
    ]
    invalid = [
        "99999999.995",
        "-0099999999.999",
        "100000000",
        ".5",
        "5.",
        "-.5",
        "1,5",
        "1e2",
        "+1",
        "-",
        "",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate(spark, is_parsable_as(col("text"), DecimalType(10, 2)), expected)
        == expected
    )


def test_timestamps_must_have_valid_date_and_time(spark):
    dates = [
        *itertools.product((2016, 2017), range(14), range(33)),
        *((year, 2, 29) for year in range(10_000)),
    ]
    expected = {
        f"{year:04}-{month:02}-{day:02} 23:59:59": (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )
        for year, month, day in [*dates, (0, 1, 1)]
    }
    invalid_times = [
        " 24:00:00",
        " 00:60:00",
        " 00:00:60",
        " 0:00:00",
        "T00:00:00",
        " 00:00:00.0",
        " 00:00",
        "",
    ]
    expected |= {f"2017-01-01{time_part}": False for time_part in invalid_times}
    assert (
        evaluate(spark, is_parsable_as(col("text"), TimestampNTZType()), expected)
        == expected
    )


def test_pattern_for_type_raises_on_unsupported_type():
    with pytest.raises(TypeError):
        pattern_for_type(BooleanType())


def test_exceeds_length_counts_code_points(spark):
    expected = {"😀😀😀": False, "abc": False, "abc ": True, "éé": True, None: None}
    assert evaluate(spark, exceeds_length(col("text"), 3), expected) == expected


def test_parse_score_accepts_only_integers_from_one_to_five(spark):
    expected = {"1": 1, " 5 ": 5, "+4": 4, "003": 3, "\t2\r\n": 2}
    expected |= dict.fromkeys(
        ["0", "6", "-1", "5.0", "15", "x", "+ 1", "\N{NO-BREAK SPACE}1", "", None]
    )
    assert evaluate(spark, parse_score(col("text")), expected) == expected


def test_date_arithmetic_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        [("2017-10-14 23:59:00", "2017-10-15 00:29:00")],
        "a timestamp_ntz, b timestamp_ntz",
    )
    dst_start_day = Period(date(2017, 10, 15), date(2017, 10, 16))
    result_df = df.select(
        days_between("a", "b"),
        hours_between(col("a"), col("b")),
        month_label("b"),
        month_name("b"),
        dst_start_day.contains(col("a")),
        dst_start_day.contains(col("b")),
    )
    assert collect_rows(result_df) == [(1, 0.5, "2017-10", "October/2017", False, True)]


def test_great_circle_distances(spark):
    pairs = [(1, 2, 1, 2), (0, 179.5, 0, -179.5), (30, 20, -30, -160), (None, 0, 0, 0)]
    df = make_df(spark, pairs, "a double, b double, c double, d double")
    half_circumference_km = math.pi * EARTH_RADIUS_KM
    distances = [
        km for (km,) in df.select(great_circle_km(*map(col, "abcd"))).collect()
    ]
    assert distances == [
        0,
        pytest.approx(half_circumference_km / 180),
        pytest.approx(half_circumference_km),
        None,
    ]


def test_case_insensitive_collation_ignores_only_case_and_trailing_spaces(spark):
    df = make_df(
        spark,
        [("são", 1), ("SÃO  ", 1), (" são", 1), ("sao", 1)],
        "text string, number int",
    )
    assert apply_collation(df, CASE_INSENSITIVE).distinct().count() == 3
    assert apply_collation(df, None).distinct().count() == 4
