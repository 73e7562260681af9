"""A synthetic shop dataset small enough to compute every expected result by hand."""

TABLES = {
    "customers": [
        ("c1", "ana", "01000", "alfa", "AA"),
        ("c2", "ana", "02000", "beta", "BB"),
        ("c3", "bia", "01000", "alfa", "AA"),
        ("c4", "caio", "01000", "alfa", "AA"),
        ("c5", "davi", "02000", "beta", "BB"),
        ("c6", "eva", "02000", "beta", "BB"),
    ],
    "orders": [
        (
            "o1",
            "c1",
            "delivered",
            "2017-01-10 23:59:00",
            None,
            None,
            "2017-01-11 00:01:00",
            None,
        ),
        (
            "o2",
            "c2",
            "delivered",
            "2017-03-01 10:00:00",
            None,
            None,
            "2017-03-11 09:00:00",
            None,
        ),
        (
            "o3",
            "c3",
            "delivered",
            "2017-03-02 10:00:00",
            None,
            None,
            "2017-03-06 10:00:00",
            None,
        ),
        (
            "o4",
            "c4",
            "delivered",
            "2017-03-03 10:00:00",
            None,
            None,
            "2017-03-03 18:00:00",
            None,
        ),
        ("o5", "c5", "canceled", "2018-09-01 10:00:00", None, None, None, None),
        ("o6", "c6", "Delivered ", "2016-12-31 23:59:59", None, None, None, None),
        ("undated", "c6", "delivered", None, None, None, None, None),
        (
            "orphan",
            "unknown",
            "delivered",
            "2017-01-01 00:00:00",
            None,
            None,
            None,
            None,
        ),
    ],
    "order_items": [
        ("o1", 1, "bed", "s1", None, "10.00", "1.00"),
        ("o1", 2, "bed", "s1", None, "10.00", "1.00"),
        ("o2", 1, "bed", "s2", None, "20.00", "1.00"),
        ("o3", 1, "toy", "s1", None, "5.01", "1.00"),
        ("o4", 1, "mystery", "gone", None, None, "1.00"),
        ("o5", 1, "bed", "s2", None, "100.01", "1.00"),
    ],
    "payments": [
        ("o1", 1, "credit_card", 2, "12.00"),
        ("o1", 2, "voucher", 1, "10.00"),
        ("o2", 1, "credit_card", 1, "21.00"),
    ],
    "products": [
        ("bed", "cama", *[1] * 7),
        ("toy", "brinquedo", *[1] * 7),
        ("mystery", *[None] * 8),
    ],
    "sellers": [("s1", "01000", "alfa, centro", "AA"), ("s2", "02000", "beta", "BB")],
    "geolocation": [
        ("01000", "-20.5", "-45.5", "alfa", "AA"),
        ("02000", "-10.5", "-40.5", "beta", "BB"),
    ],
    "category_translation": [("cama", "bedding")],
    "state_regions": [("AA", "south"), ("NA", "north")],
    "reviews": [
        (
            "r1",
            "o1",
            "5",
            None,
            'good,\n"really"',
            "2017-01-12 00:00:00",
            "2017-01-13 10:00:00.5",
        ),
        ("r2", "o2", " 5 ", None, None, None, None),
        ("r3", "o3", "1", None, None, "2017-03-07 00:00:00", None),
        ("r4", "o4", "5.0", None, None, None, None),
        ("r5", "o5", "3", None, None, "2018-02-30 00:00:00", None),
    ],
}

# Expected rows of each mart, in order, as pipe-delimited strings.
EXPECTED_RESULTS = {
    "q01_payment_mix": ["credit_card|2|33.00|66.67", "voucher|1|10.00|33.33"],
    "q02_repeat_rate": ["5|4|1|20.00"],
    "q03_top_states": ["AA|3|3|60.00", "BB|2|2|40.00"],
    "q04_top_months": [
        "2017-03|3|March/2017",
        "2016-12|1|December/2016",
        "2017-01|1|January/2017",
        "2018-09|1|September/2018",
    ],
    "q05_top_categories": [
        "bedding|3|40.00|13.333333|60.00",
        "brinquedo|1|5.01|5.010000|20.00",
        "sem_categoria|1|None|None|20.00",
    ],
    "q06_mom_growth": [
        "2017-01|1|None|None|None",
        "2017-03|3|1|2|200.00",
        "2018-09|1|3|-2|-66.67",
    ],
    "q07_delivery_time": ["BB|1|10.00|10|10", "AA|2|2.50|1|4"],
    "q08_status_mix": ["delivered|4|66.67", "Delivered |1|16.67", "canceled|1|16.67"],
    "q09_top_sellers": [
        "s2|BB|beta|2|2|120.01|60.01",
        "s1|AA|alfa, centro|2|3|25.01|8.34",
    ],
    "q10a_score_distribution": ["5|2|66.67", "1|1|33.33"],
    "q10b_satisfaction": ["3|3.67|2|0|1|66.67|33.33"],
}


def format_rows(df) -> list[str]:
    """Collect a DataFrame as pipe-delimited strings, the format used in ``EXPECTED_RESULTS``."""
    return ["|".join(map(str, row)) for row in df.collect()]
