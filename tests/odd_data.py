"""Small synthetic tables that exercise edge cases.

Values are drawn from small pools, so nulls, ties, duplicates and orphaned foreign keys are common.
The only invariant is that rows with the same key are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql.types import DecimalType, IntegerType, StringType, TimestampNTZType

from shopstrata.sources.schemas import LINE_EXPORTS, TableSpec

STATES = ["AA", "AA", "AA", "BB", "CC", "aa", "AA ", "", "far too long", None]
CITIES = [
    "são joão",
    "SÃO JOÃO",
    "são joão  ",
    " são joão",
    "sa\u0303o joa\u0303o",
    'a, "b"',
    " ",
    "x" * 101,
    None,
]
PREFIXES = ["01000", "01000", "01001", "1000", "02000", "99999", "", None]
STATUSES = ["delivered"] * 10 + [
    "Delivered",
    "delivered ",
    "canceled",
    "unavailable",
    "shipped",
    "deleted",
    "",
    None,
]
CATEGORIES = [
    "cama",
    "mesa",
    "banho",
    "jardim",
    "Cama",
    "sem_nome",
    "sem_categoria",
    "",
    None,
]
AMOUNTS = [
    "10.00",
    "10.00",
    "10.01",
    "0.00",
    "0.01",
    "33.33",
    "-5.00",
    "99999.99",
    None,
]
SCORES = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "4",
    "5",
    " 5 ",
    "+4",
    "01",
    "\t2\n",
    "0",
    "6",
    "-1",
    "5.0",
    "x",
    "9" * 30,
    "",
    None,
]
TIMESTAMP_STRINGS = [
    "2018-02-30 10:00:00",
    "2018-01-05",
    "2018-01-05T10:00:00",
    "2016-02-29 23:59:59.5+03",
    "",
    None,
]

# The first timestamps fall on year boundaries and in Brazil's daylight saving time gap.
TIMESTAMPS = [
    datetime(2016, 12, 31, 23, 59, 59),
    datetime(2017, 1, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 12, 31, 23, 59),
    datetime(2019, 1, 1),
    *[
        datetime(2017, 2, 3, 12) + timedelta(days=41 * step, hours=step)
        for step in range(16)
    ],
]
TIME_OFFSETS = [
    timedelta(hours=hours)
    for hours in (-30, 0, 0.05, 5, 24, 24.5, 100, 100, 300, 720, 721, 2000)
]

VALID_FIELDS = {
    StringType: [
        "a",
        "b",
        " a ",
        '"a"',
        '"a,b"',
        '"a""b"',
        '""""',
        '""',
        "",
        "#",
        "\\",
        "NULL",
        "é😀é😀é",
    ],
    IntegerType: ["1", "2", "-0", "007", '"3"', "2147483647", "-2147483648", ""],
    DecimalType: [
        "1",
        "-1.5",
        "0.005",
        "-0.00000000005",
        '"2.25"',
        "00012.345678901234",
        "",
    ],
    TimestampNTZType: [
        "2017-10-15 00:30:00",
        "2016-02-29 23:59:59",
        '"2018-01-31 00:00:00"',
        '""',
        "",
    ],
}
INVALID_FIELDS = [
    'a"b',
    '"a',
    '"a"b',
    "x" * 101,
    "a,b",
    "1e3",
    " 1",
    "+1",
    "2147483648",
    "2017-02-29 00:00:00",
    ".5",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int) -> str | None:
        return choice(
            [f"{prefix}{rng.randrange(cardinality)}"] * 10
            + [f"{prefix}0", f"{prefix.upper()}1", None]
        )

    def offset_timestamp(timestamp: datetime) -> datetime | None:
        return choice([timestamp + choice(TIME_OFFSETS)] * 8 + [None])

    def make_order(number: int) -> tuple:
        purchased_at = choice(TIMESTAMPS)
        return (
            f"o{number}",
            random_key("c", 120),
            choice(STATUSES),
            choice([purchased_at] * 12 + [None]),
            *map(offset_timestamp, [purchased_at] * 4),
        )

    def make_review(order: tuple) -> tuple:
        answered_at = choice(
            [str((order[6] or TIMESTAMPS[0]) + choice(TIME_OFFSETS))] * 3
            + [choice(TIMESTAMP_STRINGS)]
        )
        created_at = choice([str(choice(TIMESTAMPS))] * 3 + [choice(TIMESTAMP_STRINGS)])
        review_id = choice([random_key("r", 200)] * 15 + ["r" * 101, ""])
        order_id = choice([order[0]] * 9 + [random_key("o", 9)])
        return (
            review_id,
            order_id,
            choice(SCORES),
            None,
            choice(["", "a,\nb", None]),
            created_at,
            answered_at,
        )

    def make_update(update_id: int) -> tuple:
        event_time = choice(TIMESTAMPS[:6])
        is_deleted = rng.random() < 0.2
        row = make_order(rng.randrange(130, 170))
        return (
            update_id,
            event_time,
            event_time + abs(choice(TIME_OFFSETS)),
            is_deleted,
            *(row[:1] if is_deleted else row),
        )

    def random_coordinate() -> str | None:
        return choice(
            [f"{rng.gauss(-20, 1):.10f}"] * 6 + ["0", "90", "-180", "181", None]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 3
        return rng.sample(rows, len(rows))

    orders = [make_order(number) for number in range(150)]
    payment_types = ["credit_card"] * 4 + ["boleto", "BOLETO", "voucher", "", None]
    return {
        "customers": add_duplicates(
            [
                (f"c{n}", random_key("u", 60), *map(choice, (PREFIXES, CITIES, STATES)))
                for n in range(110)
            ]
        ),
        "orders": add_duplicates(orders),
        "order_items": add_duplicates(
            [
                (
                    f"o{n}",
                    item_id,
                    random_key("p", 30),
                    random_key("s", 16),
                    choice([*TIMESTAMPS, None]),
                    choice(AMOUNTS),
                    choice(AMOUNTS),
                )
                for n in range(160)
                for item_id in range(90 if n in (7, 8) else choice([0, 1, 1, 2, 4]))
            ]
        ),
        "payments": add_duplicates(
            [
                (
                    f"o{n}",
                    payment_seq,
                    choice(payment_types),
                    choice([1, 1, 3, 0, -1, None]),
                    choice(AMOUNTS),
                )
                for n in range(160)
                for payment_seq in range(choice([0, 1, 1, 3]))
            ]
        ),
        "products": add_duplicates(
            [
                (f"p{n}", choice(CATEGORIES), *rng.choices([0, 5, 40, None], k=7))
                for n in range(27)
            ]
        ),
        "sellers": add_duplicates(
            [(f"s{n}", *map(choice, (PREFIXES[2:], CITIES, STATES))) for n in range(14)]
        ),
        "geolocation": add_duplicates(
            [
                (
                    choice(PREFIXES[:5] + PREFIXES[6:]),
                    random_coordinate(),
                    random_coordinate(),
                    choice(CITIES),
                    choice(STATES),
                )
                for _ in range(90)
            ]
            + [("77777", None, "1", None, None)]
        ),
        "reviews": add_duplicates([make_review(choice(orders)) for _ in range(250)]),
        "category_translation": [
            ("cama", "home"),
            ("mesa", "home"),
            ("banho", "bath"),
            ("sem_nome", None),
            ("x", "y"),
        ],
        "state_regions": [
            ("AA", "south"),
            ("BB", "south"),
            ("CC", "north"),
            ("DD", "midwest"),
        ],
        "order_updates": add_duplicates(
            [make_update(update_id) for update_id in range(150)]
        ),
        "csv_lines": [
            (spec.name, f"{spec.name} {file_index}+%.csv", line_no, line)
            for spec in LINE_EXPORTS
            for file_index, error_rate in enumerate((0, 0.1, 0.6))
            for line_no, line in enumerate(
                generate_edge_case_csv(rng, spec, 40, error_rate), start=1
            )
        ],
    }


def generate_edge_case_csv(
    rng: random.Random, spec: TableSpec, num_records: int, error_rate: float
) -> list[str]:
    """Generate a CSV header and data lines, corrupting each record with probability ``error_rate``."""
    header = ",".join(spec.names)
    lines = [
        rng.choice(
            [
                header,
                "\ufeff" + header,
                header.upper(),
                f'"{header}',
                f"{header},,x",
                "a,b",
                "",
            ]
        )
    ]
    for _ in range(num_records):
        fields = [
            rng.choice(VALID_FIELDS[type(field.dataType)]) for field in spec.schema
        ]
        if rng.random() < error_rate:
            fields[rng.randrange(len(fields))] = rng.choice(INVALID_FIELDS)
        lines.append(rng.choice([",".join(fields)] * 15 + [""]))
    return [line + rng.choice(["", "\r"]) for line in lines]
