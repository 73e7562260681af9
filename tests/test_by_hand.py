"""Test reports on synthetic edge cases against hand-computed expected values."""

import pytest

from shopstrata.jobs import discover_jobs
from tests import shop
from tests.support import write_tables

JOBS = discover_jobs()
LOOKUP_TABLES = ("category_translation", "state_regions")


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its rows as sorted strings."""

    def run_job(job_name, *job_args, **tables):
        return sorted(
            shop.format_rows(
                JOBS[job_name](spark, write_tables(tmp_path, **tables), *job_args)
            )
        )

    return run_job


def duplicate_rows(tables):
    """Duplicate every row, except in lookup tables, whose keys are unique."""
    return {
        name: rows if name in LOOKUP_TABLES else rows * 2
        for name, rows in tables.items()
    }


def test_order_facts_keep_all_orders_without_double_counting(answer):
    payments = [
        ("o3", 2, "late", 1, "5.00"),
        ("o3", 1, "early", 1, "5.00"),
        ("o3", 0, "free"),
        ("o4", 1, "free"),
    ]
    overrides = {
        "payments": shop.TABLES["payments"] + payments,
        "reviews": shop.TABLES["reviews"] + [("r6", "o1", "+02")],
    }
    assert answer("order_facts", **duplicate_rows(shop.TABLES | overrides)) == [
        "o1|ana|AA|delivered|2017-01-10 23:59:00|1|2|1|20.00|2.00|22.00|credit_card|2",
        "o2|ana|BB|delivered|2017-03-01 10:00:00|10|1|1|20.00|1.00|21.00|credit_card|5",
        "o3|bia|AA|delivered|2017-03-02 10:00:00|4|1|1|5.01|1.00|10.00|early|1",
        "o4|caio|AA|delivered|2017-03-03 10:00:00|0|1|1|None|1.00|None|free|None",
        "o5|davi|BB|canceled|2018-09-01 10:00:00|None|1|1|100.01|1.00|None|None|3",
        "o6|eva|BB|Delivered |2016-12-31 23:59:59|None|0|0|None|None|None|None|None",
        "orphan|None|None|delivered|2017-01-01 00:00:00|None|0|0|None|None|None|None|None",
        "undated|eva|BB|delivered|None|None|0|0|None|None|None|None|None",
    ]


def test_customer_value_assigns_equal_scores_to_ties(answer):
    assert answer("customer_value", **duplicate_rows(shop.TABLES)) == [
        "ana|2|43.00|2|4|2",
        "bia|1|0.00|1|1|3",
        "caio|1|0.00|0|1|4",
        "eva|1|0.00|62|1|1",
    ]


def test_scorecard_counts_shared_order_per_seller_and_shipment_at_deadline_as_on_time(
    answer,
):
    noon = "2018-01-02 12:00:00"
    before_noon = "2018-01-02 11:59:59"
    tables = {
        "sellers": [("s1",), ("s2",), ("idle",)],
        "orders": [
            ("shared", "c", "shipped", None, None, noon),
            ("lost", "c", "canceled"),
            ("odd", "c", "Canceled"),
        ],
        "order_items": [
            ("shared", 1, "p", "s1", before_noon, "1.00"),
            ("shared", 2, "p", "s1", before_noon, "2.00"),
            ("shared", 3, "p", "s2", noon, "4.00"),
            ("lost", 1, "p", "s1", before_noon, None),
            ("odd", 1, "p", "s1", None, "8.00"),
            ("unknown", 1, "p", "s2", None, "16.00"),
        ],
        "reviews": [
            ("r1", "shared", "5"),
            ("r2", "shared", "4"),
            ("r3", "lost", "1"),
            ("r4", "odd", "0"),
        ],
    }
    expected = [
        "idle|0|0|0.00|0|0|None",
        "s1|3|4|11.00|1|1|2.50",
        "s2|1|1|4.00|0|0|4.00",
    ]
    assert answer("seller_scorecard", **duplicate_rows(tables)) == expected


def test_scorecard_counts_distinct_items_with_same_key_and_excludes_null_join_keys(
    answer,
):
    tables = {
        "sellers": [("s1",), (None,)],
        "orders": [
            ("o1", "c", None, None, None, "2018-01-02"),
            (None, "c", "canceled"),
        ],
        "order_items": [
            ("o1", 1, "p", "s1", None, "1.00"),
            ("o1", 1, "p", "s1", "2018-01-01", "2.00"),
            ("o1", None, "p", "s1", None, None),
            ("o1", 2, "p", None, None, "4.00"),
            (None, 1, "p", "s1", None, "8.00"),
        ],
        "reviews": [("r1", None, "1")],
    }
    assert answer("seller_scorecard", **duplicate_rows(tables)) == [
        "None|0|0|0.00|0|0|None",
        "s1|1|3|3.00|0|1|None",
    ]


def test_rollup_measures_are_additive_except_customer_count(answer):
    assert answer("sales_rollup", **duplicate_rows(shop.TABLES)) == [
        "0|None|None|None|4|3|5|45.01",
        "1|south|None|None|3|3|4|25.01",
        "1|unknown|None|None|1|1|1|20.00",
        "2|south|AA|None|3|3|4|25.01",
        "2|unknown|BB|None|1|1|1|20.00",
        "3|south|AA|2017-01|1|1|2|20.00",
        "3|south|AA|2017-03|2|2|2|5.01",
        "3|unknown|BB|2017-03|1|1|1|20.00",
    ]


def test_rollup_counts_distinct_non_null_customers_per_group(answer):
    purchases = [
        *[("ana", "AA", month) for month in (1, 1, 2)],
        *[("ana", state, 1) for state in ("BB", "ZZ", None)],
        *[("bia", None, month) for month in (1, 2)],
        *[(None, state, 1) for state in ("AA", "CC")],
    ]
    tables = {
        "customers": [
            (f"c{n}", customer, None, None, state)
            for n, (customer, state, _) in enumerate(purchases)
        ],
        "orders": [
            (f"o{n}", f"c{n}", "delivered", f"2018-0{month}-01")
            for n, (*_, month) in enumerate(purchases)
        ],
        "order_items": [
            (f"o{n}", 1, "p", "s", None, customer and "1.00")
            for n, (customer, *_) in enumerate(purchases)
        ],
        "state_regions": [("AA", "south"), ("BB", "south"), ("CC", "north")],
    }
    assert answer("sales_rollup", **duplicate_rows(tables)) == [
        "0|None|None|None|10|2|10|8.00",
        "1|north|None|None|1|0|1|0.00",
        "1|south|None|None|5|1|5|4.00",
        "1|unknown|None|None|4|2|4|4.00",
        "2|north|CC|None|1|0|1|0.00",
        "2|south|AA|None|4|1|4|3.00",
        "2|south|BB|None|1|1|1|1.00",
        "2|unknown|None|None|3|2|3|3.00",
        "2|unknown|ZZ|None|1|1|1|1.00",
        "3|north|CC|2018-01|1|0|1|0.00",
        "3|south|AA|2018-01|3|1|3|2.00",
        "3|south|AA|2018-02|1|1|1|1.00",
        "3|south|BB|2018-01|1|1|1|1.00",
        "3|unknown|None|2018-01|2|2|2|2.00",
        "3|unknown|None|2018-02|1|1|1|1.00",
        "3|unknown|ZZ|2018-01|1|1|1|1.00",
    ]


def test_order_is_open_before_delivery_date_and_overdue_after_due_date(answer):
    def make_order(key, status, purchase_date, delivery_date, due_date=None):
        return (
            key,
            key,
            status,
            f"{purchase_date} 23:00:00",
            None,
            None,
            f"{delivery_date} 01:00:00",
            due_date,
        )

    orders = [
        make_order(
            "early", "delivered", "2016-12-30", "2017-01-04", "2017-01-02 00:00:00"
        ),
        make_order("short", "delivered", "2017-01-03", "2017-01-04"),
        make_order("same day", "delivered", "2017-01-02", "2017-01-02"),
        make_order("shipped", "shipped", "2017-01-01", "2017-01-09"),
        make_order(
            "late", "delivered", "2018-12-31", "2019-01-05", "2018-12-01 00:00:00"
        ),
    ]
    customers = [
        (key, key, None, None, None if key == "late" else "AA") for key, *_ in orders
    ]
    assert answer(
        "order_backlog", **duplicate_rows({"orders": orders, "customers": customers})
    ) == [
        "2017-01-01|AA|1|0",
        "2017-01-02|AA|1|0",
        "2017-01-03|AA|2|1",
        "2018-12-31|None|1|1",
    ]


def test_status_periods_are_contiguous_and_ordered_by_event_time(answer):
    def make_change(update_id, day, status, is_deleted=False):
        return (
            update_id,
            f"2018-01-0{day} 00:00:00",
            f"2018-02-0{9 - day} 00:00:00",
            is_deleted,
            "o",
            "c",
            status,
        )

    changes = [
        make_change(9, 1, "created"),
        make_change(1, 2, "created"),
        make_change(3, 3, None),
        make_change(2, 3, "shipped"),
    ]
    changes += [
        make_change(4, 4, None),
        make_change(5, 5, None, is_deleted=True),
        make_change(6, 6, "shipped"),
    ]
    assert [
        row.replace(" 00:00:00", "")
        for row in answer("status_history", order_updates=changes * 2)
    ] == [
        "o|1|created|False|2018-01-01|2018-01-03",
        "o|2|shipped|False|2018-01-03|2018-01-03",
        "o|3|None|False|2018-01-03|2018-01-05",
        "o|4|None|True|2018-01-05|2018-01-06",
        "o|5|shipped|False|2018-01-06|None",
    ]


def test_max_length_text_is_staged_and_longer_text_is_quarantined_untruncated(
    answer, warehouse
):
    sellers = [
        ("fits", "0123456789", None, "😀😀😀😀😀"),
        ("long", "01234567890", None, "AA    "),
    ]
    assert answer("length_enforcement", warehouse.root, sellers=sellers * 2) == [
        *["raw_sellers|seller_state|AA    |6|5"] * 2,
        *["raw_sellers|seller_zip_code_prefix|01234567890|11|10"] * 2,
    ]
    assert (
        shop.format_rows(warehouse.read("staging.sellers_checked"))
        == ["fits|0123456789|None|😀😀😀😀😀"] * 2
    )
    quarantined_df = warehouse.read("quarantine.sellers_overlong").drop("violations")
    assert (
        shop.format_rows(quarantined_df)
        == ["long|01234567890|None|AA    |too_long"] * 2
    )


def test_collated_marts_ignore_case_and_trailing_spaces_in_groups_filters_and_joins(
    answer,
):
    orders = [
        ("o1", "C1", "DELIVERED "),
        ("o2", "c2", "delivered"),
        ("o3", "c2", "Canceled"),
    ]
    actual = answer(
        "collated_mart_layer",
        customers=[("c1", "Ana", None, None, "AA"), ("C2 ", "ANA ", None, None, "aa ")],
        orders=[
            (*order, "2017-03-01 10:00:00", None, None, "2017-03-05 10:00:00")
            for order in orders
        ],
        order_items=[
            ("O1 ", 1, "Bed", "S1", None, "10.00"),
            ("o2", 1, "bed ", "s1 ", None, "5.00"),
        ],
        payments=[
            ("o1", 1, "Pix ", 1, "1.00"),
            ("o2", 1, "PIX", 1, "2.00"),
            ("o3", 1, " pix", 1, "4.00"),
        ],
        products=[("BED", "CAMA ")],
        sellers=[("s1", None, "Alfa", "AA"), ("S1", None, "alfa ", "aa")],
        category_translation=[("Cama", "Bédding")],
        reviews=[("r1", "o1", "4")],
    )
    assert actual == [
        "q01_payment_mix| pix|1|4.00|33.33",
        "q01_payment_mix|pix|2|3.00|66.67",
        "q02_repeat_rate|None|1|None|100.00",
        "q03_top_states|aa|1|None|100.00",
        "q04_top_months|2017-03|3|None|None",
        "q05_top_categories|bédding|2|15.00|100.00",
        "q06_mom_growth|2017-03|3|None|None",
        "q07_delivery_time|aa|2|4.00|None",
        "q08_status_mix|canceled|1|None|33.33",
        "q08_status_mix|delivered|2|None|66.67",
        "q09_top_sellers|s1|4|30.00|None",
        "q10a_score_distribution|4|1|None|100.00",
        "q10b_satisfaction|None|1|4.00|100.00",
    ]


def test_complaint_terms_count_each_review_once_and_do_not_span_punctuation_or_fields(
    answer,
):
    reviews = [
        ("r1", "o", "1", "NÃO", "não  veio bem, não veio"),
        ("r2", "o", "4", "na\N{COMBINING TILDE}o", "veio\nbem2bem"),
        ("r3", "o", "2", None, "veio"),
        ("r4", "o", "9", "ignorado", None),
    ]
    assert answer("complaint_terms", reviews=reviews) == [
        "bem|2|2.50|1|50.00",
        "não veio|1|1.00|1|100.00",
        "não|2|2.50|1|50.00",
        "veio bem|1|1.00|1|100.00",
        "veio|3|2.33|2|66.67",
    ]
