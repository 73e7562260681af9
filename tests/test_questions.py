"""Tests for the ten business questions against hand-computed results, including row order and rounding."""

import pytest

from shopstrata.reports import questions
from shopstrata.sources import schemas
from tests import shop
from tests.support import make_df, write_tables

JOBS = {
    "q01_payment_mix": questions.run_payment_mix,
    "q02_repeat_rate": questions.run_repeat_rate,
    "q03_top_states": questions.run_top_states,
    "q04_top_months": questions.run_top_months,
    "q05_top_categories": questions.run_top_categories,
    "q06_mom_growth": questions.run_monthly_growth,
    "q07_delivery_time": questions.run_delivery_time,
    "q08_status_mix": questions.run_status_mix,
    "q09_top_sellers": questions.run_top_sellers,
    "q10a_score_distribution": questions.run_score_distribution,
    "q10b_satisfaction": questions.run_satisfaction,
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **shop.TABLES)


@pytest.mark.parametrize("question", JOBS)
def test_question_matches_expected_result(spark, shop_dir, question):
    assert (
        shop.format_rows(JOBS[question](spark, shop_dir))
        == shop.EXPECTED_RESULTS[question]
    )


def test_monthly_growth_can_exclude_incomplete_months(spark, shop_dir):
    assert (
        shop.format_rows(questions.run_complete_monthly_growth(spark, shop_dir))
        == shop.EXPECTED_RESULTS["q06_mom_growth"][:2]
    )


def test_monthly_growth_is_null_on_overflow(spark):
    orders = [
        ("first", "2017-01-01 00:00:00"),
        *[(f"o{i}", "2017-02-01 00:00:00") for i in range(101)],
    ]
    growth = questions.monthly_growth(
        make_df(spark, orders, "order_id string, data_compra timestamp_ntz")
    )
    assert shop.format_rows(growth)[1] == "2017-02|101|1|100|None"


def test_top_states_breaks_ties_by_ascending_key_and_computes_shares_over_all_groups(
    spark,
):
    orders = [
        (f"o{i}", f"u{i}", state, "shipped")
        for i, state in enumerate(["b", "B", None, "a"])
    ]
    staged_orders = make_df(
        spark,
        orders,
        "order_id string, cliente_id string, estado string, status string",
    )
    assert shop.format_rows(questions.top_states(staged_orders, limit=2)) == [
        "None|1|1|25.00",
        "B|1|1|25.00",
    ]


def test_duplicate_seller_multiplies_items_and_revenue_but_not_orders(spark):
    items = make_df(spark, shop.TABLES["order_items"], schemas.ORDER_ITEMS)
    sellers = make_df(spark, shop.TABLES["sellers"][1:] * 3, schemas.SELLERS)
    assert shop.format_rows(questions.top_sellers(items, sellers)) == [
        "s2|BB|beta|2|6|360.03|60.01"
    ]
