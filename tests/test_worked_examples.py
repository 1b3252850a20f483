"""Hand-computed test cases for ties, gaps and threshold boundaries in the analytics queries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    DEFAULT_DATE,
    make_fact_row,
    make_feed_row,
    product_row,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.registry import get_all_queries

MINUTES_PER_DAY = 24 * 60


def after(days):
    return DEFAULT_DATE + timedelta(days=days)


def make_sale(product_id, quantity, day=DEFAULT_DATE, customer_id=1):
    return product_id, quantity, day, customer_id


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that creates one order per sale and prices every product at $1."""

    def run_query(name, *sales, **tables):
        feed = [
            make_feed_row(
                index, index, product_id, quantity, day=day, customer_id=customer_id
            )
            for index, (product_id, quantity, day, customer_id) in enumerate(sales)
        ]
        products = [product_row(id_, "1.00") for id_ in range(1, 9)]
        tables = {"transaction_feed": feed, "product_master": products, **tables}
        return get_all_queries()[name](
            spark, write_tables(tmp_path, **tables)
        ).toArrow()

    return run_query


def test_cube_distinguishes_null_gender_from_subtotal_and_counts_distinct_orders(run):
    saturday = after(1)
    feed = [make_feed_row(1, 1, 1, 2), make_feed_row(2, 1, 2, 3, day=saturday)]
    feed.append(make_feed_row(3, 2, 1, -1, customer_id=9))
    cube = run("sales_cube", transaction_feed=feed, customer_master=[(1, "Ada", "F")])
    rows = set(
        collect_sorted_rows(
            cube, "left_out", "gender", "day_type", "revenue", "order_count"
        )
    )
    assert {row for row in rows if row[0] > 12} == {
        (13, "F", None, 5, 1),
        (13, None, None, -1, 1),
        (14, None, "Weekday", 1, 2),
        (14, None, "Weekend", 3, 1),
        (15, None, None, 4, 2),
    }


def test_cohort_retention_skips_inactive_month_across_year_boundary(run):
    month_start = date(2018, 12, 1)
    month_end = date(2018, 12, 31)
    repeat_date = date(2019, 2, 1)
    sales = [
        make_sale(1, 2, month_start, 1),
        make_sale(1, 3, month_end, 2),
        make_sale(1, -1, repeat_date, 2),
        make_sale(2, 0, repeat_date, 2),
    ]
    assert collect_sorted_rows(run("cohort_retention", *sales)) == [
        (month_start, 0, 2, 2, 1.0, 5),
        (month_start, 2, 1, 2, 0.5, -1),
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    customers = {1: (1, 0), 2: (5, 0), 3: (5, 3), 4: (5, 7), 5: (9, 7)}
    sales = [
        make_sale(1, units, after(day), id_) for id_, (units, day) in customers.items()
    ]
    assert collect_sorted_rows(
        run("customer_value_scores", *sales, make_sale(2, 0, DEFAULT_DATE, 1))
    ) == [
        (1, 7, 2, 1, 1, 5, 1),
        (2, 7, 1, 5, 1, 1, 2),
        (3, 4, 1, 5, 3, 1, 2),
        (4, 0, 1, 5, 4, 1, 2),
        (5, 0, 1, 9, 4, 1, 5),
    ]


def test_abc_class_changes_at_exactly_80_and_95_percent(run):
    sales = [
        make_sale(id_, units) for id_, units in enumerate([40, 40, 15, 5, 0, -3], 1)
    ]
    assert collect_sorted_rows(run("product_abc_classes", *sales)) == [
        (1, 40, 1, 40, "A"),
        (2, 40, 2, 80, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
    ]


def test_spike_streak_ends_at_date_gap_and_at_exactly_twice_the_mean(run):
    # Revenue totals 60 over twelve sale days (mean 5), so a spike must exceed 10.
    units_by_day = {
        0: 11,
        1: 11,
        2: 10,
        3: 11,
        5: 11,
        **dict.fromkeys(range(10, 16), 1),
        20: 0,
    }
    sales = [make_sale(1, units, after(day)) for day, units in units_by_day.items()]
    assert collect_sorted_rows(run("spike_streaks", *sales)) == [
        (1, DEFAULT_DATE, after(1), 2, 22)
    ]


def test_repurchase_intervals_ignore_returns_and_same_day_purchases(run):
    purchases = [(1, 0), (1, 0), (1, 2), (1, 12), (2, 0), (2, 3), (2, 8), (3, 0)]
    sales = [make_sale(1, 1, after(day), customer_id) for customer_id, day in purchases]
    gaps = run(
        "repeat_purchase_gaps", *sales, make_sale(1, -1, after(1), 3), make_sale(2, 1)
    )
    assert collect_sorted_rows(gaps) == [(1, 3, 2, 4, 5.0, 3)]


def test_trend_treats_missing_months_as_zero_and_requires_six_months(run):
    # The series 7, 0, 0, 0, 0, 14 has mean 3.5 and slope 17.5 / 17.5.
    sales = [
        make_sale(1, 7, date(2018, 10, 31)),
        make_sale(1, 14),
        make_sale(2, 1, date(2018, 11, 1)),
        make_sale(2, 1),
    ]
    assert collect_sorted_rows(run("product_revenue_trend", *sales)) == [
        pytest.approx((1, 6, 1, 1, 7))
    ]


def test_rolling_revenue_fills_missing_days_and_resets_ytd(run):
    start = date(2018, 12, 31)
    sales = [make_sale(1, 5, start), make_sale(1, 2, start + timedelta(days=28))]
    daily_totals = [
        row[2:] for row in collect_sorted_rows(run("store_moving_revenue", *sales))
    ]
    assert daily_totals == [
        (5, 5, 5, 5),
        *[(0, 5, 5, 0)] * 6,
        *[(0, 0, 5, 0)] * 21,
        (2, 2, 2, 2),
    ]


def test_reconciliation_assigns_first_matching_outcome(run):
    feed = [
        make_feed_row(1, 1, 1, None),
        make_feed_row(2, 1, 1, 4, customer_id=9),
        make_feed_row(3, 1, 99, minutes=719),
        make_feed_row(4, 1, 99, minutes=720),
    ]
    assert collect_sorted_rows(run("load_reconciliation", transaction_feed=feed)) == [
        (DEFAULT_DATE, 3, 1, 0, 1, 1, 1, 4),
        (after(1), 1, 0, 1, 0, 0, 0, 0),
    ]


def test_delay_of_exactly_a_week_is_not_late(run):
    delays = [-1, *[0] * 49, *[7] * 48, 8, 30]
    feed = [
        make_feed_row(n, 1, None, minutes=days * MINUTES_PER_DAY)
        for n, days in enumerate(delays)
    ]
    profile = run(
        "arrival_delay_profile",
        transaction_feed=[*feed, make_feed_row(100, 1, 1, day=None)],
    )
    assert collect_sorted_rows(profile) == [(DEFAULT_DATE, 100, 1, 2, 0, 8, 30)]


def test_return_rate_is_null_for_product_with_only_returns(run):
    rates = run(
        "product_return_rates",
        make_sale(1, 8),
        make_sale(1, -2),
        make_sale(1, 0),
        make_sale(2, -1),
    )
    assert sorted(collect_sorted_rows(rates)) == [
        (1, 8, 2, 8, 2, 0.25),
        (2, 0, 1, 0, 1, None),
    ]


def test_revenue_bridge_rounds_half_cent_away_from_zero_and_reconciles(run):
    # In 2018, product 1 sold two units for 5.01 and product 3 had only a return. Product 2 has no 2019 sales.
    prior_year_sales = [(1, 1, "2.50"), (1, 1, "2.51"), (2, 1, "3.00"), (3, -1, "1.00")]
    stored_facts = [
        make_fact_row(-index, id_, date(2018, 6, 1), quantity=units, price=price)
        for index, (id_, units, price) in enumerate(prior_year_sales, 1)
    ]
    stored_facts += [make_fact_row(-8, 1, None), make_fact_row(-9, 1, date(2016, 1, 1))]
    bridge = run(
        "store_revenue_bridge",
        make_sale(1, 1),
        make_sale(3, 2),
        make_sale(4, 6),
        stored_facts=stored_facts,
    )
    assert collect_sorted_rows(bridge) == [
        (1, 2019, Decimal("7.01"), 9, 6, -3, Decimal("-2.51"), Decimal("1.50"))
    ]
