"""Test queries with no SQL equivalent against brute-force results and stated error bounds."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.support import frame, product_row, collect_sorted_rows
from tillhouse.analytics import estimates, queries
from tillhouse.quality.masters import find_near_duplicate_products
from tillhouse.quality.queries import near_duplicate_product_names
from tillhouse.schemas import PRODUCT_SCHEMA
from tillhouse.sources.dataset import Dataset


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sampling_is_independent_of_other_orders_and_partitioning(spark, odd_dir):
    sales_df = Dataset(spark, odd_dir).sales()
    subset_sample_df = estimates.sample_orders(
        sales_df.filter("order_id < 400").repartition(3)
    )
    assert collect_sorted_rows(subset_sample_df) == collect_sorted_rows(
        estimates.sample_orders(sales_df).filter("order_id < 400")
    )


def assert_equals_power_iteration(result, baskets, iterations):
    weights = defaultdict(Counter)
    for basket in baskets:
        for src, dst in permutations(basket, 2):
            weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        contributions = {
            node: score / weights[node].total() for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(contributions[n] * w for n, w in edges.items())
            for node, edges in weights.items()
        }
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == sorted(
        (node, len(edges)) for node, edges in weights.items()
    )
    assert {row[0]: row[2] for row in rows} == pytest.approx(scores, rel=1e-9)


def test_long_names_are_compared_without_truncation(spark):
    prefix = "the same opening words " * 40
    suffixes = [
        " ".join(map(str, range(start, start + 200))) for start in (100, 100, 700)
    ]
    rows = [
        product_row(id_, name=prefix + suffix) for id_, suffix in enumerate(suffixes)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_products(frame(spark, rows, PRODUCT_SCHEMA))
    ) == [(0, 1, 1.0)]
