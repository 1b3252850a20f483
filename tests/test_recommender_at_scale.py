"""Test the recommender's query plans for large tables. All purchase data is synthetic."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

from tests.support import frame, collect_sorted_rows
from tests.test_shuffles import get_shuffles
from tillhouse.models import recommendations
from tillhouse.models.recommendations import Recommender
from tillhouse.operators import overlap

PURCHASE_SCHEMA = "customer_id long, product_id long"


def purchases():
    """Generate purchases clustered by product range, plus two customers who buy most products."""
    rng = random.Random(4)
    rows = {
        (id_, 6 * (id_ % 10) + rng.randrange(8))
        for id_ in range(150)
        for _ in range(id_ % 7)
    }
    return rows | {(-1, id_) for id_ in range(3, 62)} | {(-2, id_) for id_ in range(45)}


def brute_force_suggestions(rows):
    products_by_customer = defaultdict(set)
    buyers = defaultdict(set)
    for customer, product in rows:
        products_by_customer[customer].add(product)
        buyers[product].add(customer)
    rules = Counter()
    for antecedent, product in permutations(buyers, 2):
        shared_count = len(buyers[antecedent] & buyers[product])
        if shared_count >= 3 and shared_count * 10 >= len(
            buyers[antecedent] | buyers[product]
        ):
            confidence = Decimal(shared_count) / (len(buyers[antecedent]) + 10)
            rules[antecedent, product] = confidence.quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
    for customer, purchased in sorted(products_by_customer.items()):
        scores = {
            id_: float(sum(rules[antecedent, id_] for antecedent in purchased))
            / len(purchased)
            + 0.25 * (len(buyers[id_]) / len(products_by_customer))
            for id_ in buyers.keys() - purchased
        }
        for rank, id_ in enumerate(
            sorted(scores, key=lambda id_: (-scores[id_], id_))[:5], 1
        ):
            yield customer, rank, id_, scores[id_]


def test_customer_rule_confidences_are_shuffled_once(scattered):
    suggestions_df = Recommender(
        frame(scattered, purchases(), PURCHASE_SCHEMA)
    ).suggestions()
    shuffles = get_shuffles(suggestions_df)
    assert sum({"customer_id", "confidence"} <= columns for columns, _ in shuffles) == 1
    assert collect_sorted_rows(suggestions_df) == list(
        brute_force_suggestions(purchases())
    )


def test_splitting_large_accounts_does_not_change_suggestions(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PART", 4)
    suggestions_df = Recommender(
        frame(spark, purchases(), PURCHASE_SCHEMA)
    ).suggestions()
    assert collect_sorted_rows(suggestions_df) == list(
        brute_force_suggestions(purchases())
    )


@pytest.mark.parametrize("last", [3, 2**32 + 1], ids=["narrow ids", "wide ids"])
def test_cooccurrences_are_not_shuffled_as_individual_pairs(spark, monkeypatch, last):
    shuffle_columns = []
    original_with_prospects = overlap._with_prospects

    def spy_with_prospects(pairs_df, profiles_df):
        shuffle_columns.extend(columns for columns, _ in get_shuffles(pairs_df))
        return original_with_prospects(pairs_df, profiles_df)

    monkeypatch.setattr(overlap, "_with_prospects", spy_with_prospects)
    buyers = {1: range(1200), 2: range(1199, 1900), last: range(600)}
    df = frame(
        spark,
        [(buyer, id_) for id_ in buyers for buyer in buyers[id_]],
        PURCHASE_SCHEMA,
    )
    result = overlap.find_overlapping_sets(df, "product_id", "customer_id", 3, 0.5)
    assert collect_sorted_rows(result) == [(1, last, 1200, 600, 600)]
    assert shuffle_columns and not any(
        {"first", "second"} <= columns for columns in shuffle_columns
    )
