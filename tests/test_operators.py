"""Test the shared operators against brute-force results on skewed inputs."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows
from tillhouse.functions.money import percent, reaches_share
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.dedup import first_per_key, last_per_key
from tillhouse.operators.minhash import MISS_RATE, choose_lsh_bands, find_similar_sets
from tillhouse.operators.ordered import with_global_row_number, with_preceding_sums
from tillhouse.operators.overlap import find_overlapping_sets


@pytest.fixture
def rng():
    return random.Random(11)


def max_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_percent_rounds_half_up_exactly(spark):
    cases = [
        ("1", "800"),
        ("-1", "800"),
        ("1", "-800"),
        ("-1", "-800"),
        ("0", "-3"),
        ("2", "3"),
    ]
    cases += [("1249999999999.99", "1000000000000000"), ("99999999999999999999", "1")]
    cases = [tuple(map(Decimal, case)) for case in cases]
    df = frame(
        spark, [*cases, (1, 0), (1, None)], "part decimal(28,2), whole decimal(28,2)"
    )
    exact = [Context(prec=60).divide(part * 100, whole) for part, whole in cases]
    expected = [value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in exact]
    results = df.select(percent(F.col("part"), F.col("whole"))).collect()
    assert [value for (value,) in results] == [*expected, None, None]


@pytest.mark.parametrize(("share", "reached"), [(2 / 3, True), (0.66666667, False)])
def test_high_precision_shares_do_not_overflow(spark, share, reached):
    condition = reaches_share(F.lit(2_000_000), F.lit(3_000_000), share)
    assert spark.range(1).select(condition).first()[0] is reached


def test_deduplication_keeps_entire_row_including_nulls(spark):
    rows = [(1, 5, "x", 1), (1, 2, None, 2), (1, 2, None, 2), (1, 9, "z", None)]
    rows = frame(
        spark, rows, "id long, position long, name string, size long"
    ).repartition(3)
    assert collect_sorted_rows(first_per_key(rows, ["id"], "position")) == [
        (1, 2, None, 2)
    ]
    assert collect_sorted_rows(last_per_key(rows, ["id"], "position")) == [
        (1, 9, "z", None)
    ]


def test_global_row_numbers_are_consecutive_and_spread_across_partitions(
    scattered, rng
):
    values = rng.sample(range(-5000, 5000), 1000)
    df = frame(scattered, [(value,) for value in values], "value long")
    result = with_global_row_number(df, [F.desc("value")], "place")
    assert collect_sorted_rows(result) == list(
        enumerate(sorted(values, reverse=True), 1)
    )
    assert max_partition_fraction(result) < 0.3


def test_preceding_sums_span_partitions_including_null_keys(scattered, rng):
    rows = [
        (rng.choice([None] * 4 + [1, 1, 2, 3]), ts, rng.randrange(-5, 9))
        for ts in range(900)
    ]
    df = frame(scattered, rows, "key long, at long, value long")
    result = with_preceding_sums(df, {"before": F.col("value")}, ["at"], ["key"])
    expected = {}
    for key in (None, 1, 2, 3):
        _, times, values = zip(*(row for row in rows if row[0] == key), strict=True)
        expected.update(zip(times, accumulate(values[:-1], initial=0), strict=True))
    assert dict(collect_sorted_rows(result, "at", "before")) == expected


def test_as_of_join_handles_hot_key_and_tied_timestamps(scattered, rng):
    keys = [1] * 6 + [2, 3, 4]
    events = [(id_, rng.choice(keys), rng.randrange(40)) for id_ in range(600)]
    versions = [
        (id_, rng.choice(keys[:-1]), rng.randrange(5, 40, 9)) for id_ in range(30)
    ]
    result = join_as_of(
        frame(scattered, events, "event long, key long, time long"),
        frame(
            scattered, [*versions, (-1, 1, None)], "version long, key long, time long"
        ),
        key="key",
        time="time",
        event_id="event",
        version_id="version",
    )

    def get_effective_version(key, time):
        candidates = [
            (start, id_) for id_, k, start in versions if k == key and start <= time
        ]
        return max(candidates, default=(None, -1 if key == 1 else None))[1]

    actual = dict(result.select("event", "in_force.version").collect())
    assert actual == {
        id_: get_effective_version(key, time) for id_, key, time in events
    }


@pytest.mark.parametrize(
    ("min_shared", "min_similarity", "min_size"),
    [(1, 0.3, 5), (5, 0, 1), (3, 0.05, 1), (1, 0.8, 1)],
)
def test_overlap_search_is_exact(spark, rng, min_shared, min_similarity, min_size):
    # Skewed input: elements 0 to 3 are in nearly every set; higher ones are increasingly rare.
    sets = {
        set_id: {
            element for element in range(60) if rng.random() < density / (1 + element)
        }
        for set_id, density in enumerate(rng.choices([1, 4, 4, 12], k=120))
    }
    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    df = frame(spark, members, "id long, item long")
    result = find_overlapping_sets(
        df, "id", "item", min_shared, min_similarity, min_size
    )
    expected = [
        (left_id, right_id, len(left), len(right), len(left & right))
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if min(len(left), len(right)) >= min_size
        and len(left & right)
        >= max(min_shared, Fraction(str(min_similarity)) * len(left | right))
    ]
    assert expected
    assert collect_sorted_rows(result) == expected


def test_finds_similar_sets_at_exact_threshold(spark):
    # The first two sets in each group have Jaccard similarity 8/10. The third has 7/11 with either.
    templates = [range(9), range(1, 10), [*range(1, 8), 20, 21]]
    rows = [
        (3 * group + index, [100 * group + element for element in template])
        for group in range(500)
        for index, template in enumerate(templates)
    ]
    pairs = collect_sorted_rows(
        find_similar_sets(
            frame(spark, rows, "id long, of array<long>"), "id", "of", 0.8
        )
    )
    assert set(pairs) <= {(3 * group, 3 * group + 1, 0.8) for group in range(500)}
    assert len(pairs) >= 490


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.99])
def test_lsh_banding_stays_within_miss_rate(similarity):
    bands, hashes = choose_lsh_bands(similarity)
    assert (1 - similarity**hashes) ** bands <= MISS_RATE
