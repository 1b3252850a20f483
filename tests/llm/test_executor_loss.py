"""Test that shuffle-heavy operators return the same results after executor loss."""

import pytest

from tests.losses import losing_executors
from tests.support import collect_sorted_rows
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicates, queries.packed_pieces]
)
def test_result_is_unchanged_after_executor_loss(spark, scattered, small_dir, query):
    with losing_executors(scattered):
        result = collect_sorted_rows(query(scattered, small_dir))
    assert result == collect_sorted_rows(query(spark, small_dir))
