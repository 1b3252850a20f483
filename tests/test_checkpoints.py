"""Tests for the data that jobs checkpoint to shared storage. All rows are synthetic."""

import csv
from decimal import Decimal

import pytest

from tests.support import make_feed_row, product_row, write_tables
from tillhouse.plans import queries
from tillhouse.sources import dataset


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the row count of each checkpoint."""
    df_class = type(spark.range(0))
    row_counts = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df):
        row_counts.append((checkpointed_df := original_checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    return row_counts


def test_ledger_export_scales_file_count_and_preserves_precision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset, "FEED_ROWS_PER_TASK", 2)
    price = Decimal("9999999999.99")
    quantities = [sign * 7**n for n in range(12) for sign in (1, -1)]
    feed = [make_feed_row(n, n, 1, quantity) for n, quantity in enumerate(quantities)]
    data_dir = write_tables(
        tmp_path, transaction_feed=feed, product_master=[product_row(1, price)]
    )
    queries.sorted_fact_export(spark, data_dir, str(tmp_path / "warehouse"))
    files = sorted((tmp_path / "warehouse/exports/ledger").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    amounts = sorted((quantity * price for quantity in quantities), reverse=True)
    assert [row["total_sale"] for row in rows] == [str(amount) for amount in amounts]
    assert [int(row["place"]) for row in rows] == list(range(1, 25))
    assert len(files) == 12
