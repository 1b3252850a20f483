"""Tests for the warehouse output and idempotency of the batch jobs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    make_fact_row,
    make_feed_row,
    frame,
    product_row,
    collect_sorted_rows,
)
from tillhouse.plans import corrections, queries
from tillhouse.plans.summary import QuarterlySummary
from tillhouse.quality.queries import load_reconciliation
from tillhouse.reports.queries import monthly_revenue_volatility, seasonal_product_sales
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    FACT_SCHEMA,
    FEED_SCHEMA,
    LINE_KEY,
    ORDER_KEY,
    PRODUCT_SCHEMA,
)
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import ParquetTable
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def masters(spark):
    return frame(spark, [product_row(1)], PRODUCT_SCHEMA), frame(
        spark, [(1, "Ada", "F")], CUSTOMER_SCHEMA
    )


def snapshot_warehouse(warehouse):
    tables = {
        name: value
        for name, value in vars(warehouse).items()
        if isinstance(value, ParquetTable)
    }
    return {
        name: collect_sorted_rows(table.read())
        for name, table in tables.items()
        if table.exists()
    }


def list_partition_files(warehouse, year):
    return set(Path(warehouse.facts.path, f"order_year={year}").glob("*.parquet"))


@pytest.mark.parametrize(
    "job",
    [
        queries.stored_fact_customer_repair,
        queries.fact_correction_merge,
        queries.fact_year_restatement,
    ],
)
def test_job_is_idempotent(spark, odd_dir, warehouse, job):
    first_run = collect_sorted_rows(
        job(spark, odd_dir, warehouse.folder)
    ), snapshot_warehouse(warehouse)
    second_run = collect_sorted_rows(
        job(spark, odd_dir, warehouse.folder)
    ), snapshot_warehouse(warehouse)
    assert all(first_run[1].values())
    assert second_run == first_run


def test_unsupported_key_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="key"):
        Warehouse(spark, str(tmp_path), ["customer_id"])


def test_date_correction_moves_fact_across_partitions_and_preserves_price(
    spark, warehouse, masters
):
    unaffected_fact = make_fact_row(9, 1, date(2016, 1, 1))
    warehouse.facts.append(
        frame(
            spark, [make_fact_row(1, 1, date(2017, 1, 1)), unaffected_fact], FACT_SCHEMA
        )
    )
    files_before = list_partition_files(warehouse, 2016)
    updates = [
        make_feed_row(1, 1, 1, 2),
        make_feed_row(2, 1, 1, 3, day=date(2018, 2, 2), customer_id=5),
    ]

    corrections.merge_corrections(
        warehouse, frame(spark, updates, FEED_SCHEMA), *masters
    )

    corrected_fact = make_fact_row(1, 1, date(2018, 2, 2), quantity=3)
    assert collect_sorted_rows(warehouse.facts.read()) == [
        corrected_fact,
        unaffected_fact,
    ]
    assert list_partition_files(warehouse, 2016) == files_before


def test_repair_updates_only_mismatched_customer_attributes(spark, warehouse, masters):
    valid_fact = make_fact_row(1, 1, date(2017, 1, 1))
    unmatched_fact = make_fact_row(3, 1, customer=(2, "Bo", "M"))
    incorrect_fact = make_fact_row(2, 1, customer=(1, "Bo", None))
    warehouse.facts.append(
        frame(spark, [valid_fact, incorrect_fact, unmatched_fact], FACT_SCHEMA)
    )
    files_before = list_partition_files(warehouse, 2017)

    corrections.repair_customers(warehouse.facts, masters[1])

    assert collect_sorted_rows(warehouse.facts.read()) == [
        valid_fact,
        make_fact_row(2, 1),
        unmatched_fact,
    ]
    assert list_partition_files(warehouse, 2017) == files_before


def test_restating_year_without_eligible_feed_rows_clears_partition(
    spark, warehouse, masters
):
    unaffected_fact = make_fact_row(1, 1, date(2017, 1, 1))
    warehouse.facts.append(
        frame(
            spark, [unaffected_fact, make_fact_row(2, 1, date(2018, 1, 1))], FACT_SCHEMA
        )
    )
    files_before = list_partition_files(warehouse, 2017)
    feed_df = frame(
        spark,
        [make_feed_row(1, 1, 1, day=date(2018, 6, 1)), make_feed_row(2, 5, 1)],
        FEED_SCHEMA,
    )

    corrections.restate_year(warehouse, 2018, feed_df, *masters)

    assert collect_sorted_rows(warehouse.facts.read()) == [unaffected_fact]
    assert list_partition_files(warehouse, 2017) == files_before


def test_summary_counts_each_fact_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    summary = QuarterlySummary(spark, str(tmp_path))
    summary.refresh(frame(spark, [make_fact_row(1, 1)], FACT_SCHEMA))
    facts_df = frame(
        spark, [make_fact_row(1, 1), make_fact_row(2, 1, price="7.00")], FACT_SCHEMA
    )
    original_write = BatchLog.write

    def fail_on_summary(log, batch, df):
        if "revenue" in df.columns:
            raise OSError("the process died")
        return original_write(log, batch, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchLog, "write", fail_on_summary)
        summary.refresh(facts_df)
    summary.refresh(facts_df)
    assert collect_sorted_rows(summary.read()) == [(1, 2019, 1, 5, 7, Decimal(12), 2)]
    summary.refresh(facts_df)
    assert collect_sorted_rows(summary.read()) == [(1, 2019, 1, 12, 0, Decimal(12), 2)]


def test_every_foreign_key_matches_exactly_one_dimension_row(spark, odd_dir, warehouse):
    facts_df = queries.star_schema_build(spark, odd_dir, warehouse.folder)
    joined_df = facts_df
    for name in ("customer", "product", "date"):
        joined_df = joined_df.join(
            spark.read.parquet(warehouse.path(f"star/dim_{name}")), f"{name}_key"
        )
    sales_df = Dataset(spark, odd_dir).sales()
    assert collect_sorted_rows(
        joined_df, *LINE_KEY, "calendar_date"
    ) == collect_sorted_rows(sales_df, *LINE_KEY, "order_date")
