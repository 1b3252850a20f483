"""End-to-end tests from CSV files to the ten reports, checked against hand-calculated values."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import shop
from tests.support import collect_sorted_rows
from tillhouse.plans import full_run
from tillhouse.plans.full_run import run_warehouse
from tillhouse.reports.catalog import REPORTS, run_report, run_reports
from tillhouse.schemas import ORDER_KEY
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shop")
    warehouse = Warehouse(spark.newSession(), str(base_dir / "warehouse"))
    return warehouse, run_warehouse(warehouse, *shop.write_files(base_dir, "\r\n"))


@pytest.fixture
def stored(loaded):
    return loaded[0]


@pytest.fixture
def reports(loaded):
    return loaded[1]


def total(df, column):
    return sum(amount for (amount,) in collect_sorted_rows(df, column))


def test_first_valid_record_per_key_is_staged(stored):
    assert collect_sorted_rows(stored.customers.read()) == [
        (1, "Ada Vale", "Female"),
        (2, "Bo Marsh", "Male"),
    ]
    products = collect_sorted_rows(stored.products.read())
    assert [product[0] for product in products] == [1, 2, 3, 4]
    assert products[1] == (2, "Cable", Decimal("2.50"), 2, "Wire, Ltd.", 1, "North")


def test_rejected_lines_retain_raw_text_and_line_number(stored):
    assert collect_sorted_rows(
        stored.rejected_lines.read(), "source_table", "line_no", "line", "reason"
    ) == [
        ("customer_csv", 5, "3,Short Row\r", "field_count"),
        ("product_csv", 6, "5,Broken,n/a,3,Paper Co,3,West\r", "bad_value"),
    ]


def test_transactions_are_split_into_facts_and_unmatched(stored):
    facts_df = stored.facts.read()
    assert (facts_df.count(), total(facts_df, "total_sale")) == (12, 465)
    assert collect_sorted_rows(
        facts_df.filter("customer_name IS NULL"), "order_id"
    ) == [(11,)]
    assert collect_sorted_rows(stored.unmatched.read(), "order_id", "reason") == [
        (10, "unknown_product")
    ]


def test_export_cross_joins_customers_and_products(stored):
    files = Path(stored.path("exports/customer_products")).glob("*.csv")
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert len(set(lines)) == len(lines) == 8
    assert '2,Bo Marsh,Male,2,Cable,2.50,2,"Wire, Ltd.",1,North' in lines


def test_report_with_limit_breaks_ties_by_name(stored):
    assert collect_sorted_rows(
        run_report(stored.sales(), "top_products_by_day_type", 2019, limit=5)
    ) == [
        (1, 1, "Weekday", "eReader", 100),
        (2, 1, "Weekday", "Cable", 10),
        (3, 1, "Weekday", "Desk Lamp", 10),
        (4, 1, "Weekend", "Desk Lamp", 10),
        (5, 1, "Weekend", "Cable", 5),
    ]


def test_report_filters_by_year(stored):
    report_df = run_report(stored.sales(), "top_products_by_day_type", 2018)
    assert collect_sorted_rows(report_df) == [(12, "Weekday", "eReader", 100)]


def test_growth_is_null_after_missing_quarter_zero_revenue_or_year_boundary(reports):
    assert set(collect_sorted_rows(reports["store_quarterly_growth"])) == {
        (1, 1, 135, None, None),
        (1, 2, 10, 135, Decimal("-92.59")),
        (1, 4, 20, None, None),
        (2, 1, 100, None, None),
        (2, 3, 100, None, None),
        (3, 1, 0, None, None),
        (3, 2, 0, 0, None),
    }


def test_volatility_treats_missing_month_as_zero(reports):
    volatility_df = reports["monthly_revenue_volatility"].filter(
        "store_id = 1 AND supplier_id = 1"
    )
    assert [row[2:] for row in collect_sorted_rows(volatility_df)] == [
        (1, 20, 20, 2000),
        (2, 100, 80, 400),
        (4, 10, 10, 1000),
        (10, 20, 20, 2000),
    ]


def test_sales_are_aggregated_by_season_and_half_year(reports):
    seasonal_df = reports["seasonal_product_sales"].filter("product_name = 'Desk Lamp'")
    assert collect_sorted_rows(seasonal_df, "season", "total_sales") == [
        ("Fall", 20),
        ("Spring", 10),
        ("Winter", 120),
    ]
    half_year_df = reports["half_year_product_sales"].filter("product_id = 1")
    assert [row[2:] for row in collect_sorted_rows(half_year_df)] == [
        ("H1", 130, 13),
        ("H2", 20, 2),
    ]


def test_product_affinity_and_revenue_spikes(reports):
    assert collect_sorted_rows(reports["product_affinity"]) == [(1, 2, 2)]
    spikes_df = reports["daily_revenue_spikes"].filter("revenue_spike_flag = 'Outlier'")
    assert collect_sorted_rows(spikes_df) == [
        (1, "Desk Lamp", date(2019, 2, 3), 100, 30.0, "Outlier")
    ]


def test_reports_reconcile_with_grand_total(reports):
    rollup_df = reports["yearly_revenue_rollup"]
    assert rollup_df.count() == 17
    assert total(rollup_df.filter("store_id IS NULL"), "total_revenue") == 465
    assert total(reports["supplier_sales_by_store"], "total_sales") == 465
    assert total(reports["seasonal_product_sales"], "total_sales") == 465
    assert total(reports["half_year_product_sales"], "total_revenue") == 465
    assert total(reports["store_quarterly_sales_view"], "total_quarterly_sales") == 465


def test_every_report_supports_row_limit(stored, reports):
    for name, limited_df in run_reports(stored.sales(), limit=2):
        all_rows, top_rows = collect_sorted_rows(reports[name]), collect_sorted_rows(
            limited_df
        )
        assert sorted(row[0] for row in top_rows) == [1, 2][: len(all_rows)]
        assert all(row[1:] in all_rows for row in top_rows)
    assert len(REPORTS) == 10


def test_unknown_report_raises(stored):
    with pytest.raises(ValueError, match="unknown report"):
        run_report(stored.sales(), "best_customers")


def test_missing_input_fails_before_anything_is_written(warehouse, tmp_path):
    customers_path, products_path, _ = shop.write_files(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_warehouse(
            warehouse, customers_path, products_path, str(tmp_path / "absent.csv")
        )
    assert not Path(warehouse.folder).exists()


def test_restart_and_rerun_are_idempotent(warehouse, stored, tmp_path, monkeypatch):
    def fail(_):
        raise OSError("the cluster went away")

    input_paths = shop.write_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "load_staged", fail)
        run_warehouse(warehouse, *input_paths)
    run_warehouse(warehouse, *input_paths)
    run_warehouse(warehouse, *input_paths)

    assert collect_sorted_rows(warehouse.facts.read()) == collect_sorted_rows(
        stored.facts.read()
    )
    assert warehouse.transactions.read().count() == 13
    assert warehouse.rejected_lines.read().count() == 2
    assert warehouse.unmatched.read().count() == 1


def test_rerun_loads_unmatched_rows_for_late_arriving_product(warehouse, tmp_path):
    input_paths = shop.write_files(tmp_path)
    run_warehouse(warehouse, *input_paths, export=False)
    shop.add_missing_product(input_paths[1])
    run_warehouse(warehouse, *input_paths, export=False)
    assert total(warehouse.facts.read(), "total_sale") == 500
    assert warehouse.unmatched.read().isEmpty()


def test_order_key_deduplicates_by_order_id(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), ORDER_KEY)
    reports = run_warehouse(warehouse, *shop.write_files(tmp_path), export=False)
    facts_df = warehouse.facts.read()
    assert (facts_df.count(), total(facts_df, "total_sale")) == (10, 450)
    assert reports["product_affinity"].isEmpty()
    assert not Path(warehouse.path("exports")).exists()
