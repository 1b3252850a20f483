"""End-to-end tests for the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import (
    make_fact_row,
    make_feed_row,
    frame,
    product_row,
    collect_sorted_rows,
)
from tillhouse.cli import main
from tillhouse.registry import get_all_queries
from tillhouse.schemas import FACT_SCHEMA, FEED_SCHEMA, PRODUCT_SCHEMA


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("order_assembly", "deliveries"),
        ("spike_alerts", "open"),
        ("quarter_totals", "totals"),
        ("master_refresh", "facts"),
    ],
)
def test_streaming_jobs_write_output_tables(spark, warehouse, tmp_path, job, table):
    warehouse.products.append(frame(spark, [product_row(1)], PRODUCT_SCHEMA))
    landing_dir = tmp_path / "landing"
    deliveries_dir = tmp_path / "deliveries"
    frame(spark, [make_feed_row(1, 1, 1)], FEED_SCHEMA).write.parquet(str(landing_dir))
    deliveries_dir.mkdir()
    input_args = ["--landing", str(landing_dir)]
    if job == "master_refresh":
        input_args += ["--deliveries", str(deliveries_dir), "--max-delivery-lag", "600"]
    main(["stream", job, "--warehouse", warehouse.folder, *input_args, "--finish"])
    assert spark.read.parquet(warehouse.path(f"streams/{job}/{table}")).count() == 1


@pytest.mark.parametrize(
    ("name", "setting", "value"),
    [("store_quarterly_growth", "year", 2020), ("implausible_prices", "factor", 2.5)],
)
def test_query_applies_settings_and_saves_result(
    spark, small_dir, tmp_path, name, setting, value
):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            name,
            "--data",
            small_dir,
            "--set",
            f"{setting}={value}",
            "--save",
            output_path,
        ]
    )
    expected_df = get_all_queries()[name](spark, small_dir, **{setting: value})
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        expected_df
    )


def test_compaction_reduces_file_count_and_preserves_facts(spark, warehouse):
    facts = [make_fact_row(order_id, 1) for order_id in range(24)] + [
        make_fact_row(99, 1, None)
    ]
    warehouse.facts.append(frame(spark, facts, FACT_SCHEMA))
    partition_dir = Path(warehouse.facts.path, "order_year=2019")
    assert len(list(partition_dir.glob("*.parquet"))) > 1

    main(["compact", "--warehouse", warehouse.folder, "--year", "2019"])

    assert len(list(partition_dir.glob("*.parquet"))) == 1
    assert sorted(collect_sorted_rows(warehouse.facts.read())) == facts


def test_list_prints_every_query_name(capsys):
    main(["list"])
    assert get_all_queries().keys() <= set(capsys.readouterr().out.split())


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["query", "nonsense", "--data"], "unknown query"),
        (
            ["query", "feed_preview", "--output-dir", "out", "--data"],
            "stores no tables",
        ),
        (["query", "feed_preview", "--set", "year=1", "--data"], "no setting 'year'"),
        (["report", "--warehouse"], "no fact table"),
        (["stream", "pending_match", "--landing", "in", "--warehouse"], "--deliveries"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main([*arguments, str(tmp_path)])
