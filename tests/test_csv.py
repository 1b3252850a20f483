"""Tests for reading, parsing and exporting CSV. All edge-case lines and names are synthetic."""

import csv
import gzip
import io
import os
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import strategies as st

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import frame, collect_sorted_rows
from tillhouse.plans.exports import export_ledger
from tillhouse.schemas import CSV_LINE_SCHEMA
from tillhouse.sources.csv_input import (
    PRODUCT_LAYOUT,
    TRANSACTION_LAYOUT,
    parse_lines,
    read_lines,
)
from tillhouse.sources.csv_output import write_csv
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.queries import stream_file_ingest

FIELDS_STRATEGY = st.lists(
    st.text(alphabet='a ,"\\#\t$é\U0001f600', max_size=6), min_size=1, max_size=5
)
QUOTING_STRATEGY = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


def parse_and_collect(spark, layout, lines):
    rows = [(index, "file.csv", index + 2, line) for index, line in enumerate(lines)]
    return (
        parse_lines(frame(spark, rows, CSV_LINE_SCHEMA), layout)
        .orderBy("line_id")
        .collect()
    )


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        "1,2019-01-05,1,1,1,": None,
        " 001 ,2020-02-29 23:59:59,1,-3$,1,x\r": None,
        "": "field_count",
        "1,,two,1,1": "field_count",
        "1,2019-01-05,1,1,1,x,": "field_count",
        "1,$,two,1,1,x": "missing_value",
        "1,2019-02-29,1,1,1,x": "bad_value",
        "1,2019-1-5,1,1,1,x": "bad_value",
        "1,2019-01-05,1,1.0,1,x": "bad_value",
        "1,2019-01-05,1,2147483648,1,x": "bad_value",
        "-1,2019-01-05,1,1,1,x": "bad_value",
        "9223372036854775808,2019-01-05,1,1,1,x": "bad_value",
    }
    assert {
        row.line: row.reason
        for row in parse_and_collect(spark, TRANSACTION_LAYOUT, expected)
    } == expected


def test_prices_must_be_plain_decimals(spark):
    valid_prices = {"12.99$": "12.99", "$7": "7", "1.5 $": "1.5", "-0.10": "-0.10"}
    invalid_prices = ['"1,349.00$"', "1.005", "1e3", ".5", "5.", "10000000000"]
    lines = [
        f"1,Lamp,{text},1,Glow,1,North" for text in [*valid_prices, *invalid_prices]
    ]
    rows = parse_and_collect(spark, PRODUCT_LAYOUT, lines)
    expected = [*map(Decimal, valid_prices.values()), *[None] * len(invalid_prices)]
    assert [row.product_price for row in rows] == expected


def test_currency_symbol_is_preserved_in_configured_fields(spark):
    layout = replace(PRODUCT_LAYOUT, keep_currency_in=("product_name",))
    (row,) = parse_and_collect(spark, layout, ["1, Lamp ($5 off) ,9$,1,Ca$h,1,North"])
    assert (row.product_name, row.product_price, row.supplier_name) == (
        "Lamp ($5 off)",
        9,
        "Cah",
    )


def test_lines_are_numbered_across_splits_and_files(scattered, tmp_path):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "700")
    older_lines = [f"line {number}\r" if number % 7 else "" for number in range(1, 400)]
    newer_lines = ["header", "lone\rreturn", "no line feed at the end"]
    (tmp_path / "z.csv").write_bytes(("\n".join(older_lines) + "\n").encode())
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(newer_lines).encode()))
    os.utime(tmp_path / "z.csv", (1_000_000, 1_000_000))

    lines = collect_sorted_rows(read_lines(scattered, str(tmp_path)))

    assert [line[0] for line in lines] == list(
        range(1, len(older_lines) + len(newer_lines) + 1)
    )
    assert [line[2:] for line in lines] == [
        *enumerate(older_lines, 1),
        *enumerate(newer_lines, 1),
    ]


@pytest.mark.parametrize("query", [stream_file_ingest])
def test_csv_directory_and_archive_load_same_rows(spark, small_dir, tmp_path, query):
    archive_df = Dataset(spark, small_dir).lines(TRANSACTION_LAYOUT)
    csv_dir = tmp_path / TRANSACTION_LAYOUT.source
    csv_dir.mkdir()
    for line_id, file_name, _, line in collect_sorted_rows(archive_df):
        with (csv_dir / file_name).open("ab") as file:
            file.write(f"{line}\n".encode())
        os.utime(csv_dir / file_name, (line_id, line_id))

    actual_df = query(spark, str(tmp_path))
    expected_df = query(spark, small_dir)

    assert collect_sorted_rows(actual_df.drop("file_name")) == collect_sorted_rows(
        expected_df.drop("file_name")
    )


def test_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    path = str(tmp_path / "export")
    schema = "text string, id long"
    write_csv(frame(spark, [("stale", -1)], schema), path)
    df = frame(
        spark, [(text, index) for index, text in enumerate(EDGE_CASE_STRINGS)], schema
    )
    assert collect_sorted_rows(write_csv(df, path)) == collect_sorted_rows(df)


def test_ledger_is_globally_sorted_across_part_files(scattered, odd_dir, tmp_path):
    warehouse = Warehouse(scattered, str(tmp_path))
    sales_df = Dataset(scattered, odd_dir).sales()
    export_ledger(warehouse, sales_df)
    files = sorted(Path(warehouse.path("exports/ledger")).glob("*.csv"))
    row_numbers = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as handle:
            row_numbers += [int(row["place"]) for row in csv.DictReader(handle)]
    assert len(files) > 1
    assert row_numbers == list(range(1, sales_df.count() + 1))
