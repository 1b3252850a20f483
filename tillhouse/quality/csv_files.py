"""Data quality checks for the raw CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    plain_field_count,
    split_fields,
    without_line_end,
)
from tillhouse.sources.csv_input import CsvLayout, data_lines


def find_parsing_mismatches(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines where a naive comma split and a quote-aware parser disagree on validity.

    The verdict is ``lost`` if the naive split rejects a line with the correct field count, or
    ``let_through`` if it accepts one with the wrong count. This shows what will change when a
    source is migrated to this warehouse.
    """
    line = without_line_end(F.col("line"))
    expected_field_count = len(layout.schema)
    is_well_formed = F.col("csv_fields") == expected_field_count
    return (
        data_lines(lines)
        .filter(line.contains('"') | line.endswith(","))
        .select(
            F.lit(layout.source).alias("source_table"),
            "line_id",
            plain_field_count(line).alias("plain_fields"),
            F.size(split_fields(line)).alias("csv_fields"),
        )
        .filter(is_well_formed != (F.col("plain_fields") == expected_field_count))
        .withColumn("verdict", F.when(is_well_formed, "lost").otherwise("let_through"))
    )
