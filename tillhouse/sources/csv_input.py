"""CSV ingestion: the three file layouts, line numbering and parsing."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions import csv_fields
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.operators.ordered import with_preceding_sums
from tillhouse.session import materialize

HEADER_LINE_NO = 1


@dataclass(frozen=True)
class CsvLayout:
    """The source name and positional schema of a CSV input.

    Currency symbols are stripped from all fields except those listed in ``keep_currency_in``.
    """

    source: str
    schema: StructType
    keep_currency_in: tuple[str, ...] = ()


CUSTOMER_LAYOUT = CsvLayout("customer_csv", schemas.CUSTOMER_SCHEMA)
PRODUCT_LAYOUT = CsvLayout("product_csv", schemas.PRODUCT_SCHEMA)
TRANSACTION_LAYOUT = CsvLayout("transaction_csv", schemas.TRANSACTION_SCHEMA)
LAYOUTS = (CUSTOMER_LAYOUT, PRODUCT_LAYOUT, TRANSACTION_LAYOUT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines as ``schemas.CSV_LINE_SCHEMA``, failing fast if the input is missing.

    ``path`` points to CSV files (a file, directory or glob) or, if it ends in ``.parquet``, to an
    archive of such files with one row per line.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.CSV_LINE_SCHEMA).parquet(path)
    return number_lines(with_file_metadata(spark.read.text(path, lineSep="\n")))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to lines taken directly from the text reader."""
    return text_df.select(
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines from :func:`with_file_metadata`, ordering files by landing time, then name.

    Large files are read in multiple splits. Only the per-split line counts are sorted and summed,
    so a file's lines never have to be shuffled into a single task.
    """
    lines = materialize(lines.withColumn("position", F.monotonically_increasing_id()))
    split_keys = ["landed_at", "file_name", "split"]
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("position").alias("first_position")
    )
    splits = with_preceding_sums(splits, {"before_split": F.col("lines")}, split_keys)
    file_offsets = splits.groupBy("file_name").agg(
        F.min("before_split").alias("before_file")
    )
    line_id = F.col("before_split") + F.col("position") - F.col("first_position") + 1
    return lines.join(
        prepare_lookup(splits.join(file_offsets, "file_name")), split_keys
    ).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("before_file")).cast("int").alias("line_no"),
        "line",
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, which is treated as the header regardless of content."""
    return lines.filter(F.col("line_no") != HEADER_LINE_NO)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each data line into typed fields and a rejection ``reason``, which is null if valid.

    The reason is the first that applies out of ``field_count``, ``missing_value`` and
    ``bad_value``. Ids, prices, dates and quantities are required; string fields may be empty.
    """
    line = csv_fields.without_line_end(F.col("line"))
    split_cols = {
        "fields": csv_fields.split_fields(line),
        "untidy": csv_fields.is_untidy(line),
    }
    text_cols = {
        f"{name}_text": csv_fields.clean(
            F.get("fields", position), F.col("untidy"), name in layout.keep_currency_in
        )
        for position, name in enumerate(layout.schema.names)
    }
    typed_cols = {
        field.name: csv_fields.typed(F.col(f"{field.name}_text"), field.dataType)
        for field in layout.schema
    }
    required_cols = [
        field.name for field in layout.schema if csv_fields.is_typed(field.dataType)
    ]
    reason = (
        F.when(F.size("fields") != len(layout.schema), "field_count")
        .when(_any_null([f"{name}_text" for name in required_cols]), "missing_value")
        .when(_any_null(required_cols), "bad_value")
    )
    cleaned_df = _with_non_inlined_columns(
        _with_non_inlined_columns(data_lines(lines), split_cols), text_cols
    )
    return cleaned_df.withColumns(typed_cols).select(
        *schemas.CSV_LINE_SCHEMA.names, *layout.schema.names, reason.alias("reason")
    )


def _any_null(col_names: list[str]) -> Column:
    return reduce(or_, map(F.isnull, col_names))


def _with_non_inlined_columns(df: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    """Add columns via a single-row generator so later filters cannot inline and recompute them."""
    struct_col = F.struct(*(column.alias(name) for name, column in new_cols.items()))
    return df.select("*", F.inline(F.array(struct_col)))
