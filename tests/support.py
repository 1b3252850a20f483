"""Helpers for building small test tables and comparing results against SQL."""

import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas

TABLE_SCHEMAS = {
    "customer_csv": schemas.CSV_LINE_SCHEMA,
    "product_csv": schemas.CSV_LINE_SCHEMA,
    "transaction_csv": schemas.CSV_LINE_SCHEMA,
    "transaction_feed": schemas.FEED_SCHEMA,
    "customer_master": schemas.CUSTOMER_SCHEMA,
    "product_master": schemas.PRODUCT_SCHEMA,
    "customer_updates": schemas.CUSTOMER_UPDATE_SCHEMA,
    "product_updates": schemas.PRODUCT_UPDATE_SCHEMA,
    "stored_facts": schemas.FACT_SCHEMA,
}

DEFAULT_DATE = date(2019, 3, 1)
NOON = datetime(2019, 3, 1, 12, tzinfo=UTC)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_feed_row(
    arrival_no,
    order_id,
    product_id,
    quantity=1,
    *,
    day=DEFAULT_DATE,
    customer_id=1,
    minutes=0,
):
    received_at = NOON + timedelta(minutes=minutes)
    return (
        arrival_no,
        received_at,
        order_id,
        day,
        product_id,
        quantity,
        customer_id,
        None,
    )


def product_row(product_id, price="10.00", *, store_id=1, name=None):
    price = None if price is None else Decimal(price)
    return (
        product_id,
        name or f"Product {product_id}",
        price,
        1,
        "Glow",
        store_id,
        "North",
    )


def make_fact_row(
    order_id,
    product_id,
    day=DEFAULT_DATE,
    *,
    quantity=1,
    price="5.00",
    customer=(1, "Ada", "F"),
):
    product = ("Lamp", Decimal(price), 1, "Glow", 1, "North")
    return (
        order_id,
        day,
        product_id,
        *customer,
        quantity,
        *product,
        quantity * Decimal(price),
    )


def collect_sorted_rows(
    result: DataFrame | pa.Table, *column_names: str
) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [table[name].to_pylist() for name in column_names or table.column_names]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )


def count_scanned_rows(result: DataFrame) -> int:
    """Count the rows scanned before Spark's filters. Assumes a single source and no shuffles."""
    result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    floats_last = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [value is not None for value in row], [
        v for v in floats_last if v is not None
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
