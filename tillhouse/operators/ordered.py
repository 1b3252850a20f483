"""Distributed row numbering and running aggregates over data too large for one task.

A window function sends a whole group, or the whole table if there is no group, through one task.
These operators instead range-partition the data, process the partitions in parallel, and then apply
an offset from the preceding partitions. There is at most one offset row per partition, so the
offsets are safe to broadcast.

Range boundaries are sampled and would change on recomputation. The partitioned rows are therefore
checkpointed or pinned, so a retried task sees the same partition as its first attempt.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize, pin_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in a leading ``place`` column. Each task emits only its local top ``n``."""
    # Only the top rows are coalesced into one partition, where the row index gives the rank.
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark also applies a row number limit before the shuffle, so even a heavily skewed group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_global_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend a consecutive 1-based row number, sorting the rows within and across partitions.

    Partitions are counted and then sorted from the same shuffle output, without a second copy.
    Spark chooses the partition count unless ``num_partitions`` is given. Rows that tie on
    ``order_by`` may swap numbers between evaluations of the result.
    """
    ranges = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    partitioned = pin_partitions(ranges.withColumn("_slice", F.spark_partition_id()))
    partition_sizes = partitioned.groupBy(F.struct().alias("_group"), "_slice").agg(
        F.count("*").alias("_rows")
    )
    last_row_number = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets = partition_sizes.select(
        "_slice", (last_row_number - F.col("_rows") + 1).alias("_start")
    )
    local_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    return (
        partitioned.sortWithinPartitions(*order_by)
        .withColumn("_position", local_index)
        .join(F.broadcast(offsets), "_slice")
        .select((F.col("_start") + F.col("_position")).alias(output_col), *df.columns)
    )


def with_preceding_sums(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of each named expression over the group's preceding rows, or zero if there are none."""

    def add(offset: Column, local_sum: Column) -> Column:
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local_sum, F.lit(0))

    return _with_preceding_aggregates(df, value_exprs, order_by, group_cols, F.sum, add)


def with_preceding_maxima(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of each named expression over the group's preceding rows, or null if there are none.

    For a struct that starts with the sort columns, this is the most recent preceding value.
    """
    return _with_preceding_aggregates(
        df, value_exprs, order_by, group_cols, F.max, F.greatest
    )


def value_at_percentile(
    value_col: str, cumulative_count: Column, total_count: Column, percentile: int
) -> Column:
    """Return the value at rank ``ceil(total_count * percentile / 100)`` in a cumulative histogram."""
    return F.min(
        F.when(cumulative_count * 100 >= total_count * percentile, F.col(value_col))
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows. Group keys are packed into a struct for null-safe equality."""
    return df.repartitionByRange(*group_cols, *order_by).withColumns(
        {"_group": F.struct(*group_cols), "_slice": F.spark_partition_id()}
    )


def _with_preceding_aggregates(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    order_by: SortOrder,
    group_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy("_group").orderBy("_slice")
    preceding_in_partition = preceding.partitionBy("_group", "_slice").orderBy(
        *order_by
    )

    def build_columns(build_expr: Callable[[str, Column], Column]) -> list[Column]:
        return [
            build_expr(name, value).alias(name) for name, value in value_exprs.items()
        ]

    partitioned = materialize(_range_partition(df, group_cols, order_by))
    offset_cols = build_columns(
        lambda name, _: agg_func(F.col(name)).over(preceding_partitions)
    )
    # Only the first group in a partition can have started in an earlier partition.
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*build_columns(lambda _, value: agg_func(value)))
        .withColumn("_continues", F.count("*").over(preceding_partitions) > 0)
        .withColumn("_carried", F.struct(*offset_cols))
        .filter("_continues")
        .select("_group", "_slice", "_carried")
    )
    local_cols = build_columns(
        lambda _, value: agg_func(value).over(preceding_in_partition)
    )
    combined_cols = build_columns(
        lambda name, _: combine_func(F.col("_carried")[name], F.col(name))
    )
    return (
        partitioned.select("*", *local_cols)
        .join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .select(*df.columns, *combined_cols)
    )
