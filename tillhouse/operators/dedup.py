"""Deduplicate rows by key.

Duplicates are combined map-side, so even a heavily duplicated key shuffles only one row per task,
and unused columns are pruned from the scan. An aggregation shuffles the ordering value once per
column, so callers that need the ``whole`` row use a ranking instead, which shuffles it once.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.lookup import BYTES_PER_VALUE, fits_broadcast, is_known_small
from tillhouse.operators.ordered import top_n_per_group

MAX_RANGES = 16
_MAX_CELLS = 4096


class ColumnExtent(NamedTuple):
    """A row count and the closed ranges that cover a column's values."""

    rows: int
    ranges: list[tuple]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_col: str, whole: bool = False
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key. Ties must be exact duplicates."""
    if whole:
        return top_n_per_group(rows, key, [F.asc_nulls_last(order_col)], 1).drop(
            "place"
        )
    return _deduplicate_by_key(rows, key, order_col, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_col: str, whole: bool = False
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key. Ties must be exact duplicates."""
    if whole:
        return top_n_per_group(rows, key, [F.desc_nulls_last(order_col)], 1).drop(
            "place"
        )
    return _deduplicate_by_key(rows, key, order_col, F.max_by)


def absent_from(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``stored`` on ``key``. Only the key columns of ``stored`` are read."""
    return rows.join(stored.select(*key), list(key), "left_anti").select(*rows.columns)


def filter_new_rows(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply :func:`absent_from` with key range pruning. ``rows`` should be cheap to rescan.

    Only rows in key ranges common to both inputs are shuffled. A small batch is joined in full,
    which is cheaper than scanning ``stored`` again to split the batch by range.
    """
    stored = stored.select(*key)
    if is_known_small(stored):
        return absent_from(rows, stored, key)
    extent = compute_extent(rows, key[0])
    pruned_keys_df = prune_by_key_ranges(stored, rows, key[0], extent)
    if fits_broadcast(rows.sparkSession, extent.rows * BYTES_PER_VALUE):
        return absent_from(rows, pruned_keys_df, key)
    overlapping_df, new_df = split_by_ranges(
        rows, pruned_keys_df, key[0], within=extent.ranges
    )
    return new_df.union(absent_from(overlapping_df, pruned_keys_df, key))


def split_by_ranges(
    rows: DataFrame,
    stored: DataFrame,
    column: str,
    within: Sequence[tuple] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those inside the ranges of ``stored`` and the rest, which cannot match.

    If ``stored`` is known to lie ``within`` some ranges, their width sets the bucket size without
    an extra scan.
    """
    bucket_bits = None
    if within is not None and _is_integral(stored, column):
        bucket_bits = (
            sum(high - low + 1 for low, high in within) // _MAX_CELLS
        ).bit_length()
    in_range = overlaps(
        F.col(column),
        F.col(column),
        compute_covering_ranges(stored, column, bucket_bits),
    )
    return rows.filter(in_range), rows.filter(~F.coalesce(in_range, F.lit(False)))


def prune_by_key_ranges(
    stored: DataFrame,
    incoming_df: DataFrame,
    column: str,
    extent: ColumnExtent | None = None,
) -> DataFrame:
    """Prune ``stored`` to the rows that could match ``incoming_df`` on one key column.

    Order ids increase over time, so filtering on a batch's key ranges lets the Parquet scan skip
    most of the history, even with a few late-arriving orders. Pass the incoming ``extent`` if known.
    """
    if is_known_small(stored):
        return stored
    count, ranges = extent or compute_extent(incoming_df, column)
    in_range_df = stored.filter(overlaps(F.col(column), F.col(column), ranges))
    return prune_by_key_values(in_range_df, incoming_df, column, count)


def prune_by_key_values(
    stored: DataFrame, incoming_df: DataFrame, column: str, count: int
) -> DataFrame:
    """Prefilter ``stored`` with a semi-join if the ``count`` incoming values fit a broadcast."""
    if fits_broadcast(stored.sparkSession, count * BYTES_PER_VALUE):
        return stored.join(F.broadcast(incoming_df.select(column)), column, "left_semi")
    return stored


def compute_extent(rows: DataFrame, column: str) -> ColumnExtent:
    """Return the row count along with the ranges from :func:`compute_covering_ranges`."""
    count, bucket_bits = _count_and_cell_bits(rows, column)
    return ColumnExtent(
        count, compute_covering_ranges(rows, column, bucket_bits) if count else []
    )


def compute_covering_ranges(
    rows: DataFrame, column: str, bucket_bits: int | None = None
) -> list[tuple]:
    """Return at most ``MAX_RANGES`` closed ranges that cover a column's non-null values.

    Integers are grouped into buckets of width ``2 ** bucket_bits``, by default the narrowest that
    fits ``_MAX_CELLS``, and split at the widest gaps between buckets. Other types get one range.
    """
    non_null_df = rows.filter(F.col(column).isNotNull())
    if not _is_integral(rows, column):
        return [tuple(non_null_df.agg(F.min(column), F.max(column)).first())]
    if bucket_bits is None:
        _, bucket_bits = _count_and_cell_bits(non_null_df, column)
    bounds_df = non_null_df.groupBy(F.shiftright(column, bucket_bits)).agg(
        F.min(column), F.max(column)
    )
    buckets = sorted((low, high) for _, low, high in bounds_df.collect())
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
    return [
        (buckets[start][0], buckets[end - 1][1])
        for start, end in pairwise(split_points)
    ]


def overlaps(low: Column, high: Column, ranges: Sequence[tuple]) -> Column:
    """Check whether the closed range from ``low`` to ``high`` overlaps any of ``ranges``."""
    return reduce(
        or_, ((high >= start) & (low <= end) for start, end in ranges), F.lit(False)
    )


def _count_and_cell_bits(rows: DataFrame, column: str) -> tuple[int, int | None]:
    """Return the row count and, for integers, the smallest bit shift that fits ``_MAX_CELLS``."""
    shifts = range(0, 64, 8) if _is_integral(rows, column) else ()
    count_exprs = (
        F.approx_count_distinct(F.shiftright(column, bits), 0.2) for bits in shifts
    )
    count, *bucket_counts = rows.agg(F.count("*"), *count_exprs).first()
    valid_shifts = (
        bits
        for bits, num_buckets in zip(shifts, bucket_counts, strict=True)
        if num_buckets <= _MAX_CELLS
    )
    return count, next(valid_shifts, None)


def _is_integral(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, IntegralType)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_col).alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).select(*rows.columns)
