"""Row-level change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import split_by_ranges
from tillhouse.operators.lookup import is_known_small


def classify_changes(
    after_df: DataFrame,
    before_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add an ``outcome`` column to ``after_df``: ``inserted``, ``updated`` or ``unchanged``.

    Only ``compare_cols`` are compared, using null-safe equality. Both inputs may be scanned several
    times, so that only rows whose key might already exist are shuffled.
    """
    values = F.struct(*compare_cols)
    outcome = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") != values, "updated")
        .otherwise("unchanged")
    )
    before_values_df = before_df.select(*key, values.alias("_before"))

    def with_outcome(df: DataFrame) -> DataFrame:
        joined_df = df.join(before_values_df, list(key), "left")
        return joined_df.select(*after_df.columns, outcome.alias("outcome"))

    if is_known_small(before_values_df):
        return with_outcome(after_df)
    overlapping_df, new_df = split_by_ranges(after_df, before_df, key[0])
    return with_outcome(overlapping_df).union(new_df.select("*", F.lit("inserted")))
