"""As-of (point-in-time) join between events and versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_preceding_maxima


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    event_id: str,
    version_id: str,
) -> DataFrame:
    """Add an ``in_force`` struct with the latest version of each event's key as of its ``time``.

    A version with a null time is effective from the start, and ties on time go to the highest
    ``version_id``. ``in_force`` is null for an event that precedes all versions.

    Events and versions are unioned into one timeline rather than joined on the key, so a hot key
    costs the sum of their row counts instead of the product, and is spread over many tasks.
    """
    value_cols = [
        name for name in versions_df.columns if name not in (key, time, version_id)
    ]
    timeline_df = versions_df.select(
        key, time, F.struct(time, version_id, *value_cols).alias("_version")
    ).unionByName(events_df, allowMissingColumns=True)
    # Versions have a null event id, so they sort before events with the same time.
    order_by = [F.asc_nulls_first(time), F.asc_nulls_first(event_id)]
    return (
        with_preceding_maxima(
            timeline_df, {"in_force": F.col("_version")}, order_by, [key]
        )
        .filter(F.col(event_id).isNotNull())
        .select(*events_df.columns, "in_force")
    )
