"""Helpers for fuzzy matching of manually entered product and supplier names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing each run of ASCII whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the sorted, distinct character trigrams (three code points each)."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
    )
