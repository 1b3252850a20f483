"""Find near-duplicate sets with MinHash LSH banding (Broder 1997; Indyk and Motwani 1998).

This suits small sets over a small vocabulary, such as name trigrams. Every element becomes frequent
as such data grows, so a self-join on individual elements would approach a cross join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import reaches_share
from tillhouse.operators.pairs import pairs_within
from tillhouse.session import materialize, repartition_for_fanout

MISS_RATE = 0.003
MAX_BANDS = 32
MAX_HASHES_PER_BAND = 16


def find_similar_sets(
    df: DataFrame, id_col: str, set_col: str, min_similarity: float
) -> DataFrame:
    """Find id pairs, ``first`` < ``second``, with Jaccard ``similarity`` >= ``min_similarity``.

    ``set_col`` must be a sorted array of distinct elements. Similarities are exact, and identical
    sets are always found. The false negative rate is ``MISS_RATE`` at the threshold and much lower
    for more similar pairs. Identical sets are deduplicated before the search.
    """
    records_df = materialize(df.select(F.col(id_col).alias("owner"), set_col))
    sets_df = materialize(
        records_df.groupBy(set_col).agg(F.min("owner").alias("set_id"))
    )
    # Force sort-merge joins: Spark estimates sizes from the compressed source and would broadcast.
    id_mapping_df = materialize(
        records_df.join(sets_df.hint("merge"), set_col).select("set_id", "owner")
    )

    def prepare_join_side(side: str, source_df: DataFrame, column: str) -> DataFrame:
        return source_df.select("set_id", column).toDF(side, f"of_{side}").hint("merge")

    intersection_size = F.size(F.array_intersect("of_first", "of_second"))
    union_size = F.size("of_first") + F.size("of_second") - intersection_size
    similar_pairs_df = (
        _find_candidate_pairs(sets_df, set_col, min_similarity)
        .join(prepare_join_side("first", sets_df, set_col), "first")
        .join(prepare_join_side("second", sets_df, set_col), "second")
        .filter(reaches_share(intersection_size, union_size, min_similarity))
        .select("first", "second", (intersection_size / union_size).alias("similarity"))
        .join(prepare_join_side("first", id_mapping_df, "owner"), "first")
        .join(prepare_join_side("second", id_mapping_df, "owner"), "second")
        .select(
            F.least("of_first", "of_second").alias("first"),
            F.greatest("of_first", "of_second").alias("second"),
            "similarity",
        )
    )
    identical_pairs_df = pairs_within(id_mapping_df, ["set_id"], "owner").drop("set_id")
    return similar_pairs_df.unionByName(
        identical_pairs_df.withColumn("similarity", F.lit(1.0))
    )


def choose_lsh_bands(min_similarity: float) -> tuple[int, int]:
    """Return the most selective ``(bands, hashes per band)`` that satisfies ``MISS_RATE``."""
    if not 0 < min_similarity < 1:
        raise ValueError("min_similarity must lie strictly between 0 and 1")
    for hashes_per_band in range(MAX_HASHES_PER_BAND, 0, -1):
        num_bands = math.ceil(
            math.log(MISS_RATE) / math.log1p(-(min_similarity**hashes_per_band))
        )
        if num_bands <= MAX_BANDS:
            break
    return num_bands, hashes_per_band


def _find_candidate_pairs(
    sets_df: DataFrame, set_col: str, min_similarity: float
) -> DataFrame:
    """Find pairs of sets that share an LSH bucket and could reach ``min_similarity``.

    Random collisions grow quadratically with the input, so a bitmap filter prunes pairs before they
    are shuffled. Each element sets one of 128 bits, and each bit that differs between two sets
    implies an unshared element (Sandes et al. 2020). The filter adds no false negatives.
    """
    num_bands, hashes_per_band = choose_lsh_bands(min_similarity)
    min_hashes = [
        F.min(F.xxhash64("element", F.col("band") * hashes_per_band + i))
        for i in range(hashes_per_band)
    ]
    bitmap_words = [
        F.expr(
            f"bit_or(shiftleft(bigint(element {sign_check}), int(element & 63)))"
        ).alias(name)
        for name, sign_check in (("low", "< 0"), ("high", ">= 0"))
    ]
    sketch = F.struct("set_id", F.count("*").alias("size"), *bitmap_words)
    buckets_df = (
        repartition_for_fanout(sets_df, "set_id")
        .select("set_id", F.explode(set_col).alias("element"))
        .withColumn("element", F.xxhash64("element"))
        .withColumn("band", F.explode(F.lit(list(range(num_bands)))))
        .groupBy("set_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"), sketch.alias("sketch"))
        .select("bucket", "sketch")
    )
    total_size = F.col("first.size") + F.col("second.size")
    hamming_distance = F.expr(
        "bit_count(first.low ^ second.low) + bit_count(first.high ^ second.high)"
    )
    return (
        pairs_within(materialize(buckets_df), ["bucket"], "sketch")
        .filter(
            reaches_share(
                total_size - hamming_distance,
                total_size + hamming_distance,
                min_similarity,
            )
        )
        .selectExpr("first.set_id AS first", "second.set_id AS second")
        .distinct()
    )
