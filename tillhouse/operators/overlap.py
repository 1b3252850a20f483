"""Exact set similarity join using prefix filtering (Chaudhuri et al. 2006).

Each set is identified by an owner, such as a product, whose elements might be its orders or buyers.
Generating all owner pairs per element explodes on hot keys, such as a wholesale order or a walk-in
account that covers nearly every product. However, a set that requires an overlap of ``n`` can defer
its ``n - 1`` most frequent elements and still match every qualifying set on a rarer one. Candidate
pairs are generated from the rarer elements only (the prefix), and deferred elements are then looked
up for the few pairs that could still qualify.

The smaller set of a pair requires an even higher overlap, so its first shared element is among its
rarest, called its leading elements (Xiao et al. 2008). The rest are trailing elements, and two
owners are never paired on an element that is trailing for both.

Deferring as many elements as possible would leave every incidental co-occurrence to be verified, at
the cost of one lookup per deferred element. The full limit therefore applies only to hot elements,
and half of it to the rest. Nearly all pairs are then pruned by count alone, before any join.

Co-occurrences far outnumber the input rows. They are shuffled as id arrays keyed by the smaller set
of each pair, and are exploded into rows only in the task that counts them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillhouse.functions.money import as_ratio, reaches_share
from tillhouse.operators.lookup import broadcast_if_small, prepare_lookup
from tillhouse.operators.pairs import BLOCK_SIZE, pairs_within, partners_within
from tillhouse.schemas import INT, LONG
from tillhouse.session import materialize, pin_partitions, repartition_for_fanout

# For elements with at most this many owners, generating pairs is cheaper than a lookup.
RARE_ELEMENT_THRESHOLD = 16
# Elements with more owners than this are deferred whenever no qualifying pair would be lost.
HOT_ELEMENT_THRESHOLD = BLOCK_SIZE
PAIRS_PER_TASK = 1_000_000

_NO_DEFERRAL_SENTINEL = 2**62
_MAX_BYTE = 127


def find_overlapping_sets(
    memberships: DataFrame,
    owner_col: str,
    element_col: str,
    min_shared: int = 1,
    min_similarity: float = 0,
    min_size: int = 1,
) -> DataFrame:
    """Return owner pairs with at least ``min_shared`` shared elements and Jaccard similarity >= ``min_similarity``.

    ``memberships`` has one row per owner and element, and is read several times. Owners with fewer
    than ``min_size`` elements are excluded. The result contains ``first`` < ``second``, their
    overlap in ``shared``, and the set sizes ``first_size`` and ``second_size``.
    """
    memberships = memberships.select(
        F.col(owner_col).alias("owner"), F.col(element_col).alias("element")
    )
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("reach"))
    frequent_elements = prepare_lookup(
        frequencies.filter(F.col("reach") > RARE_ELEMENT_THRESHOLD)
    )
    memberships = pin_partitions(
        memberships.join(frequent_elements, "element", "left").fillna({"reach": 0})
    )

    min_overlap = F.greatest(
        F.lit(min_shared),
        _min_required_overlap(F.col("size"), min_similarity, min_size),
    )
    min_overlap_as_smaller = _min_required_overlap(
        F.col("size"), min_similarity, F.col("size")
    )
    profiles = _build_set_profiles(
        memberships, min_overlap, F.greatest(min_overlap, min_overlap_as_smaller)
    )
    profiles = prepare_lookup(
        profiles.filter(F.col("size") >= max(min_size, min_shared))
    )
    memberships = materialize(
        memberships.join(profiles, "owner").select(
            "owner",
            "element",
            "reach",
            F.struct("size", "owner", "trailing", "held").alias("profile"),
            (F.col("reach") < F.col("trailing_from")).alias("is_leading"),
            (F.col("reach") >= F.col("held_from")).alias("is_held"),
        )
    )

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("first_size") + F.col("second_size") - overlap
        return (overlap >= min_shared) & reaches_share(
            overlap, union_size, min_similarity
        )

    prefixes = memberships.filter(~F.col("is_held"))
    pair_counts = _find_candidate_pairs(
        prefixes, min_shared, min_similarity, _narrowest_id_type(profiles)
    )
    pair_bounds = _with_prospects(pair_counts, profiles)
    candidates = materialize(
        pair_bounds.filter(meets_thresholds(F.col("count") + F.col("possible")))
    )
    pair_cols = ["first", "second", "first_size", "second_size"]
    return (
        candidates.select(*pair_cols, "count")
        .union(
            _find_deferred_matches(candidates, memberships).select(*pair_cols, F.lit(1))
        )
        .groupBy(*pair_cols)
        .agg(F.sum("count").alias("shared"))
        .filter(meets_thresholds(F.col("shared")))
    )


def _min_required_overlap(
    size: Column, min_similarity: float, min_size: Column | int
) -> Column:
    """Return the overlap a set of ``size`` needs to reach ``min_similarity`` with its smallest possible partner."""
    numerator, denominator = as_ratio(min_similarity)
    subset_bound = size * numerator / denominator
    min_size_bound = (size + min_size) * numerator / (numerator + denominator)
    return F.ceil(F.greatest(subset_bound, min_size_bound))


def _narrowest_id_type(profiles: DataFrame) -> DataType:
    """Return the type used to shuffle owner ids, narrowing long to int if every id fits."""
    id_type = profiles.schema["owner"].dataType
    fits_int = (
        id_type == LONG
        and profiles.filter(F.col("owner").try_cast(INT).isNull()).isEmpty()
    )
    return INT if fits_int else id_type


def _find_candidate_pairs(
    prefixes: DataFrame, min_shared: int, min_similarity: float, id_type: DataType
) -> DataFrame:
    """Return the co-occurrence ``count`` of each pair that could qualify given its uncounted elements."""

    def min_cooccurrences(smaller: Column, larger: Column) -> Column:
        min_overlap = _min_required_overlap(
            smaller["size"], min_similarity, larger["size"]
        )
        max_uncounted = F.least(
            F.greatest(smaller["trailing"], larger["held"]),
            F.greatest(smaller["held"], larger["trailing"]),
        )
        min_count = F.greatest(min_overlap, F.lit(min_shared)) - max_uncounted
        # Capping is safe: a lower threshold only passes more pairs on to exact verification.
        return F.least(F.greatest(min_count, F.lit(1)), F.lit(_MAX_BYTE)).cast("byte")

    def build_partner_list(smaller: Column, partners: Column) -> Column:
        def pack_partners(eligible: Column) -> Column:
            return F.struct(
                smaller["owner"].alias("owner"),
                eligible["owner"].cast(ArrayType(id_type)).alias("partner"),
                F.transform(
                    eligible, lambda larger: min_cooccurrences(smaller, larger)
                ).alias("fewest"),
            )

        size_filtered = F.filter(
            partners,
            lambda larger: reaches_share(
                smaller["size"], larger["size"], min_similarity
            ),
        )
        # Wrap in a single-element array so the filter is evaluated once, not once per reference.
        return F.transform(F.array(size_filtered), pack_partners)[0]

    is_hot = F.col("reach") > HOT_ELEMENT_THRESHOLD
    is_leading = F.col("is_leading")
    num_tasks = _cooccurrence_upper_bound(prefixes) // PAIRS_PER_TASK
    partner_lists = partners_within(
        prefixes.filter(~is_hot),
        ["element"],
        "profile",
        build_partner_list,
        is_leading,
        num_tasks,
    )
    hot_pairs = pairs_within(
        prefixes.filter(is_hot), ["element"], "profile", active=is_leading
    )
    hot_partner_lists = hot_pairs.select(
        F.inline(F.array(build_partner_list(F.col("first"), F.array("second"))))
    )
    cooccurrences = partner_lists.union(hot_partner_lists).filter(F.size("partner") > 0)
    # A pair rarely occurs twice in one task, so map-side aggregation would only cause spills.
    return (
        repartition_for_fanout(cooccurrences, "owner", at_least=num_tasks)
        .select("owner", F.inline(F.arrays_zip("partner", "fewest")))
        .groupBy("owner", "partner", "fewest")
        .count()
        .filter("count >= fewest")
        .select(
            F.least("owner", "partner").alias("first"),
            F.greatest("owner", "partner").alias("second"),
            "count",
        )
    )


def _cooccurrence_upper_bound(prefixes: DataFrame) -> int:
    """Return an upper bound on co-occurrences, using actual counts for hot elements as most are deferred."""
    frequency = F.col("reach")
    leading_count = F.count_if("is_leading")
    hot_groups = prefixes.filter(frequency > HOT_ELEMENT_THRESHOLD).groupBy("element")
    hot_counts = hot_groups.agg(
        (leading_count * (F.count("*") - leading_count / 2)).alias("pairs")
    ).select("pairs")
    other_bounds = prefixes.filter(frequency <= HOT_ELEMENT_THRESHOLD).select(
        F.greatest(frequency, F.lit(RARE_ELEMENT_THRESHOLD)) / 2
    )
    return int(hot_counts.union(other_bounds).agg(F.sum("pairs")).first()[0] or 0)


def _find_deferred_matches(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per candidate pair and shared element not counted during candidate generation."""
    unverified = broadcast_if_small(candidates.filter(F.col("possible") > 0))
    trailing_elements = memberships.filter("NOT is_leading").selectExpr(
        "owner AS holder", "element", "reach"
    )
    frequent_elements = memberships.filter("reach > 0").select(
        F.col("owner").alias("partner"), "element"
    )
    uncounted = trailing_elements.join(unverified, "holder").filter(
        "reach >= uncounted_from"
    )
    return uncounted.join(frequent_elements, ["partner", "element"], "left_semi")


def _build_set_profiles(
    memberships: DataFrame, min_overlap: Column, min_overlap_as_smaller: Column
) -> DataFrame:
    """Compute each owner's set ``size``, its counts of frequent (``common``), ``trailing`` and
    deferred (``held``) elements, and the frequency (``reach``) cutoffs for the last two.

    The windows run over counts per frequency rather than elements, so they stay small for any owner.
    """
    owner_window = Window.partitionBy("owner")
    count, frequency = F.col("count"), F.col("reach")

    def build_suffix_aggs(required_overlap: Column, name: str) -> list[Column]:
        limit = F.when(frequency > HOT_ELEMENT_THRESHOLD, required_overlap).otherwise(
            required_overlap / 2
        )
        in_suffix = (frequency > 0) & (F.col("at_least_as_common") < limit)
        return [
            F.sum(F.when(in_suffix, count).otherwise(0)).alias(name),
            F.min(F.when(in_suffix, frequency).otherwise(_NO_DEFERRAL_SENTINEL)).alias(
                f"{name}_from"
            ),
        ]

    return (
        memberships.groupBy("owner", "reach")
        .count()
        .withColumn("size", F.sum(count).over(owner_window))
        .withColumn(
            "at_least_as_common",
            F.sum(count).over(owner_window.orderBy(frequency.desc())),
        )
        .groupBy("owner", "size")
        .agg(
            F.sum(F.when(frequency > 0, count).otherwise(0)).alias("common"),
            *build_suffix_aggs(min_overlap, "held"),
            *build_suffix_aggs(min_overlap_as_smaller, "trailing"),
        )
    )


def _with_prospects(met: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add an upper bound on each pair's uncounted overlap, and the owner whose elements to look up.

    Counting stopped at the frequency where elements become deferred for one owner or trailing for
    both. The owner that determines this cutoff is the ``holder``, and the other is the ``partner``.
    """

    def get_profiles(side: str) -> DataFrame:
        return profiles.select(
            F.col("owner").alias(side), F.struct("*").alias(f"of_{side}")
        )

    def build_cutoff(kind: str, holder: Column, partner: Column) -> Column:
        return F.struct(
            holder[f"{kind}_from"].alias("uncounted_from"),
            F.least(holder[kind], partner["common"]).alias("possible"),
            holder["owner"].alias("holder"),
            partner["owner"].alias("partner"),
        )

    first = F.col("of_first")
    second = F.col("of_second")
    trailing_cutoff = F.greatest(
        build_cutoff("trailing", first, second), build_cutoff("trailing", second, first)
    )
    min_cutoff = F.least(
        build_cutoff("held", first, second),
        build_cutoff("held", second, first),
        trailing_cutoff,
    )
    return (
        met.join(get_profiles("first"), "first")
        .join(get_profiles("second"), "second")
        .withColumn("stop", min_cutoff)
        .select(
            "first",
            "second",
            "count",
            first["size"].alias("first_size"),
            second["size"].alias("second_size"),
            "stop.*",
        )
    )
