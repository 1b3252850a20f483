"""Product recommendations using item-based collaborative filtering.

A product's score for a customer is its mean association rule confidence over the customer's
purchases, plus a weighted popularity term. Products unrelated to those purchases score on
popularity alone, so using the related products plus the most popular ones as candidates gives the
exact top N of the whole catalogue without a customer-product cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import absent_from
from tillhouse.operators.graph import both_ways
from tillhouse.operators.lookup import broadcast_if_small, prepare_lookup
from tillhouse.operators.ordered import with_global_row_number, top_n_per_group
from tillhouse.operators.overlap import find_overlapping_sets
from tillhouse.session import materialize, repartition_for_fanout

CUTOFF = date(2020, 7, 1)
NUM_RECOMMENDATIONS = 5

# Minimum shared buyers and Jaccard similarity for two products to count as related.
MIN_SHARED_BUYERS = 3
MIN_SIMILARITY = 0.1
# Smoothing term added to a product's buyer count to down-weight rules with low support.
PRIOR_BUYERS = 10
POPULARITY_WEIGHT = 0.25

ROWS_PER_TASK = 1_000_000
# Customers who purchased more products than this are salted into several parts to limit skew.
PRODUCTS_PER_PART = 1024

_PURCHASE_KEY = ["customer_id", "product_id"]
_CONFIDENCE_TYPE = "decimal(7,6)"


class Recommender:
    """Recommends ``count`` unpurchased products per customer from the sales in ``history_df``."""

    def __init__(self, history_df: DataFrame, count: int = NUM_RECOMMENDATIONS):
        self.count = count
        self.owned = materialize(history_df.select(*_PURCHASE_KEY).distinct())
        self.customers = materialize(
            self.owned.groupBy("customer_id").agg(F.count("*").alias("products_owned"))
        )
        buyer_counts_df = self.owned.groupBy("product_id").agg(
            F.count("*").alias("buyers")
        )
        self.chart = prepare_lookup(
            with_global_row_number(
                buyer_counts_df, [F.desc("buyers"), "product_id"], "rank"
            )
        )
        self.large_accounts = prepare_lookup(self.customers.filter(_parts() > 1))
        self.popular = materialize(self._most_popular_new())

    def suggestions(self) -> DataFrame:
        """Return each customer's top unpurchased products, with ``place`` and ``score``.

        Candidates are shuffled once, by salted customer key, with the columns needed for scoring.
        Purchases are included in that shuffle as rows with null ``buyers``, to filter them out.
        """
        rules_df = prepare_lookup(self._rules())
        related_df = self.owned.withColumnRenamed("product_id", "given").join(
            rules_df, "given"
        )
        candidates_df = (
            related_df.select(*_PURCHASE_KEY, "buyers", "confidence")
            .unionByName(
                self.popular.withColumn("confidence", F.lit(0).cast(_CONFIDENCE_TYPE))
            )
            .unionByName(self.owned, allowMissingColumns=True)
            .join(self.large_accounts, "customer_id", "left")
            .withColumn(
                "part", F.pmod(F.xxhash64("product_id"), F.coalesce(_parts(), F.lit(1)))
            )
            .drop("products_owned")
        )
        num_customers = self.customers.count()
        # Every rule exists in both directions, so summing buyers gives the join's row count.
        num_rule_matches = rules_df.agg(F.sum("buyers")).first()[0] or 0
        num_tasks = (
            num_rule_matches + self.owned.count() + num_customers * self.count
        ) // ROWS_PER_TASK
        salted_key = ["customer_id", "part"]
        salted_customers_df = self.customers.withColumn(
            "part", F.explode(F.sequence(F.lit(0), _parts() - 1))
        )
        popularity = F.col("buyers") / max(num_customers, 1)
        score = (
            F.col("confidence") / F.col("products_owned")
            + POPULARITY_WEIGHT * popularity
        )
        scored_df = (
            repartition_for_fanout(candidates_df, *salted_key, at_least=num_tasks)
            .groupBy(*salted_key, "product_id")
            .agg(
                F.sum("confidence").cast("double").alias("confidence"),
                F.max("buyers").alias("buyers"),
                F.bool_or(F.col("buyers").isNull()).alias("is_owned"),
            )
            .filter(~F.col("is_owned"))
            .join(
                repartition_for_fanout(
                    salted_customers_df, *salted_key, at_least=num_tasks
                ).hint("shuffle_hash"),
                salted_key,
            )
            .select(*_PURCHASE_KEY, score.alias("score"))
        )
        top_n_df = top_n_per_group(
            scored_df, ["customer_id"], [F.desc("score"), "product_id"], self.count
        )
        return top_n_df.select("customer_id", "place", "product_id", "score")

    def _rules(self) -> DataFrame:
        """Build ``given`` -> ``product_id`` association rules with smoothed confidence."""
        related_df = find_overlapping_sets(
            self.owned, "product_id", "customer_id", MIN_SHARED_BUYERS, MIN_SIMILARITY
        )
        is_first = F.col("node") < F.col("neighbour")
        antecedent_buyers = F.when(is_first, F.col("first_size")).otherwise(
            F.col("second_size")
        )
        # Use decimals so that scores do not depend on summation order.
        confidence = (F.col("shared") / (antecedent_buyers + PRIOR_BUYERS)).cast(
            _CONFIDENCE_TYPE
        )
        return both_ways(related_df, "shared", "first_size", "second_size").select(
            F.col("node").alias("given"),
            F.col("neighbour").alias("product_id"),
            (F.col("first_size") + F.col("second_size") - antecedent_buyers).alias(
                "buyers"
            ),
            confidence.alias("confidence"),
        )

    def _most_popular_new(self) -> DataFrame:
        """Return the most popular products that each customer has not purchased.

        These are the first gaps in the popularity ranks of the customer's purchases. Each is in the
        top ``count`` or within ``count`` ranks after a purchased product. Only large accounts can
        exhaust the head of the ranking, so only their purchases are joined to the tail.
        """
        in_head = F.col("rank") <= PRODUCTS_PER_PART + self.count
        head_df = F.broadcast(self.chart.filter(in_head))
        tail_df = self.chart.filter(~in_head)
        large_account_purchases_df = self.owned.join(
            self.large_accounts, "customer_id", "left_semi"
        )
        purchased_ranks_df = materialize(
            self.owned.join(head_df, "product_id")
            .unionByName(large_account_purchases_df.join(tail_df, "product_id"))
            .join(broadcast_if_small(self.customers), "customer_id")
            .filter(F.col("rank") <= F.col("products_owned") + self.count)
            .select("customer_id", "rank")
        )
        next_ranks = F.explode(
            F.sequence(F.col("rank") + 1, F.col("rank") + self.count)
        )
        candidate_ranks_df = (
            purchased_ranks_df.union(self.customers.select("customer_id", F.lit(0)))
            .select("customer_id", next_ranks.alias("rank"))
            .distinct()
        )
        gaps_df = absent_from(
            candidate_ranks_df, purchased_ranks_df, ["customer_id", "rank"]
        )
        first_gaps_df = top_n_per_group(gaps_df, ["customer_id"], ["rank"], self.count)
        return first_gaps_df.join(self.chart, "rank").select(*_PURCHASE_KEY, "buyers")


def _parts() -> Column:
    return F.ceil(F.col("products_owned") / PRODUCTS_PER_PART)


def count_hits(
    recommendations_df: DataFrame, baseline_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Count customers with a recommended purchase in ``holdout_df``, for model and baseline."""
    combined_df = recommendations_df.select(
        *_PURCHASE_KEY, F.lit(True).alias("by_model")
    ).union(baseline_df.select(*_PURCHASE_KEY, F.lit(False)))
    purchases_df = holdout_df.select(*_PURCHASE_KEY).distinct()
    hits_df = (
        combined_df.join(purchases_df, _PURCHASE_KEY)
        .select("customer_id", "by_model")
        .distinct()
    )
    return hits_df.agg(
        F.count_if("by_model").alias("model_hits"),
        F.count_if(~F.col("by_model")).alias("baseline_hits"),
    )
