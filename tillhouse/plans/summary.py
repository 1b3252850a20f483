"""A materialized quarterly summary that is refreshed incrementally from new facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, revenue
from tillhouse.operators.dedup import absent_from
from tillhouse.schemas import INT, LINE_KEY, LONG, REVENUE, columns
from tillhouse.session import materialize
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.history import CompactedHistory

COUNTED_KEYS_SCHEMA = columns(order_id=LONG, product_id=LONG)
SUMMARY_SCHEMA = columns(
    store_id=LONG,
    year=INT,
    quarter=INT,
    revenue_before=REVENUE,
    revenue_added=REVENUE,
    revenue=REVENUE,
    fact_count=LONG,
)


class QuarterlySummary:
    """Revenue per store and quarter, including the amount added by the latest refresh.

    Each refresh has a batch id. It first records the keys of the facts it counts and then writes
    the summary, which commits the batch. A refresh that fails between the two writes is retried
    with the same batch id, so every fact is counted exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._counted = CompactedHistory(
            spark, f"{base_dir}/counted", COUNTED_KEYS_SCHEMA, LINE_KEY
        )
        self._summary = BatchLog(spark, f"{base_dir}/summary", SUMMARY_SCHEMA)

    def read(self) -> DataFrame:
        return self._summary.latest()

    def refresh(self, facts: DataFrame) -> None:
        """Update the summary with the rows of ``facts`` that no earlier refresh has counted."""
        batch_id = self._summary.next_batch()
        facts = materialize(
            facts.select(*LINE_KEY, "store_id", "order_date", "total_sale")
        )
        new_facts = absent_from(
            facts, self._counted.around(facts, before=batch_id), LINE_KEY
        )
        self._counted.write(batch_id, new_facts)
        group_cols = ["store_id", "year", "quarter"]
        increments = new_facts.select(
            "store_id",
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "total_sale",
            F.lit(1).alias("fact_count"),
        )
        merged = (
            self.read()
            .select(*group_cols, "revenue", "fact_count")
            .unionByName(increments, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                coalesce_zero(revenue("revenue")).alias("revenue_before"),
                coalesce_zero(revenue("total_sale")).alias("revenue_added"),
                F.sum("fact_count").alias("fact_count"),
            )
            .withColumn("revenue", F.col("revenue_before") + F.col("revenue_added"))
        )
        self._summary.write(batch_id, merged)
