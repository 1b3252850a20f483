"""Data quality checks for the stored fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, revenue, total_sale


def audit_against_masters(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Report drift between the stored facts and the current master data, per order date.

    A day on which nearly every fact has the wrong customer indicates a faulty load, which a customer
    repair fixes. ``repricing_effect`` is the revenue change from restating at master data prices.
    """
    customer_attrs = F.struct("customer_name", "gender")
    price_lookup = products.select(
        "product_id", F.col("product_price").alias("master_price")
    )
    customer_lookup = customers.select(
        "customer_id", customer_attrs.alias("master_identity")
    )
    master_price = F.col("master_price")
    master_attrs = F.col("master_identity")
    is_miscalculated = total_sale() != F.col("total_sale")
    return (
        facts.join(price_lookup, "product_id", "left")
        .join(customer_lookup, "customer_id", "left")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_if(master_attrs.isNull()).alias("unknown_customer_facts"),
            F.count_if(master_attrs != customer_attrs).alias("wrong_customer_facts"),
            F.count_if(master_price.isNull()).alias("unpriced_facts"),
            F.count_if(master_price != F.col("product_price")).alias("repriced_facts"),
            F.count_if(F.isnull("total_sale") | is_miscalculated).alias(
                "miscalculated_facts"
            ),
            coalesce_zero(
                revenue(master_price * F.col("quantity") - F.col("total_sale"))
            ).alias("repricing_effect"),
        )
    )
