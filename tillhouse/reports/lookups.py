"""Dimension lookups for fact tables, which may be heavily skewed on a customer or product key."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import join_lookup


def with_customer(
    facts: DataFrame, dim_customers: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add customer attributes to each row. Unmatched rows are dropped unless ``how="left"``."""
    lookup = dim_customers.select("customer_key", *attributes)
    return join_lookup(facts, lookup, "customer_key", how)


def with_category(facts: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Add each item's English category name. Items with no matching product are dropped."""
    lookup = dim_products.select("product_key", "category_name_english")
    return join_lookup(facts, lookup, "product_key")
