"""Rankings of states, categories, products and sellers.

Unpartitioned ranking windows run on one row per state or category. Product and seller rankings
use top-k selection to avoid a full sort.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_mean, money_sum, ratio
from tillhouse.measures.api import summarize
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_top_n
from tillhouse.reports.lookups import with_category, with_customer

CATEGORY = "category_name_english"


def _dense_rank(measure: str) -> Column:
    return F.dense_rank().over(Window.orderBy(F.desc(measure)))


def _compute_state_totals(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return summarize(
        with_customer(orders, dim_customers, "customer_state"),
        ["customer_state"],
        order_count="total_orders",
        revenue="total_revenue",
        item_value=F.sum("total_value"),
    )


def rank_states(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Rank customer states by revenue and compute the top-five revenue share, including ties."""
    global_window = Window.partitionBy()
    top_revenue = F.sum(F.when(F.col("in_top_5"), F.col("revenue"))).over(global_window)
    return (
        _compute_state_totals(fact_orders, dim_customers)
        .withColumn("revenue_rank", _dense_rank("revenue"))
        .withColumn("in_top_5", F.rank().over(Window.orderBy(F.desc("revenue"))) <= 5)
        .withColumn(
            "top_5_concentration",
            ratio(top_revenue, F.sum("revenue").over(global_window)),
        )
    )


def get_top_states(
    orders: DataFrame, dim_customers: DataFrame, by: str = "revenue", count: int = 10
) -> DataFrame:
    """Return the top states by ``revenue`` (paid), ``item_value`` (billed) or ``order_count``."""
    sort_order = [F.desc(by), F.asc_nulls_last("customer_state")]
    return get_top_n(_compute_state_totals(orders, dim_customers), count, sort_order)


def get_top_states_by_order_value(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    order_threshold: int = 100,
    count: int = 10,
) -> DataFrame:
    """Return the top states by average delivered order value.

    Only states with more than ``order_threshold`` delivered orders are included.
    """
    state_columns = ["customer_state", "customer_state_name"]
    state_metrics = summarize(
        with_customer(
            fact_orders.where("order_status = 'DELIVERED'"),
            dim_customers,
            *state_columns
        ),
        state_columns,
        avg_order_value=money_mean("payment_value"),
        total_orders="total_orders",
    ).where(F.col("total_orders") > order_threshold)
    return get_top_n(
        state_metrics,
        count,
        [F.desc("avg_order_value"), F.asc_nulls_last("customer_state")],
    )


def rank_categories(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Rank categories by item revenue and by estimated revenue (quantity sold * average price)."""
    product_sales = fact_order_items.groupBy("product_key").agg(
        F.count("*").alias("items"),
        F.sum("price").alias("prices"),
        F.sum("total_item_value").alias("values"),
    )
    return summarize(
        dim_products.join(product_sales, "product_key", "left"),
        [CATEGORY],
        items_sold=F.zeroifnull(F.sum("items")),
        item_revenue=money_sum("prices"),
        item_total_value=money_sum("values"),
        total_sold_quantity=F.sum("total_sold_quantity"),
        estimated_revenue=F.sum(F.col("total_sold_quantity") * F.col("avg_price")),
        positive_review_rate="product_positive_review_rate",
    ).select(
        "*",
        _dense_rank("item_revenue").alias("revenue_rank"),
        _dense_rank("estimated_revenue").alias("estimated_rank"),
    )


def get_top_products(dim_products: DataFrame, count: int = 8) -> DataFrame:
    """Return the top products by quantity sold, without aggregating by category."""
    products = dim_products.select(
        "product_id", CATEGORY, "total_sold_quantity", "units_sold"
    )
    return get_top_n(
        products, count, [F.desc("total_sold_quantity"), F.asc("product_id")]
    )


def top_sellers(dim_sellers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top sellers by item revenue."""
    sellers = dim_sellers.select(
        "seller_id",
        "seller_city",
        "seller_state_name",
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "avg_item_price",
    )
    return get_top_n(sellers, count, [F.desc("total_revenue"), F.asc("seller_id")])


def _filter_by_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to one year using a date range, which allows file skipping, unlike ``year(...)``."""
    return df.where(
        F.col("order_date_key").between(date(year, 1, 1), date(year, 12, 31))
    )


def _revenue_sort_order(*extra_keys: str) -> list[Column]:
    tiebreakers = ("month", "customer_state", *extra_keys)
    return [F.desc("revenue"), *map(F.asc_nulls_last, tiebreakers)]


def _get_top_combinations(combinations: DataFrame, count: int) -> DataFrame:
    return get_top_n(combinations, count, _revenue_sort_order(CATEGORY)).select(
        "list_rank",
        F.monthname("month").alias("month_name"),
        "customer_state",
        CATEGORY,
        "order_count",
        "revenue",
        "avg_score",
    )


def _get_orders_with_state(
    fact_orders: DataFrame, dim_customers: DataFrame, year: int
) -> DataFrame:
    return with_customer(
        _filter_by_year(fact_orders, year), dim_customers, "customer_state"
    ).select(
        "order_id",
        F.trunc("order_date_key", "month").alias("month"),
        "customer_state",
        "payment_value",
        "avg_review_score",
    )


def get_top_sold_combinations(
    fact_order_items: DataFrame,
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    year: int,
    count: int = 50,
) -> DataFrame:
    """Return the year's top (month, state, category) combinations by item revenue."""
    order_category_totals = (
        with_category(_filter_by_year(fact_order_items, year), dim_products)
        .groupBy("order_id", CATEGORY)
        .agg(money_sum("price").alias("price"))
    )
    combinations = summarize(
        join_lookup(
            order_category_totals,
            _get_orders_with_state(fact_orders, dim_customers, year),
            "order_id",
        ),
        ["month", "customer_state", CATEGORY],
        order_count=F.count("*"),
        revenue=F.sum("price"),
        avg_score=money_mean("avg_review_score"),
    )
    return _get_top_combinations(combinations, count)


def get_top_catalogue_combinations(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    year: int,
    count: int = 50,
) -> DataFrame:
    """Return the year's top (month, state, category) combinations of an order-product cross join.

    The cross join is never materialized: a combination's revenue is its (month, state) revenue
    times the category's product count. This preserves the ranking within each category, so only
    the top ``count`` (month, state) pairs can qualify. The number of categories is bounded by the
    translation table.
    """
    month_state_metrics = summarize(
        _get_orders_with_state(fact_orders, dim_customers, year),
        ["month", "customer_state"],
        order_count="total_orders",
        revenue="total_revenue",
        avg_score=money_mean("avg_review_score"),
    )
    category_counts = (
        dim_products.groupBy(CATEGORY).count().agg(F.collect_list(F.struct("*")))
    )
    combinations = (
        month_state_metrics.orderBy(*_revenue_sort_order())
        .limit(count)
        .withColumn("categories", category_counts.scalar())
        .select(*month_state_metrics.columns, F.inline("categories"))
        .withColumn(
            "revenue", (F.col("revenue") * F.col("count")).cast("decimal(30,2)")
        )
    )
    return _get_top_combinations(combinations, count)
