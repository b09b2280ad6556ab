"""Monthly revenue, order and basket KPIs, and order amounts formatted for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.numbers import (
    currency_text,
    mean,
    money,
    money_per,
    money_sum,
    ratio,
    to_cents,
    to_usd,
)
from tillhouse.measures.api import summarize
from tillhouse.operators.periods import ensure_overall_row, explode_month_and_overall


def _aggregate_by_month(fact_orders: DataFrame, **measures: str) -> DataFrame:
    orders = explode_month_and_overall(fact_orders, "order_date_key")
    return ensure_overall_row(summarize(orders, ["period"], **measures))


def compute_order_kpis(fact_orders: DataFrame) -> DataFrame:
    """Compute the core order KPIs by purchase month and overall (``ALL``)."""
    return _aggregate_by_month(
        fact_orders,
        total_orders="total_orders",
        active_customers="active_customers",
        total_revenue="total_revenue",
        total_product_value="total_product_value",
        total_freight="total_freight_cost",
        total_profit_margin="total_profit_margin",
        total_items="total_order_items",
        avg_order_value="average_order_value",
        revenue_per_customer="revenue_per_customer",
        items_per_order="average_items_per_order",
        freight_share="freight_as_pct_of_revenue",
        avg_profit_margin_pct="avg_profit_margin_pct",
        avg_review_score="avg_review_score",
        avg_distinct_products="avg_distinct_products_per_order",
        five_star_share="pct_5_star_reviews",
        cross_sell_rate="cross_sell_rate",
    )


def compute_revenue_by_payment_method(fact_orders: DataFrame) -> DataFrame:
    """Compute revenue by payment method. Split-payment orders count in full under each method."""
    return _aggregate_by_month(
        fact_orders,
        total_revenue="total_revenue",
        credit_card_revenue="revenue_by_credit_card",
        boleto_revenue="revenue_by_boleto",
        debit_card_revenue="revenue_by_debit_card",
        voucher_revenue="revenue_by_voucher",
        credit_card_share="pct_revenue_credit_card",
        avg_installments="average_installments",
    )


def compute_item_kpis(fact_order_items: DataFrame) -> DataFrame:
    """Compute product, seller and basket KPIs by month and overall (``ALL``).

    Grouping sets aggregate items by product, by seller and by order in one pass. Each KPI is
    then a count, sum, mean or maximum over one of those three sets.
    """
    grouping_keys = ["product_key", "seller_key", "order_id"]
    totals = (
        explode_month_and_overall(fact_order_items, "order_date_key")
        .groupingSets(
            [["period", key] for key in grouping_keys], "period", *grouping_keys
        )
        .agg(
            F.count("*").alias("items"),
            F.count("price").alias("priced_items"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )
    item_count, priced_item_count, revenue, freight = (
        F.when(F.col("seller_key").isNotNull(), F.col(name))
        for name in ("items", "priced_items", "revenue", "freight")
    )
    seller_count = F.count("seller_key")
    basket_value = F.when(F.col("order_id").isNotNull(), F.col("revenue"))
    return ensure_overall_row(
        totals.groupBy("period").agg(
            F.sum(item_count).alias("items_sold"),
            F.count("product_key").alias("products_sold"),
            seller_count.alias("active_sellers"),
            money_sum(revenue).alias("item_revenue"),
            money_sum(freight).alias("item_freight"),
            ratio(F.sum(revenue), F.sum(priced_item_count)).alias("avg_item_price"),
            ratio(F.sum(revenue), seller_count).alias("revenue_per_seller"),
            ratio(F.sum(item_count), seller_count).alias("items_per_seller"),
            mean(basket_value).alias("avg_basket_size"),
            money(F.max(revenue)).alias("top_seller_revenue"),
        )
    )


def summarize_delivered_by_period(
    fact_orders: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Aggregate delivered orders and revenue by month and by quarter, omitting empty periods."""
    daily_totals = summarize(
        fact_orders.where("order_status = 'DELIVERED'"),
        [F.col("order_date_key").alias("date_key")],
        order_count="total_orders",
        revenue="total_revenue",
        item_value=F.sum("total_value"),
    )
    periods = F.stack(
        F.lit(2),
        *(F.lit("month"), "month_number", "month_name"),
        *(F.lit("quarter"), "quarter_number", "quarter_name"),
    ).alias("grain", "period_number", "period_name")
    return summarize(
        daily_totals.join(dim_time, "date_key").select("*", periods),
        ["grain", "year_number", "period_number", "period_name"],
        order_count=F.sum("order_count"),
        revenue=F.sum("revenue"),
        item_value=F.sum("item_value"),
        avg_order_value=money_per(F.sum("revenue"), F.sum("order_count")),
    )


def convert_payment_amounts(fact_orders: DataFrame) -> DataFrame:
    """Return each order's payment in cents, USD and text, with USD freight and purchase month."""
    return fact_orders.select(
        "order_id",
        to_cents("payment_value").alias("payment_cents"),
        to_usd("payment_value").alias("payment_usd"),
        to_usd("total_freight").alias("freight_usd"),
        currency_text("payment_value").alias("payment_text"),
        month_label("order_date_key").alias("purchase_month"),
    )
