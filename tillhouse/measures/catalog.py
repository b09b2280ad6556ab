"""Catalog of named report measures, the single source of truth for business metric definitions.

Revenue is what customers paid. Item revenue is the sum of item prices and is the only revenue that
can be grouped by product or seller. Shares and rates are fractions, even when named ``pct``.
"""

from tillhouse.measures.comparisons import (
    CUSTOMER_ATTRIBUTES,
    aggregate_over_months,
    cumulative_customer_share,
    during,
    growth,
    in_selected_period,
    median,
    sum_top_n,
    sum_top_customers,
    with_filter,
    ignore_attributes,
    aggregate_over_members,
    rank_among,
)
from tillhouse.measures.context import Between, Context
from tillhouse.measures.kinds import (
    Aggregate,
    ContextOverride,
    Measure,
    average,
    count,
    distinct_count,
    divide,
    formula,
    total,
)
from tillhouse.measures.periods import (
    MTD,
    PRIOR_MONTH,
    PRIOR_QUARTER,
    PRIOR_YEAR,
    QTD,
    YTD,
    Trailing,
)
from tillhouse.measures.star import FACT_DATE, get_table_attributes

ORDERS = "fact_orders"
ITEMS = "fact_order_items"
CLV = "customer_clv"
_MEAN_SQL = "double(sum({0})) / nullif(count({0}), 0)"

# ABC classification of customers, with upper bounds on cumulative revenue share for A and B.
ABC_CLASS_SQL = (
    "CASE WHEN {0} <= 0.80 THEN 'A - High Value' WHEN {0} <= 0.95 THEN 'B - Medium Value' "
    "ELSE 'C - Low Value' END"
)
ANOMALY_Z_SCORE_THRESHOLD = 2
# Report colors for an increase, a decrease, and zero or null.
_COLOR_SQL = (
    "CASE sign({0}) WHEN 1 THEN '#2ca02c' WHEN -1 THEN '#d62728' ELSE '#7f7f7f' END"
)


def _count_orders_with(column: str, value: str) -> Measure:
    return count(ORDERS, f"{column} = '{value}'")


def _sum_revenue_for_payment_method(method: str) -> Measure:
    """Sum revenue of orders paid with ``method``. Split payments count in full for each method."""
    return total(
        ORDERS, "payment_value", where=f"contains(lower(payment_type), '{method}')"
    )


def _filter_by_clv_threshold(context: Context) -> Context:
    return context.where("lifetime_value", Between(low=context.clv_threshold))


_revenue = total(ORDERS, "payment_value")
_orders = count(ORDERS)
_customers = distinct_count(ORDERS, "customer_key")
_product_value = total(ORDERS, "total_product_value")
_freight = total(ORDERS, "total_freight")
_order_items = total(ORDERS, "total_items")
_multi_item_orders = count(ORDERS, "total_items > 1")
_customer_base = count("dim_customers")

SALES_MEASURES = {
    "total_revenue": _revenue,
    "total_revenue_formatted": formula("'R$ ' || format_number({0}, 2)", _revenue),
    "revenue_per_order": divide(_revenue, _orders),
    "revenue_per_customer": divide(_revenue, _customers),
    "total_product_value": _product_value,
    "total_freight_cost": _freight,
    "total_profit_margin": total(ORDERS, "profit_margin"),
    "avg_profit_margin_pct": average(ORDERS, "profit_margin_pct"),
    "freight_as_pct_of_revenue": divide(_freight, _product_value),
    "total_orders": _orders,
    "total_order_items": _order_items,
    "average_order_value": divide(_revenue, _orders),
    "average_items_per_order": divide(_order_items, _orders),
    "multi_item_orders": _multi_item_orders,
    "cross_sell_rate": divide(_multi_item_orders, _orders),
    "avg_distinct_products_per_order": average(ORDERS, "distinct_products"),
    "active_customers": _customers,
    "total_customer_base": _customer_base,
}

_item_revenue = total(ITEMS, "price")
_items = count(ITEMS)
_sellers = distinct_count(ITEMS, "seller_key")
_priced_orders = distinct_count(ITEMS, "if(price IS NULL, NULL, order_key)")

PRODUCT_SELLER_MEASURES = {
    "total_products_sold": distinct_count(ITEMS, "product_key"),
    "item_revenue": _item_revenue,
    "item_freight": total(ITEMS, "freight_value"),
    "average_item_price": average(ITEMS, "price"),
    "average_basket_size": divide(_item_revenue, _priced_orders, default="NULL"),
    "top_category_revenue": sum_top_n(
        1, "category_name_english", _item_revenue, total(ITEMS, "total_item_value")
    ),
    "category_revenue_rank": rank_among("category_name_english", _item_revenue),
    "product_positive_review_rate": divide(
        total("dim_products", "positive_reviews"),
        total("dim_products", "total_reviews"),
    ),
    "active_sellers": _sellers,
    "revenue_per_seller": divide(_item_revenue, _sellers),
    "items_per_seller": divide(_items, _sellers),
    "seller_revenue": _item_revenue,
    "seller_avg_item_price": average(ITEMS, "price"),
    "seller_items_sold": _items,
    "top_seller_revenue": aggregate_over_members(
        "max({0})", _item_revenue, "seller_key"
    ),
}

_prior_year_revenue = during(_revenue, PRIOR_YEAR)
_daily_mean = aggregate_over_members(_MEAN_SQL, _revenue, FACT_DATE)
_monthly_mean = aggregate_over_months(_MEAN_SQL, _revenue)
_z_score = divide(
    formula("{0} - {1}", _revenue, _monthly_mean),
    aggregate_over_months("stddev_pop({0})", _revenue),
)
_anomaly = formula(f"if(abs({{0}}) > {ANOMALY_Z_SCORE_THRESHOLD}, {{0}}, 0)", _z_score)

TIME_MEASURES = {
    "revenue_mtd": during(_revenue, MTD),
    "revenue_qtd": during(_revenue, QTD),
    "revenue_ytd": during(_revenue, YTD),
    "orders_mtd": during(_orders, MTD),
    "orders_ytd": during(_orders, YTD),
    "revenue_previous_month": during(_revenue, PRIOR_MONTH),
    "revenue_previous_quarter": during(_revenue, PRIOR_QUARTER),
    "revenue_previous_year": _prior_year_revenue,
    "orders_previous_month": during(_orders, PRIOR_MONTH),
    "revenue_mom_growth_pct": growth(_revenue, PRIOR_MONTH),
    "revenue_yoy_growth_pct": growth(_revenue, PRIOR_YEAR),
    "orders_mom_growth_pct": growth(_orders, PRIOR_MONTH),
    "revenue_growth_color": formula(_COLOR_SQL, growth(_revenue, PRIOR_YEAR)),
    "revenue_7_day_ma": during(_daily_mean, Trailing(7)),
    "revenue_30_day_ma": during(_daily_mean, Trailing(30)),
    "selected_period_revenue": in_selected_period(_revenue),
    "selected_period_orders": in_selected_period(_orders),
    "revenue_same_month_last_year": _prior_year_revenue,
    "seasonality_index": divide(_revenue, _prior_year_revenue, default="NULL"),
    "monthly_revenue_average": _monthly_mean,
    "month_vs_average": formula("{0} - 1", divide(_revenue, _monthly_mean)),
    "revenue_z_score": _z_score,
    "is_anomaly": formula("if({0} != 0, 'Anomaly', 'Normal')", _anomaly),
    "anomaly_color": formula(_COLOR_SQL, _anomaly),
}

_on_time_orders = _count_orders_with("delivery_performance", "ON_TIME")
_late_orders = _count_orders_with("delivery_performance", "LATE")
_delivery_days = average(ORDERS, "delivery_days")
_delivery_gap = formula(
    "{0} - {1}", average(ORDERS, "estimated_delivery_days"), _delivery_days
)
_positive_review_orders = count(ORDERS, "avg_review_score >= 4")

OPERATIONS_MEASURES = {
    "on_time_orders": _on_time_orders,
    "late_orders": _late_orders,
    "pending_orders": _count_orders_with("delivery_performance", "PENDING"),
    "on_time_delivery_rate": divide(_on_time_orders, _orders),
    "late_delivery_rate": divide(_late_orders, _orders),
    "average_delivery_days": _delivery_days,
    "estimated_vs_actual_delivery_gap": _delivery_gap,
    "delivery_sla_met": formula(
        "if({0} < 0, 'SLA Breached', 'Within SLA')", _delivery_gap
    ),
    **{
        f"orders_{status}": _count_orders_with("order_status", status.upper())
        for status in ("delivered", "shipped", "canceled", "processing", "invoiced")
    },
    "cancellation_rate": divide(
        _count_orders_with("order_status", "CANCELED"), _orders
    ),
    "fulfillment_rate": divide(
        _count_orders_with("order_status", "DELIVERED"), _orders
    ),
    **{
        f"revenue_by_{method}": _sum_revenue_for_payment_method(method)
        for method in ("credit_card", "boleto", "debit_card", "voucher")
    },
    "pct_revenue_credit_card": divide(
        _sum_revenue_for_payment_method("credit_card"), _revenue
    ),
    "average_installments": average(ORDERS, "max_installments"),
    "average_review_score": average(ORDERS, "avg_review_score"),
    "avg_review_score": average(ORDERS, "avg_review_score"),
    "pct_5_star_reviews": divide(count(ORDERS, "avg_review_score >= 4.5"), _orders),
    "low_review_orders": count(ORDERS, "avg_review_score > 0 AND avg_review_score < 3"),
    "high_review_orders": _positive_review_orders,
    "review_satisfaction_rate": divide(_positive_review_orders, _orders),
}

_top_quintile_revenue = sum_top_customers(0.2, _revenue)
_top_states_revenue = sum_top_n(5, "customer_state", _revenue, _revenue)

CONCENTRATION_MEASURES = {
    "cumulative_revenue_pct": cumulative_customer_share(_revenue, among_selected=True),
    "abc_class": formula(
        ABC_CLASS_SQL, cumulative_customer_share(_revenue, among_selected=False)
    ),
    "top_20_pct_customers_revenue": _top_quintile_revenue,
    "top_20_pct_contribution": divide(
        _top_quintile_revenue, ignore_attributes(_revenue, *CUSTOMER_ATTRIBUTES)
    ),
    "state_revenue_rank": rank_among("customer_state", _revenue),
    "top_5_states_revenue": _top_states_revenue,
    "top_5_states_concentration": divide(
        _top_states_revenue, ignore_attributes(_revenue, "customer_state")
    ),
}

_mean_clv = average(CLV, "predicted_clv")
_clv_stddev = Aggregate(CLV, "stddev_pop(predicted_clv)")
_segment_revenue = with_filter(_revenue, "value_segment", Between())
_customers_above_threshold = ContextOverride(count(CLV), _filter_by_clv_threshold)

CUSTOMER_VALUE_MEASURES = {
    "average_clv": _mean_clv,
    "total_predicted_clv": total(CLV, "predicted_clv"),
    "median_clv": median(CLV, "predicted_clv"),
    "clv_standard_deviation": _clv_stddev,
    "clv_coefficient_of_variation": divide(_clv_stddev, _mean_clv),
    "champions_count": count(CLV, "segment_label = 'Champions'"),
    "loyal_count": count(CLV, "segment_label = 'Loyal'"),
    "potential_count": count(CLV, "segment_label = 'Potential'"),
    "at_risk_count": count(CLV, "segment_label = 'At Risk'"),
    "hibernating_count": count(CLV, "segment_label = 'Hibernating'"),
    "champions_avg_clv": with_filter(_mean_clv, "value_segment", "Champions"),
    "at_risk_avg_clv": with_filter(_mean_clv, "value_segment", "At Risk"),
    "segment_revenue_contribution": _segment_revenue,
    "segment_revenue_pct": divide(
        _segment_revenue, ignore_attributes(_revenue, *get_table_attributes(CLV))
    ),
    "average_r_score": average(CLV, "recency"),
    "average_f_score": average(CLV, "frequency"),
    "average_m_score": average(CLV, "monetary"),
    "average_purchase_regularity": average(CLV, "purchase_regularity"),
    "average_lifespan_days": average(CLV, "lifespan_days"),
    "customers_above_threshold": _customers_above_threshold,
    "pct_customers_above_threshold": divide(_customers_above_threshold, count(CLV)),
    "revenue_from_above_threshold": ContextOverride(_revenue, _filter_by_clv_threshold),
    "customer_first_purchase_month": Aggregate(
        "dim_customers", "left(string(min(first_order_date)), 7)"
    ),
    "cohort_size": _customer_base,
    "repeat_purchase_rate": divide(
        count("dim_customers", "total_orders > 1"), _customer_base
    ),
}

MODEL_MEASURES = {
    "behavioral_customers_scored": count("customer_segments"),
    "avg_freight_ratio": average("customer_segments", "freight_ratio"),
    "avg_installments_used": average("customer_segments", "avg_installments"),
    "behavioral_segment_revenue": with_filter(_revenue, "behavior_segment", Between()),
    "orders_scored_for_risk": count("delivery_risk"),
    **{
        f"{tier}_risk_orders": count(
            "delivery_risk", f"risk_tier = '{tier.upper()} RISK'"
        )
        for tier in ("high", "medium", "low")
    },
    "avg_delay_probability": average("delivery_risk", "delay_probability"),
    "actual_late_in_scored_set": count("delivery_risk", "is_late_actual = 1"),
    "sellers_scored": count("seller_segments"),
    "avg_seller_risk_score": average("seller_segments", "risk_score"),
    "avg_seller_delay_days": average("seller_segments", "avg_delivery_delay"),
    "avg_seller_cancel_rate": average("seller_segments", "cancellation_rate"),
    "high_risk_seller_revenue": with_filter(
        _item_revenue, "seller_segment", "High-Risk / Poor Quality"
    ),
    "total_models_run": count("model_registry"),
    "models_retained": count("model_registry", "status = 'RETAINED'"),
    "models_dropped": count("model_registry", "status = 'DROPPED'"),
}

MEASURES = {
    **SALES_MEASURES,
    **PRODUCT_SELLER_MEASURES,
    **TIME_MEASURES,
    **OPERATIONS_MEASURES,
    **CONCENTRATION_MEASURES,
    **CUSTOMER_VALUE_MEASURES,
    **MODEL_MEASURES,
}
