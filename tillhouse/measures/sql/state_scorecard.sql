-- Orders without a customer count under the null state.
WITH o AS (
    SELECT fact_orders.*, customer_state, customer_id
    FROM fact_orders FULL JOIN dim_customers
        ON fact_orders.customer_key = dim_customers.customer_key
)
SELECT customer_state, ifnull(sum(payment_value), 0)::DECIMAL(18, 2) AS total_revenue,
    format('R$ {:,.2f}', total_revenue::DOUBLE) AS total_revenue_formatted,
    ifnull(avg(payment_value), 0) AS revenue_per_order,
    total_revenue::DOUBLE / greatest(count(DISTINCT customer_key), 1) AS revenue_per_customer,
    ifnull(sum(o.total_product_value), 0)::DECIMAL(18, 2) AS total_product_value,
    ifnull(sum(total_freight), 0)::DECIMAL(18, 2) AS total_freight_cost,
    ifnull(sum(profit_margin), 0)::DECIMAL(18, 2) AS total_profit_margin,
    avg(profit_margin_pct) AS avg_profit_margin_pct,
    ifnull(avg(total_freight) / nullif(avg(o.total_product_value), 0), 0)
        AS freight_as_pct_of_revenue,
    count(order_id) AS total_orders, ifnull(sum(total_items), 0)::BIGINT AS total_order_items,
    revenue_per_order AS average_order_value,
    ifnull(avg(total_items), 0) AS average_items_per_order,
    count(*) FILTER (total_items > 1) AS multi_item_orders,
    multi_item_orders / greatest(total_orders, 1) AS cross_sell_rate,
    avg(distinct_products) AS avg_distinct_products_per_order,
    count(DISTINCT customer_key) AS active_customers,
    count(DISTINCT customer_id) AS total_customer_base,
    count(*) FILTER (delivery_performance = 'ON_TIME') AS on_time_orders,
    count(*) FILTER (delivery_performance = 'LATE') AS late_orders,
    count(*) FILTER (delivery_performance = 'PENDING') AS pending_orders,
    on_time_orders / greatest(total_orders, 1) AS on_time_delivery_rate,
    late_orders / greatest(total_orders, 1) AS late_delivery_rate,
    avg(delivery_days) AS average_delivery_days,
    avg(estimated_delivery_days) - avg(delivery_days) AS estimated_vs_actual_delivery_gap,
    if(estimated_vs_actual_delivery_gap < 0, 'SLA Breached', 'Within SLA') AS delivery_sla_met,
    count(*) FILTER (order_status = 'DELIVERED') AS orders_delivered,
    count(*) FILTER (order_status = 'SHIPPED') AS orders_shipped,
    count(*) FILTER (order_status = 'CANCELED') AS orders_canceled,
    count(*) FILTER (order_status = 'PROCESSING') AS orders_processing,
    count(*) FILTER (order_status = 'INVOICED') AS orders_invoiced,
    orders_canceled / greatest(total_orders, 1) AS cancellation_rate,
    orders_delivered / greatest(total_orders, 1) AS fulfillment_rate,
    sum(if('credit_card' IN payment_type, payment_value, 0))::DECIMAL(18, 2)
        AS revenue_by_credit_card,
    sum(if('boleto' IN payment_type, payment_value, 0))::DECIMAL(18, 2) AS revenue_by_boleto,
    sum(if('debit_card' IN payment_type, payment_value, 0))::DECIMAL(18, 2)
        AS revenue_by_debit_card,
    sum(if('voucher' IN payment_type, payment_value, 0))::DECIMAL(18, 2) AS revenue_by_voucher,
    ifnull(revenue_by_credit_card::DOUBLE / nullif(total_revenue, 0), 0) AS pct_revenue_credit_card,
    avg(max_installments) AS average_installments,
    avg(o.avg_review_score) AS average_review_score, avg(o.avg_review_score) AS avg_review_score,
    ifnull(avg((o.avg_review_score >= 4.5)::INT), 0) AS pct_5_star_reviews,
    count(*) FILTER (o.avg_review_score > 0 AND o.avg_review_score < 3) AS low_review_orders,
    count(*) FILTER (o.avg_review_score >= 4) AS high_review_orders,
    high_review_orders / greatest(total_orders, 1) AS review_satisfaction_rate
FROM o
GROUP BY customer_state
