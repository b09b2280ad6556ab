"""Data quality test suites for the Silver and Gold tables."""

from tillhouse.quality.column_tests import (
    accepted_values,
    between,
    not_null,
    relationship,
    unique_key,
)

# Accepted values for each categorical column.
ORDER_STATUSES = (
    "DELIVERED",
    "SHIPPED",
    "CANCELED",
    "UNAVAILABLE",
    "INVOICED",
    "PROCESSING",
    "CREATED",
    "APPROVED",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
DELIVERY_RATINGS = ("ON_TIME", "LATE", "PENDING")
WEIGHT_CLASSES = ("LIGHT", "MEDIUM", "HEAVY", "VERY_HEAVY")
REVIEW_SCORES = (1, 2, 3, 4, 5)
SENTIMENTS = ("POSITIVE", "NEUTRAL", "NEGATIVE")

SILVER_SUITE = (
    *unique_key("silver_orders", "order_id"),
    *not_null(
        "silver_orders", "customer_id", "order_status", "order_purchase_timestamp"
    ),
    relationship("silver_orders", "customer_id", "silver_customers"),
    accepted_values("silver_orders", "order_status", ORDER_STATUSES),
    accepted_values("silver_orders", "delivery_performance", DELIVERY_RATINGS),
    *unique_key("silver_customers", "customer_id"),
    *not_null("silver_customers", "customer_unique_id", "customer_state"),
    *unique_key("silver_order_items", "order_item_key"),
    *not_null("silver_order_items", "order_id", "product_id", "price"),
    relationship("silver_order_items", "order_id", "silver_orders"),
    between("silver_order_items", "price", 0, 100_000),
    *unique_key("silver_payments", "payment_key"),
    *not_null("silver_payments", "order_id", "payment_type", "payment_value"),
    accepted_values("silver_payments", "payment_type", PAYMENT_TYPES),
    *unique_key("silver_products", "product_id"),
    accepted_values("silver_products", "weight_category", WEIGHT_CLASSES),
    *unique_key("silver_reviews", "review_id"),
    *not_null("silver_reviews", "order_id", "review_score"),
    accepted_values("silver_reviews", "review_score", REVIEW_SCORES),
    accepted_values("silver_reviews", "sentiment_category", SENTIMENTS),
)

GOLD_SUITE = (
    *unique_key("dim_customers", "customer_key", "customer_id"),
    *not_null("dim_customers", "customer_state"),
    between("dim_customers", "total_orders", 0),
    between("dim_customers", "total_spent", 0),
    *unique_key("dim_products", "product_key", "product_id"),
    between("dim_products", "avg_review_score", 0, 5),
    *unique_key("dim_sellers", "seller_key", "seller_id"),
    *unique_key("dim_time", "date_key"),
    between("dim_time", "day_of_week", 0, 6),
    *unique_key("fact_orders", "order_key", "order_id"),
    *not_null("fact_orders", "customer_key", "order_date_key"),
    relationship("fact_orders", "customer_key", "dim_customers"),
    relationship("fact_orders", "order_date_key", "dim_time", "date_key"),
    between("fact_orders", "total_items", 0),
    between("fact_orders", "total_value", 0),
    accepted_values("fact_orders", "delivery_performance", DELIVERY_RATINGS),
    *unique_key("fact_order_items", "order_item_key"),
    *not_null(
        "fact_order_items", "order_key", "customer_key", "product_key", "seller_key"
    ),
    *not_null("fact_order_items", "order_date_key"),
    relationship("fact_order_items", "order_key", "fact_orders"),
    relationship("fact_order_items", "customer_key", "dim_customers"),
    relationship("fact_order_items", "product_key", "dim_products"),
    relationship("fact_order_items", "seller_key", "dim_sellers"),
    relationship("fact_order_items", "order_date_key", "dim_time", "date_key"),
    between("fact_order_items", "price", 0),
    between("fact_order_items", "total_item_value", 0),
)
