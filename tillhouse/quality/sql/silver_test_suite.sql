WITH counted(table_name, column_name, test_name, failures) AS (
    SELECT 'silver_orders', 'order_id', 'unique',
        count(order_id) - count(DISTINCT order_id) FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'order_id', 'not_null',
        count(*) - count(order_id) FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'customer_id', 'not_null',
        count(*) - count(customer_id) FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'order_status', 'not_null',
        count(*) - count(order_status) FROM silver_orders
    UNION ALL SELECT 'silver_orders', 'order_purchase_timestamp', 'not_null',
        count(*) - count(order_purchase_timestamp) FROM silver_orders
    UNION ALL SELECT 'silver_customers', 'customer_id', 'unique',
        count(customer_id) - count(DISTINCT customer_id) FROM silver_customers
    UNION ALL SELECT 'silver_customers', 'customer_id', 'not_null',
        count(*) - count(customer_id) FROM silver_customers
    UNION ALL SELECT 'silver_customers', 'customer_unique_id', 'not_null',
        count(*) - count(customer_unique_id) FROM silver_customers
    UNION ALL SELECT 'silver_customers', 'customer_state', 'not_null',
        count(*) - count(customer_state) FROM silver_customers
    UNION ALL SELECT 'silver_order_items', 'order_item_key', 'unique',
        count(order_item_key) - count(DISTINCT order_item_key) FROM silver_order_items
    UNION ALL SELECT 'silver_order_items', 'order_item_key', 'not_null',
        count(*) - count(order_item_key) FROM silver_order_items
    UNION ALL SELECT 'silver_order_items', 'order_id', 'not_null',
        count(*) - count(order_id) FROM silver_order_items
    UNION ALL SELECT 'silver_order_items', 'product_id', 'not_null',
        count(*) - count(product_id) FROM silver_order_items
    UNION ALL SELECT 'silver_order_items', 'price', 'not_null',
        count(*) - count(price) FROM silver_order_items
    UNION ALL SELECT 'silver_payments', 'payment_key', 'unique',
        count(payment_key) - count(DISTINCT payment_key) FROM silver_payments
    UNION ALL SELECT 'silver_payments', 'payment_key', 'not_null',
        count(*) - count(payment_key) FROM silver_payments
    UNION ALL SELECT 'silver_payments', 'order_id', 'not_null',
        count(*) - count(order_id) FROM silver_payments
    UNION ALL SELECT 'silver_payments', 'payment_type', 'not_null',
        count(*) - count(payment_type) FROM silver_payments
    UNION ALL SELECT 'silver_payments', 'payment_value', 'not_null',
        count(*) - count(payment_value) FROM silver_payments
    UNION ALL SELECT 'silver_products', 'product_id', 'unique',
        count(product_id) - count(DISTINCT product_id) FROM silver_products
    UNION ALL SELECT 'silver_products', 'product_id', 'not_null',
        count(*) - count(product_id) FROM silver_products
    UNION ALL SELECT 'silver_reviews', 'review_id', 'unique',
        count(review_id) - count(DISTINCT review_id) FROM silver_reviews
    UNION ALL SELECT 'silver_reviews', 'review_id', 'not_null',
        count(*) - count(review_id) FROM silver_reviews
    UNION ALL SELECT 'silver_reviews', 'order_id', 'not_null',
        count(*) - count(order_id) FROM silver_reviews
    UNION ALL SELECT 'silver_reviews', 'review_score', 'not_null',
        count(*) - count(review_score) FROM silver_reviews
    UNION ALL SELECT 'silver_orders', 'customer_id', 'relationships',
        count(customer_id) FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'silver_order_items', 'order_id', 'relationships',
        count(order_id) FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'silver_order_items', 'price', 'between',
        count(*) FROM silver_order_items WHERE price NOT BETWEEN 0 AND 100000
    UNION ALL SELECT 'silver_orders', 'order_status', 'accepted_values',
        count(*) FROM silver_orders WHERE order_status NOT IN ('DELIVERED', 'SHIPPED', 'CANCELED',
            'UNAVAILABLE', 'INVOICED', 'PROCESSING', 'CREATED', 'APPROVED')
    UNION ALL SELECT 'silver_payments', 'payment_type', 'accepted_values',
        count(*) FROM silver_payments WHERE payment_type NOT IN
            ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
    UNION ALL SELECT 'silver_reviews', 'review_score', 'accepted_values',
        count(*) FROM silver_reviews WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'silver_orders', 'delivery_performance', 'accepted_values',
        count(*) FROM silver_orders WHERE delivery_performance NOT IN ('ON_TIME', 'LATE', 'PENDING')
    UNION ALL SELECT 'silver_products', 'weight_category', 'accepted_values',
        count(*) FROM silver_products WHERE weight_category NOT IN
            ('LIGHT', 'MEDIUM', 'HEAVY', 'VERY_HEAVY')
    UNION ALL SELECT 'silver_reviews', 'sentiment_category', 'accepted_values',
        count(*) FROM silver_reviews WHERE sentiment_category NOT IN
            ('POSITIVE', 'NEUTRAL', 'NEGATIVE')
)
SELECT *, if(failures > 0, 'warn', 'pass') AS status FROM counted
