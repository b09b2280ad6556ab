WITH counted(table_name, column_name, test_name, failures) AS (
    SELECT 'dim_customers', 'customer_key', 'unique',
        count(customer_key) - count(DISTINCT customer_key) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_key', 'not_null',
        count(*) - count(customer_key) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_id', 'unique',
        count(customer_id) - count(DISTINCT customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null',
        count(*) - count(customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_key', 'unique',
        count(product_key) - count(DISTINCT product_key) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_key', 'not_null',
        count(*) - count(product_key) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_id', 'unique',
        count(product_id) - count(DISTINCT product_id) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_id', 'not_null',
        count(*) - count(product_id) FROM dim_products
    UNION ALL SELECT 'dim_sellers', 'seller_key', 'unique',
        count(seller_key) - count(DISTINCT seller_key) FROM dim_sellers
    UNION ALL SELECT 'dim_sellers', 'seller_key', 'not_null',
        count(*) - count(seller_key) FROM dim_sellers
    UNION ALL SELECT 'dim_sellers', 'seller_id', 'unique',
        count(seller_id) - count(DISTINCT seller_id) FROM dim_sellers
    UNION ALL SELECT 'dim_sellers', 'seller_id', 'not_null',
        count(*) - count(seller_id) FROM dim_sellers
    UNION ALL SELECT 'dim_time', 'date_key', 'unique',
        count(date_key) - count(DISTINCT date_key) FROM dim_time
    UNION ALL SELECT 'dim_time', 'date_key', 'not_null',
        count(*) - count(date_key) FROM dim_time
    UNION ALL SELECT 'fact_orders', 'order_key', 'unique',
        count(order_key) - count(DISTINCT order_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_key', 'not_null',
        count(*) - count(order_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_id', 'unique',
        count(order_id) - count(DISTINCT order_id) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_id', 'not_null',
        count(*) - count(order_id) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', 'order_item_key', 'unique',
        count(order_item_key) - count(DISTINCT order_item_key) FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'order_item_key', 'not_null',
        count(*) - count(order_item_key) FROM fact_order_items
    UNION ALL SELECT 'dim_customers', 'customer_state', 'not_null',
        count(*) - count(customer_state) FROM dim_customers
    UNION ALL SELECT 'fact_orders', 'customer_key', 'not_null',
        count(*) - count(customer_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'customer_key', 'relationships',
        count(customer_key) FROM fact_orders ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'fact_orders', 'order_date_key', 'not_null',
        count(*) - count(order_date_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_date_key', 'relationships',
        count(order_date_key) FROM fact_orders ANTI JOIN dim_time ON order_date_key = date_key
    UNION ALL SELECT 'fact_order_items', 'order_key', 'not_null',
        count(*) - count(order_key) FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'order_key', 'relationships',
        count(order_key) FROM fact_order_items ANTI JOIN fact_orders USING (order_key)
    UNION ALL SELECT 'fact_order_items', 'customer_key', 'not_null',
        count(*) - count(customer_key) FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'customer_key', 'relationships',
        count(customer_key) FROM fact_order_items ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'fact_order_items', 'product_key', 'not_null',
        count(*) - count(product_key) FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'product_key', 'relationships',
        count(product_key) FROM fact_order_items ANTI JOIN dim_products USING (product_key)
    UNION ALL SELECT 'fact_order_items', 'seller_key', 'not_null',
        count(*) - count(seller_key) FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'seller_key', 'relationships',
        count(seller_key) FROM fact_order_items ANTI JOIN dim_sellers USING (seller_key)
    UNION ALL SELECT 'fact_order_items', 'order_date_key', 'not_null',
        count(*) - count(order_date_key) FROM fact_order_items
    UNION ALL SELECT 'fact_order_items', 'order_date_key', 'relationships',
        count(order_date_key) FROM fact_order_items ANTI JOIN dim_time ON order_date_key = date_key
    UNION ALL SELECT 'dim_customers', 'total_orders', 'between',
        count(*) FROM dim_customers WHERE total_orders < 0
    UNION ALL SELECT 'dim_customers', 'total_spent', 'between',
        count(*) FROM dim_customers WHERE total_spent < 0
    UNION ALL SELECT 'fact_orders', 'total_items', 'between',
        count(*) FROM fact_orders WHERE total_items < 0
    UNION ALL SELECT 'fact_orders', 'total_value', 'between',
        count(*) FROM fact_orders WHERE total_value < 0
    UNION ALL SELECT 'fact_order_items', 'price', 'between',
        count(*) FROM fact_order_items WHERE price < 0
    UNION ALL SELECT 'fact_order_items', 'total_item_value', 'between',
        count(*) FROM fact_order_items WHERE total_item_value < 0
    UNION ALL SELECT 'dim_products', 'avg_review_score', 'between',
        count(*) FROM dim_products WHERE avg_review_score NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'dim_time', 'day_of_week', 'between',
        count(*) FROM dim_time WHERE day_of_week NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'fact_orders', 'delivery_performance', 'accepted_values',
        count(*) FROM fact_orders WHERE delivery_performance NOT IN ('ON_TIME', 'LATE', 'PENDING')
)
SELECT *, if(failures > 0, 'warn', 'pass') AS status FROM counted
