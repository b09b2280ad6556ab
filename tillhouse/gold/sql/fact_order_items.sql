SELECT order_item_key, order_id, md5(order_id) AS order_key,
    md5(ifnull(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
    md5(ifnull(product_id, '_dbt_utils_surrogate_key_null_')) AS product_key,
    md5(ifnull(seller_id, '_dbt_utils_surrogate_key_null_')) AS seller_key,
    order_purchase_date AS order_date_key, order_item_id, product_id, seller_id,
    price, freight_value, total_item_value
FROM silver_order_items LEFT JOIN silver_orders USING (order_id)
