-- The orders whose customer is in the dimension.
SELECT fact_orders.*, customer_unique_id, customer_city, customer_state, customer_state_name
FROM fact_orders JOIN dim_customers USING (customer_key)
