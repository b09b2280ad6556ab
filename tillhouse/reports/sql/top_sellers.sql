SELECT row_number() OVER (ORDER BY total_revenue DESC, seller_id)::INT AS list_rank, seller_id,
    seller_city, seller_state_name, total_orders, total_items_sold, total_revenue, avg_item_price
FROM dim_sellers
QUALIFY list_rank <= 10
