SELECT row_number() OVER (ORDER BY total_sold_quantity DESC, product_id)::INT AS list_rank,
    product_id, category_name_english, total_sold_quantity, units_sold
FROM dim_products
QUALIFY list_rank <= 8
