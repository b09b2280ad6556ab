SELECT order_id, (payment_value * 100)::BIGINT AS payment_cents,
    round(payment_value * 0.2, 2)::DECIMAL(18, 2) AS payment_usd,
    round(total_freight * 0.2, 2)::DECIMAL(18, 2) AS freight_usd,
    format('R$ {}{:,}.{:02d}', if(payment_cents < 0, '-', ''),
        abs(payment_cents) // 100, abs(payment_cents) % 100) AS payment_text,
    strftime(order_date_key, '%Y-%m') AS purchase_month
FROM fact_orders
