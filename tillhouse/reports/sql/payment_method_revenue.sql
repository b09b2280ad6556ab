SELECT period, sum(payment_value)::DECIMAL(18, 2) AS total_revenue,
    sum(if('credit_card' IN payment_type, payment_value, 0))::DECIMAL(18, 2) AS credit_card_revenue,
    sum(if('boleto' IN payment_type, payment_value, 0))::DECIMAL(18, 2) AS boleto_revenue,
    sum(if('debit_card' IN payment_type, payment_value, 0))::DECIMAL(18, 2) AS debit_card_revenue,
    sum(if('voucher' IN payment_type, payment_value, 0))::DECIMAL(18, 2) AS voucher_revenue,
    ifnull(credit_card_revenue::DOUBLE / nullif(total_revenue, 0), 0) AS credit_card_share,
    avg(max_installments) AS avg_installments
FROM orders_by_period
GROUP BY period
