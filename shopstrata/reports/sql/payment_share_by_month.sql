-- Payment rows, value and share per purchase month and type.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ano_mes, payment_type AS tipo_pagamento,
       count(*) AS qtd_transacoes, sum(payment_value)::DECIMAL(20,2) AS valor_total,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY ano_mes))::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM raw_payments JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY ano_mes, payment_type
