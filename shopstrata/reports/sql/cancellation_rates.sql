-- Lost orders per state, month and payment type.
WITH placed AS (SELECT * FROM ${distinct_orders})
SELECT dimension, dimension_value, count(*) AS qtd_pedidos, count(*) FILTER (status = 'canceled') AS canceled,
       count(*) FILTER (status = 'unavailable') AS unavailable,
       (100 * (canceled + unavailable) / qtd_pedidos)::DECIMAL(30,10)::DECIMAL(5,2) AS lost_pct
FROM (
    SELECT 'estado' AS dimension, estado AS dimension_value, order_id, status FROM placed
    UNION SELECT 'ano_mes', ano_mes, order_id, status FROM placed
    UNION SELECT 'tipo_pagamento', payment_type, order_id, status FROM placed JOIN raw_payments USING (order_id)
)
GROUP BY dimension, dimension_value
