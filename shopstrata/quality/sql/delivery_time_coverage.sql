-- Delivered rows by the sign of their delivery days.
SELECT reason, count(order_id) AS qtd,
       (100 * qtd / nullif(sum(qtd) OVER (), 0))::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM (VALUES ('missing', NULL), ('negative', -1), ('same_day', 0), ('positive', 1)) AS reasons(reason, direction)
LEFT JOIN ${staged_orders} ON status = 'delivered' AND sign(dias_entrega) IS NOT DISTINCT FROM direction
GROUP BY reason
