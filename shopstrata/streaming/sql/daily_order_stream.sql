-- Distinct orders and lost orders per day and state.
SELECT data_compra::DATE AS dia, estado, count(*) AS qtd_pedidos,
       count(*) FILTER (status IN ('canceled', 'unavailable')) AS lost_orders
FROM ${distinct_orders} GROUP BY ALL
