-- Delivered sales by region, state and month, with subtotals.
SELECT (3 - grouping(macro_region) - grouping(estado) - grouping(ano_mes))::INT AS level,
       macro_region, estado, ano_mes, count(DISTINCT order_id) AS qtd_pedidos,
       count(DISTINCT cliente_id) AS qtd_clientes, count(*) AS qtd_vendida,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS receita_total
FROM (
    SELECT * REPLACE (coalesce(macro_region, 'unknown') AS macro_region)
    FROM ${distinct_orders} JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
    LEFT JOIN state_regions ON estado = state_code
    WHERE status = 'delivered'
)
GROUP BY ROLLUP (macro_region, estado, ano_mes) HAVING count(*) > 0
