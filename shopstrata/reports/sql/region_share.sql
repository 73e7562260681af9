-- Active orders and customers per macro-region.
SELECT coalesce(macro_region, 'unknown') AS macro_region, count(*) AS qtd_pedidos,
       count(DISTINCT cliente_id) AS qtd_clientes,
       (100 * qtd_pedidos / sum(qtd_pedidos) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM ${distinct_orders} LEFT JOIN state_regions ON estado = state_code
WHERE status NOT IN ('canceled', 'unavailable') GROUP BY 1
