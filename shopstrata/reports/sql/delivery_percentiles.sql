-- Median and tail of delivery days per state.
SELECT estado, count(*) AS qtd_pedidos_entregues, min(dias_entrega) FILTER (100 * place >= 50 * total) AS p50,
       min(dias_entrega) FILTER (100 * place >= 90 * total) AS p90,
       min(dias_entrega) FILTER (100 * place >= 99 * total) AS p99
FROM (
    SELECT *, row_number() OVER (PARTITION BY estado ORDER BY dias_entrega) AS place,
           count(*) OVER (PARTITION BY estado) AS total
    FROM ${timed_deliveries}
)
GROUP BY estado
