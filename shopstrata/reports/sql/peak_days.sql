-- Each day's orders against the 28 days before it.
WITH days AS (SELECT data_compra::DATE AS dia, count(*) AS pedidos FROM ${distinct_orders} GROUP BY dia)
SELECT dia, pedidos, (earlier / 28)::DECIMAL(30,10)::DECIMAL(18,2) AS baseline,
       (28 * pedidos / nullif(earlier, 0))::DECIMAL(30,10)::DECIMAL(18,2) AS lift,
       earlier > 0 AND 28 * pedidos >= 2 * earlier AS is_peak
FROM (
    SELECT *, (SELECT coalesce(sum(pedidos), 0) FROM days b WHERE a.dia - b.dia BETWEEN 1 AND 28) AS earlier
    FROM days a
)
