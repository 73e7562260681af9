-- Every month from first to last against the median month.
WITH months AS (
    SELECT date_trunc('month', data_compra) AS month, count(*) AS orders FROM ${distinct_orders} GROUP BY ALL
)
SELECT strftime(month, '%Y-%m') AS ano_mes, coalesce(orders, 0) AS pedidos,
       (median(orders) OVER ())::DECIMAL(18,1) AS median_pedidos, 10 * pedidos < median_pedidos AS incomplete
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM months)
LEFT JOIN months USING (month)
