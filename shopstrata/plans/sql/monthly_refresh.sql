-- Orders per month and status, rebuilt in full before and after the changes.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ano_mes, order_status AS status,
       count(*) FILTER (origin = 'before') AS pedidos_before, count(*) FILTER (origin <> 'before') AS pedidos
FROM (SELECT DISTINCT *, 'before' AS origin FROM raw_orders UNION ALL SELECT * FROM ${order_merge})
WHERE order_purchase_timestamp IS NOT NULL AND customer_id IN (SELECT customer_id FROM raw_customers)
GROUP BY ALL
